"""Flight-delay jobs built from the generic operators.

Each subpackage contains its transformations, a `queries` module whose functions take
`(spark, data_dir)`, and a `.sql` file for every result that can be expressed in plain SQL.
"""
