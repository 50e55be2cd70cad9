"""Row-level column expressions that run in Spark's generated code."""
