"""Reference SQL definitions, in DuckDB's dialect, for the jobs that return exact results.

The `.sql` files are stored next to the jobs. They are a specification and are not built to scale:
the tests run them on the input tables, registered as views, and compare the results with Spark's.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definition_names() -> list[str]:
    return sorted(_load_sql_statements())


def build_definition_sql(name: str) -> str:
    """Build the query for `<name>.sql`, with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    sources = re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_statements()[name])
    deps = [
        dep
        for source in sources
        if source in _load_sql_statements()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*deps, name]))
