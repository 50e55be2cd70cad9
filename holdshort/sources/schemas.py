"""Input table schemas: column names and Spark types, keyed by table name."""

from collections.abc import Mapping

Columns = Mapping[str, str]

SCHEDULE_FIELDS = {
    "month_of_year": "string",
    "day_of_month": "string",
    "day_of_week": "string",
    "dep_time": "bigint",
    "unique_carrier": "string",
    "origin": "string",
    "dest": "string",
    "distance": "bigint",
}
FLIGHT_FIELDS = {**SCHEDULE_FIELDS, "dep_delayed_15min": "boolean"}
CHANGE_FIELDS = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "withdrawn": "boolean",
}

TABLES: dict[str, Columns] = {
    "flights": {"row_id": "bigint", **FLIGHT_FIELDS},
    "seasonal_flights": {"row_id": "bigint", **FLIGHT_FIELDS},
    "scheduled_flights": {"row_id": "bigint", **SCHEDULE_FIELDS},
    "flight_feed": {
        "row_id": "bigint",
        "reported_at": "timestamp_ntz",
        **FLIGHT_FIELDS,
    },
    "flight_corrections": {"row_id": "bigint", **CHANGE_FIELDS, **FLIGHT_FIELDS},
    "flight_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "flight_scores": {
        "row_id": "bigint",
        "model_id": "bigint",
        "fold": "int",
        "target": "int",
        "score": "double",
    },
    "model_trials": {
        "model_id": "bigint",
        "learning_rate": "double",
        "tree_depth": "int",
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
