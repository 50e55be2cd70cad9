"""Load lines from CSV exports into a persisted flights table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.functions.parsing import parse_integer, parse_boolean
from holdshort.sources.keyed_table import KeyedTable
from holdshort.sources.outputs import OutputFolder
from holdshort.sources.schemas import FLIGHT_FIELDS, TABLES

HEADER_PREFIX = "Month,"
QUARANTINE_COLUMNS = {
    "row_id": "bigint",
    "file_name": "string",
    "status": "string",
    "line_text": "string",
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into `QUARANTINE_COLUMNS` and flight fields, skipping headers and blank lines.

    Malformed lines get null flight fields and a `status` of `field_count` or `bad_number`; all
    others get `ok`. The files never quote fields, so every comma is a delimiter.
    """
    text = F.col("line_text")
    raw_fields = {name: F.get("_fields", i) for i, name in enumerate(FLIGHT_FIELDS)}
    parsed_fields = {
        name: _parse_field(raw_fields[name], dtype)
        for name, dtype in FLIGHT_FIELDS.items()
    }
    status = F.when(F.size("_fields") != len(FLIGHT_FIELDS), "field_count")
    for name, dtype in FLIGHT_FIELDS.items():
        if dtype == "bigint":
            status = status.when(
                parsed_fields[name].isNull() & (F.trim(raw_fields[name]) != ""),
                "bad_number",
            )
    return (
        lines_df.filter((F.trim(text) != "") & ~text.startswith(HEADER_PREFIX))
        .withColumns({"row_id": F.col("line_id"), "_fields": F.split(text, ",")})
        .withColumn("status", status.otherwise("ok"))
        .select(
            *QUARANTINE_COLUMNS,
            *(
                F.when(F.col("status") == "ok", value).alias(name)
                for name, value in parsed_fields.items()
            ),
        )
    )


def get_flights_table(folder: OutputFolder) -> KeyedTable:
    """Return the table of well-formed lines, which uses the `flights` schema."""
    return KeyedTable(folder / "flights", TABLES["flights"], ["row_id"])


def get_quarantine_table(folder: OutputFolder) -> KeyedTable:
    """Return the table of malformed lines."""
    return KeyedTable(folder / "quarantine", QUARANTINE_COLUMNS, ["row_id"])


def store_lines(parsed_df: DataFrame, folder: OutputFolder) -> None:
    """Upsert lines into the flights or quarantine table by `row_id`, so reloads are idempotent."""
    get_flights_table(folder).upsert(parsed_df.filter("status = 'ok'"))
    get_quarantine_table(folder).upsert(parsed_df.filter("status <> 'ok'"))


def _parse_field(text: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return parse_integer(text, dtype, padding=" ")
    if dtype == "boolean":
        return parse_boolean(text)
    return F.when(text != "", text)
