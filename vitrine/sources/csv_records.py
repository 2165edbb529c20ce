"""Column expressions for parsed CSV records, which carry their `fields` and the file's `header`."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.domain import CSV_HEADERS
from vitrine.functions.text import sql_text, text_array

# Strings that spreadsheets and statistics tools use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_data_record() -> Column:
    """Check whether a record is a data row rather than the header (record 0)."""
    return F.col("record_no") > 0


def is_malformed() -> Column:
    """Check whether a record has more fields than its header."""
    return F.size("fields") > F.size("header")


def missing_headers(fields: Iterable[str]) -> Column:
    """Return the header names of the given product `fields` that are missing from the file."""
    return F.array_except(text_array(CSV_HEADERS[field] for field in fields), "header")


def select_values_by_header(columns: Mapping[str, str]) -> list[Column]:
    """Look up a record's values by header name, returning null where a value is missing.

    `columns` maps output column names to CSV header names.
    """
    exprs = []
    for column, header_name in columns.items():
        field_sql = (
            f"get(fields, int(array_position(header, {sql_text(header_name)})) - 1)"
        )
        exprs.append(F.expr(_null_if_missing_sql(field_sql)).alias(column))
    return exprs


def align_values_to_header() -> Column:
    """Return a record's values in header order, with nulls for missing values."""
    return F.expr(
        f"transform(header, (name, at) -> {_null_if_missing_sql('get(fields, at)')})"
    )


def _null_if_missing_sql(field_sql: str) -> str:
    markers = ", ".join(map(sql_text, MISSING_MARKERS))
    return f"CASE WHEN {field_sql} NOT IN ({markers}) THEN {field_sql} END"
