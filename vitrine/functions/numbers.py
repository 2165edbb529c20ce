"""Strict numeric parsing of string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import sql_name, sql_text

_NUMBER = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)
_WHOLE_NUMBER = r"\A\s*+[+-]?\d++\s*+\z"


def is_number(column: str) -> Column:
    """Check whether the string is a decimal number, with an optional exponent, or infinity."""
    return F.col(sql_name(column)).rlike(_NUMBER)


def parse_number(column: str) -> Column:
    """Parse as a double; null if invalid. A plain cast would accept `12d`, `0x1p3` and `NaN`."""
    return _cast_matching(column, _NUMBER, "DOUBLE")


def parse_whole_number(column: str) -> Column:
    """Parse as a bigint; null if the string is not an integer or is out of range."""
    return _cast_matching(column, _WHOLE_NUMBER, "BIGINT")


def _cast_matching(column: str, pattern: str, dtype: str) -> Column:
    quoted = sql_name(column)
    return F.expr(
        f"if({quoted} RLIKE {sql_text(pattern)}, try_cast({quoted} AS {dtype}), NULL)"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with null, since Spark treats NaN as larger than any number."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({sql_name(name)}, NULL)") for name in float_cols}
    )
