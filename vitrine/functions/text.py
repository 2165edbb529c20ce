"""String trimming, SQL quoting and fingerprinting."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace, including U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def sql_name(name: str) -> str:
    """Quote a column name so that dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array, avoiding the per-element JVM calls that `lit` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of `columns`, to compare long strings without shuffling them.

    Comparisons are null-safe. The probability of any collision among a trillion distinct rows
    is about 1e-15.
    """
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(
        f"{column}, {column} IS NULL" for column in map(sql_name, columns)
    )
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )
