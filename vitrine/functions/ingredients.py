"""Parsing of comma-separated ingredient lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.domain import MISSING_TEXT
from vitrine.functions.text import sql_text, strip

# Matches strings of printable characters below U+1680, where the only whitespace is ASCII space.
_SIMPLE_WHITESPACE_PATTERN = r"\A(?>[ -~\x{A1}-\x{167F}]*)\z"


def _null_if_missing_sql(column: str) -> str:
    return f"if({column} != {sql_text(MISSING_TEXT)}, {column}, NULL)"


def ingredient_count(column: str = "ingredients") -> Column:
    """Count comma-separated entries, including empty and duplicate ones; 0 for a missing list."""
    text = _null_if_missing_sql(column)
    return F.expr(
        f"coalesce(octet_length({text}) - octet_length(replace({text}, ',')) + 1L, 0L)"
    )


def split_ingredients(column: str = "ingredients") -> Column:
    """Return the trimmed, lowercased entries in order, or an empty array for a missing list."""
    tokens = F.expr(
        f"coalesce(split(lower({_null_if_missing_sql(column)}), ','), array())"
    )
    # Spark's `trim` is several times faster than `strip`, so use it when the result is the same.
    trimmed = F.transform(tokens, lambda token: F.trim(token))
    has_simple_whitespace = F.col(column).rlike(_SIMPLE_WHITESPACE_PATTERN)
    return F.when(has_simple_whitespace, trimmed).otherwise(F.transform(tokens, strip))


def ingredient_set(column: str = "ingredients") -> Column:
    """Return the distinct non-empty ingredients."""
    return F.array_except(split_ingredients(column), F.lit([""]))


def ingredient_hashes(column: str = "ingredients") -> Column:
    """Return sorted 64-bit hashes of `ingredient_set`, which are cheaper to shuffle and compare."""
    return F.sort_array(
        F.transform(ingredient_set(column), lambda name: F.xxhash64(name))
    )


def similarity(left: str, right: str) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )
