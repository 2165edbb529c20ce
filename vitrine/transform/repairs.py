"""Repair human-readable prices and ratings that the cleaning rules cannot parse.

Cleaning parses numbers strictly, so these repairs are opt-in. Ambiguous values, such as `1,200` or
`10-20`, are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import MAX_RATING, MEASURES
from vitrine.functions.numbers import is_number, parse_number
from vitrine.functions.text import strip
from vitrine.transform.cleaning import filter_valid_rows

_FULL_WIDTH_CHARS = "０１２３４５６７８９．"

# Regex `(pattern, replacement)` pairs, applied in order to non-numeric strings.
_CURRENCY_SIGN = (r"\A[$€£]\h?|\h?[$€£]\z", "")
_SPACED_THOUSANDS = (r"\A(\d{1,3})[\h_](\d{3})(?!\d)", "$1$2")
_DECIMAL_COMMA = (r"\A(\d++),(\d\d?)\z", "$1.$2")
_RATING_SCALE_SUFFIX = (rf" ?/ ?{MAX_RATING}\z", "")
_REWRITES = {
    "price": (_CURRENCY_SIGN, _SPACED_THOUSANDS, _DECIMAL_COMMA),
    "rank": (_RATING_SCALE_SUFFIX, _DECIMAL_COMMA),
}


def repair_numbers(raw: DataFrame) -> DataFrame:
    """Normalize values such as `$25`, `12,50` and `4/5` so that cleaning can parse them."""
    return raw.withColumns({field: _repair_field(field) for field in MEASURES})


def find_repairable(raw: DataFrame) -> DataFrame:
    """Return rows that are valid only after repair, with their original and repaired values."""
    unparseable_df = raw.where(~is_number("price") | ~is_number("rank"))
    with_originals_df = unparseable_df.withColumns(
        {f"{field}_text": F.col(field) for field in MEASURES}
    )
    parsed_columns = (parse_number(field).alias(field) for field in MEASURES)
    repaired_df = filter_valid_rows(repair_numbers(with_originals_df))
    return repaired_df.select(
        "row_id", "brand", "name", "price_text", "rank_text", *parsed_columns
    )


def _repair_field(field: str) -> Column:
    text = F.translate(strip(field), _FULL_WIDTH_CHARS, "0123456789.")
    for pattern, replacement in _REWRITES[field]:
        text = F.regexp_replace(text, pattern, replacement)
    return F.when(is_number(field), F.col(field)).otherwise(text)
