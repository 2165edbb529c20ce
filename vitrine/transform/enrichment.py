"""Enrich products with derived columns."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import (
    FACT_COLUMNS,
    MAX_RATING,
    PREMIUM_PRICE_THRESHOLD,
    PRICE_SEGMENTS,
    PRODUCT_FIELDS,
    SKIN_FLAGS,
)
from vitrine.functions.ingredients import ingredient_count
from vitrine.functions.text import fingerprint
from vitrine.transform.cleaning import clean_records, get_record_fields, require_fields


def price_segment(price_column: str = "price") -> Column:
    """Return the price segment, or `inconnu` if the price is missing."""
    return PRICE_SEGMENTS.of(price_column)


def popularity(rating_column: str = "rank") -> Column:
    """Normalize the rating to a 0-1 scale, without rounding or clamping."""
    return F.col(rating_column) / MAX_RATING


def premium_flag(price_column: str = "price") -> Column:
    """Return 1 if the price exceeds the premium threshold, otherwise 0 (including null prices)."""
    return (
        F.when(F.col(price_column) > PREMIUM_PRICE_THRESHOLD, 1)
        .otherwise(0)
        .cast("bigint")
    )


def skin_type_count(flags: Collection[str] = SKIN_FLAGS) -> Column:
    """Sum the skin-type flags without validating their values, treating nulls as 0."""
    return reduce(
        F.try_add, (F.expr(f"coalesce(CAST({flag} AS BIGINT), 0)") for flag in flags)
    )


def enrich(products: DataFrame) -> DataFrame:
    """Add the derived columns to rows with a numeric price and rating.

    The ingredient and skin-type counts are omitted when their source columns are absent.
    """
    derived_columns = {"segment_prix": price_segment()}
    if "ingredients" in products.columns:
        derived_columns["nb_ingredients"] = ingredient_count()
    derived_columns |= {"score_popularite": popularity(), "est_premium": premium_flag()}
    if flags := [flag for flag in SKIN_FLAGS if flag in products.columns]:
        derived_columns["nb_types_peau_compatibles"] = skin_type_count(flags)
    return products.withColumns(derived_columns)


def select_product_columns(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows as `enrich(clean(raw)).select(*columns)` at a much lower cost.

    Duplicates are identified by a fingerprint of the full raw record, so deduplication shuffles
    only the fingerprint and the requested columns.
    """
    require_fields(raw)
    enriched_df = enrich(
        clean_records(raw.withColumn("_record", fingerprint(*get_record_fields(raw))))
    )
    value_columns = [name for name in columns if name != "row_id"]
    grouped = enriched_df.groupBy("_record.high", "_record.low", *value_columns)
    return grouped.agg(F.min("row_id").alias("row_id")).select(*columns)


def build_fingerprinted_facts(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Build fact rows without deduplicating, storing each raw record's fingerprint in `record`."""
    fingerprinted_df = raw.withColumn("record", fingerprint(*PRODUCT_FIELDS))
    return enrich(clean_records(fingerprinted_df)).select(
        "record", *FACT_COLUMNS, *extra_columns
    )
