"""The change feed: upserts of full product records, and deletes by brand and name.

Updates may arrive late or be duplicated. All functions support batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import PRODUCT_FIELDS, PRODUCT_KEY
from vitrine.transform.cleaning import (
    first_failed_rule,
    build_validation_rules,
    strip_text,
    cast_numeric_columns,
)

UPSERT, DELETE = "upsert", "delete"
ACCEPTED = "accepted"

FEED_SCHEMA = (
    "update_id bigint, changed_at timestamp, received_at timestamp, op string, "
    "label string, brand string, name string, price string, rank string, ingredients string, "
    "combination int, dry int, normal int, oily int, sensitive int"
)


def update_status() -> Column:
    """Return a raw update's first failed rule, or `accepted`. Deletes need no price or rating."""
    product_rules = build_validation_rules()
    is_delete = F.col("op") == DELETE
    update_rules = {
        "invalid_op": F.col("op").isin(UPSERT, DELETE),
        "missing_time": F.isnotnull("changed_at"),
        "missing_key": product_rules["missing_key"],
        "invalid_price": is_delete | product_rules["invalid_price"],
        "invalid_rank": is_delete | product_rules["invalid_rank"],
    }
    return F.coalesce(first_failed_rule(update_rules), F.lit(ACCEPTED))


def accepted_updates(feed: DataFrame) -> DataFrame:
    """Return valid updates, cleaned like export rows. Deletes have null non-key product fields."""
    cleaned_df = cast_numeric_columns(
        strip_text(feed.where(update_status() == ACCEPTED))
    )
    attributes = [field for field in PRODUCT_FIELDS if field not in PRODUCT_KEY]
    is_upsert = F.col("op") == UPSERT
    return cleaned_df.withColumns(
        {field: F.when(is_upsert, F.col(field)) for field in attributes}
    )


def rejected_updates(feed: DataFrame) -> DataFrame:
    """Return invalid updates unmodified, with the rejection reason in `status`."""
    return feed.withColumn("status", update_status()).where(F.col("status") != ACCEPTED)
