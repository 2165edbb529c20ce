"""Jobs that preserve state a full refresh would lose: surrogate keys and price history."""

from pyspark.sql import DataFrame

from vitrine.changes.history import build_price_history
from vitrine.session import create_small_dataframe
from vitrine.storage.warehouse import Warehouse
from vitrine.transform.enrichment import select_product_columns
from vitrine.transform.star import extend_brand_keys

BRAND_KEYS = "dimensions.brand_keys"
PRICE_HISTORY = "mart.price_history"

_SUPERSEDED = "superseded"


def upsert_brand_keys(
    raw: DataFrame, warehouse: Warehouse, first_keys: DataFrame | None = None
) -> DataFrame:
    """Upsert an export's brands into the surrogate key table and return one row per brand.

    The first run is seeded from `first_keys` (`marque`, `marque_id`). If a brand has several keys,
    all but the lowest stay in the table as `superseded` so that they are never reused.
    """
    table = warehouse.table(BRAND_KEYS)
    existing_keys = table.read() if table.exists() else first_keys
    if existing_keys is None:
        existing_keys = create_small_dataframe(
            warehouse.spark, [], "marque string, marque_id bigint"
        )
    active_keys = (
        existing_keys.groupBy("marque").min("marque_id").toDF("marque", "marque_id")
    )
    superseded_keys = existing_keys.join(
        active_keys, "marque_id", "left_anti"
    ).selectExpr("marque", "marque_id", f"'{_SUPERSEDED}'", "0L")
    updated_keys = extend_brand_keys(
        existing_keys, select_product_columns(raw, "brand")
    )
    stored_keys = warehouse.store(BRAND_KEYS, updated_keys.union(superseded_keys))
    return stored_keys.where(stored_keys.status != _SUPERSEDED)


def store_price_history(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the price history table from the full change feed and return it."""
    return warehouse.store(PRICE_HISTORY, build_price_history(feed))
