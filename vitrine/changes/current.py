"""The current-state product table and the logic for merging updates into it."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.changes.feed import UPSERT, accepted_updates
from vitrine.domain import FACT_COLUMNS, PRODUCT_KEY
from vitrine.storage.partitioned import KeyedTable
from vitrine.storage.scratch import materialize
from vitrine.storage.warehouse import Warehouse
from vitrine.transform.cleaning import clean_records
from vitrine.transform.enrichment import enrich

CURRENT_PRODUCTS = "mart.current_products"

_VERSION_COLUMNS = ("changed_at", "update_id")
_STATE_COLUMNS = (
    *(name for name in FACT_COLUMNS if name not in PRODUCT_KEY),
    *_VERSION_COLUMNS,
    "is_live",
)


class CurrentCatalog:
    """A table of the latest record per product, by `changed_at` and then `update_id`.

    Deleted products are kept as tombstones (`is_live` is false), so older updates cannot restore
    them. A merged row also stores the `old_price` and `old_rank` of the live row it replaced, so
    aggregates can be updated incrementally.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(
            warehouse.spark, warehouse.path(CURRENT_PRODUCTS), PRODUCT_KEY
        )

    def products(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read live products from `buckets` (default: all). Export rows have a null `update_id`."""
        return (
            self.table.read(buckets)
            .where("is_live")
            .select(*FACT_COLUMNS, *_VERSION_COLUMNS)
        )

    def start_from(self, raw: DataFrame) -> None:
        """Overwrite the table with the first valid row per product from an export."""
        df = enrich(clean_records(raw)).selectExpr(
            "*",
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS update_id",
            "true AS is_live",
        )
        self.table.replace(
            _with_null_old_values(
                _select_state_per_product(
                    df, F.min_by(F.struct(*_STATE_COLUMNS), "row_id")
                )
            )
        )

    def merge(self, feed: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Merge raw updates into the table, writing and returning only the changed rows.

        Only buckets containing updated products are read. Duplicate and stale updates are
        ignored. Replaying the last `batch_id` is idempotent and returns the same changes as the
        original run.
        """
        if batch_id is None or batch_id != self.table.batch():
            self.table.add(self._changes(feed), batch_id)
        return self.table.latest_rows()

    def _changes(self, feed: DataFrame) -> DataFrame:
        version = F.struct(*_VERSION_COLUMNS)
        updates = enrich(accepted_updates(feed)).withColumn(
            "is_live", F.col("op") == UPSERT
        )
        latest = _select_state_per_product(
            updates, F.max_by(F.struct(*_STATE_COLUMNS), version)
        )
        if not self.table.exists():
            return _with_null_old_values(latest)
        latest = materialize(latest)
        stored = self.table.lookup(latest).select(
            *PRODUCT_KEY,
            version.alias("old_version"),
            F.col("price").alias("old_price"),
            F.col("rank").alias("old_rank"),
        )
        # Nulls sort first inside a struct, so any update is newer than a row from an export.
        is_newer = F.isnull("old_version") | (version > F.col("old_version"))
        return (
            latest.join(stored, list(PRODUCT_KEY), "left")
            .where(is_newer)
            .drop("old_version")
        )


def _select_state_per_product(df: DataFrame, state_agg: Column) -> DataFrame:
    states = df.groupBy(*PRODUCT_KEY).agg(state_agg.alias("state"))
    return states.select(*PRODUCT_KEY, "state.*")


def _with_null_old_values(states: DataFrame) -> DataFrame:
    return states.selectExpr(
        "*", "double(NULL) AS old_price", "double(NULL) AS old_rank"
    )
