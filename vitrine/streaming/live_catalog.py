"""Incremental maintenance of the current catalog and its summary tables from the change feed."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.analytics.models import RANKING_ORDER_SQL
from vitrine.changes.current import CURRENT_PRODUCTS, CurrentCatalog
from vitrine.domain import BRAND_POSITIONS, PRODUCT_KEY, TOP_N
from vitrine.functions.rounding import (
    OVERFLOW_THRESHOLD,
    decimal_sql,
    mean_of_totals_sql,
    parts_sql,
)
from vitrine.storage.partitioned import KeyedTable
from vitrine.storage.tables import StoredTable
from vitrine.storage.warehouse import Warehouse
from vitrine.streaming.job import StreamJob, read_feed
from vitrine.transform.star import BRAND_ROUNDING_MODE

LIVE_BRANDS = "mart.live_brands"
LIVE_TOP_PRODUCTS = "mart.live_top_products"


class SummaryTable(ABC):
    """A materialized summary kept in sync with the current catalog."""

    table: StoredTable

    @abstractmethod
    def rebuild(self, catalog: CurrentCatalog, batch_id: str) -> None:
        """Recompute the summary from all active products."""

    @abstractmethod
    def revise(
        self, catalog: CurrentCatalog, changes_df: DataFrame, batch_id: str
    ) -> None:
        """Apply `changes_df` incrementally to a summary that reflects all earlier changes."""


class LiveCatalogJob(StreamJob):
    """Merges each batch of the change feed into the current catalog, then updates the summaries.

    Each table records its last committed batch ID. If the job stops between table writes, the
    replay skips tables that already have the batch. A summary that is new or has missed a batch
    is rebuilt.
    """

    def __init__(
        self,
        landing_path: str,
        warehouse: Warehouse,
        summaries: Sequence[SummaryTable] = (),
    ):
        super().__init__(landing_path, warehouse)
        self.catalog = CurrentCatalog(warehouse)
        self.summaries = summaries

    def writers(self) -> list[DataStreamWriter]:
        feed_df = read_feed(self.spark, self.landing)
        return [self._for_each_batch(feed_df, CURRENT_PRODUCTS, self._apply)]

    def read(self) -> DataFrame:
        """Return the active products."""
        return self.catalog.products()

    def _apply(self, feed_df: DataFrame, batch_id: str) -> None:
        changes_df = self.catalog.merge(feed_df, batch_id)
        previous_batch_id = self.catalog.table.batch(writes_ago=1)
        for summary in self.summaries:
            summary_batch_id = summary.table.batch()
            if summary_batch_id is not None and summary_batch_id == previous_batch_id:
                summary.revise(self.catalog, changes_df, batch_id)
            elif summary_batch_id != batch_id:
                summary.rebuild(self.catalog, batch_id)


class BrandStats(SummaryTable):
    """Product count, average price, average score and positioning for each brand.

    The table stores exact decimal totals. Each change adds its new values and subtracts the old
    ones, which avoids a full catalog scan and accumulated rounding error.
    """

    _TOTALS = (
        "nb_produits",
        "price_total",
        "coarse_total",
        "huge_total",
        "nb_infinite",
        "rank_total",
    )

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(
            warehouse.spark, warehouse.path(LIVE_BRANDS), ["marque"]
        )

    def read(self) -> DataFrame:
        """Return statistics for brands with active products."""
        df = self.table.read().where("nb_produits > 0")
        return df.select(
            "marque", "nb_produits", "prix_moyen", "score_moyen", "positionnement"
        )

    def rebuild(self, catalog: CurrentCatalog, batch_id: str) -> None:
        self.table.replace(
            self._brands(self._terms(catalog.products(), 1, "price", "rank")), batch_id
        )

    def revise(
        self, catalog: CurrentCatalog, changes_df: DataFrame, batch_id: str
    ) -> None:
        # A finite price that overflows the decimal totals cannot be subtracted exactly, so rebuild.
        if not changes_df.where(_is_oversized_sql("old_price")).isEmpty():
            self.rebuild(catalog, batch_id)
            return
        existing_df = self.table.lookup(changes_df.selectExpr("brand AS marque"))
        contributions_df = (
            existing_df.select("marque", *self._TOTALS)
            .union(self._terms(changes_df, 1, "price", "rank"))
            .union(self._terms(changes_df, -1, "old_price", "old_rank"))
        )
        self.table.add(self._brands(contributions_df), batch_id)

    def _terms(
        self, df: DataFrame, sign: int, price_col: str, rank_col: str
    ) -> DataFrame:
        fine_sql, coarse_sql, _ = parts_sql(price_col)
        return df.where(F.isnotnull(price_col)).selectExpr(
            "brand AS marque",
            f"{sign}L AS nb_produits",
            f"{sign} * {fine_sql} AS price_total",
            f"{sign} * {coarse_sql} AS coarse_total",
            f"if({_is_oversized_sql(price_col)}, {price_col}, NULL) AS huge_total",
            f"if({price_col} = double('inf'), {sign}L, 0) AS nb_infinite",
            f"{sign} * {decimal_sql(rank_col)} AS rank_total",
        )

    def _brands(self, contributions_df: DataFrame) -> DataFrame:
        prices = (
            "price_total",
            "coarse_total",
            "if(nb_infinite > 0, double('inf'), huge_total)",
        )
        ranks = ("rank_total", "0", "NULL")
        mean_exprs = {
            "prix_moyen": mean_of_totals_sql(
                prices, "nb_produits", BRAND_ROUNDING_MODE
            ),
            "score_moyen": mean_of_totals_sql(
                ranks, "nb_produits", BRAND_ROUNDING_MODE
            ),
        }
        return (
            contributions_df.groupBy("marque")
            .agg(*(F.sum(name).alias(name) for name in self._TOTALS))
            .withColumns({name: F.expr(expr) for name, expr in mean_exprs.items()})
            .withColumn("positionnement", BRAND_POSITIONS.of("prix_moyen"))
        )


def _is_oversized_sql(price_col: str) -> str:
    return f"{price_col} >= {OVERFLOW_THRESHOLD}D AND {price_col} < double('inf')"


class TopProducts(SummaryTable):
    """The top five products in each category.

    The table stores the top five per category and catalog bucket, and changed products are ranked
    against them. A bucket is rescanned only when one of its stored top products changes, since
    that product may drop out of the ranking.
    """

    _FIELDS = ("label", "name", "brand", "price", "rank")

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(LIVE_TOP_PRODUCTS)

    def read(self) -> DataFrame:
        """Return the top products, ranked from 1 within each category."""
        top_df = self.table.read().where(f"place <= {TOP_N}")
        return top_df.selectExpr(
            "label", "bigint(place)", "name", "brand", "price", "rank"
        ).toDF("categorie", "rang_dans_categorie", "produit", "marque", "prix", "score")

    def rebuild(self, catalog: CurrentCatalog, batch_id: str) -> None:
        self._store(catalog, catalog.products().select(*self._FIELDS), batch_id)

    def revise(
        self, catalog: CurrentCatalog, changes_df: DataFrame, batch_id: str
    ) -> None:
        top_df = self.table.read().select(*self._FIELDS)
        to_scan = catalog.table.buckets_of(
            top_df.join(changes_df, list(PRODUCT_KEY), "left_semi")
        )
        candidates_df = top_df.union(changes_df.where("is_live").select(*self._FIELDS))
        candidates_df = candidates_df.where(~catalog.table.bucket().isin(to_scan))
        self._store(
            catalog,
            candidates_df.union(catalog.products(to_scan).select(*self._FIELDS)),
            batch_id,
        )

    def _store(
        self, catalog: CurrentCatalog, candidates_df: DataFrame, batch_id: str
    ) -> None:
        def row_number_by(cols: str) -> Column:
            return F.expr(
                f"row_number() OVER (PARTITION BY {cols} ORDER BY {RANKING_ORDER_SQL})"
            )

        bucketed_df = candidates_df.withColumn("bucket", catalog.table.bucket())
        ranked_df = bucketed_df.withColumn("place", row_number_by("label, bucket"))
        top_df = ranked_df.where(F.col("place") <= TOP_N)
        self.table.replace(top_df.withColumn("place", row_number_by("label")), batch_id)
