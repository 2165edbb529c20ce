"""Product price history as validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.changes.feed import accepted_updates
from vitrine.domain import PRODUCT_KEY
from vitrine.functions.times import utc_date
from vitrine.operators.ordering import RANGE_ID_COLUMN, with_range_id
from vitrine.transform.enrichment import price_segment


def build_price_history(feed_df: DataFrame) -> DataFrame:
    """Return one row per product and constant-price period. `valid_to` is null for open periods.

    The feed may be skewed towards one product, so timelines are split into ranges. Periods are
    computed per range, and only a range's first and last are then compared with their neighbours.
    """
    # A delete starts a period with a null price, which is filtered out at the end.
    prices_df = (
        accepted_updates(feed_df)
        .groupBy(*PRODUCT_KEY, F.col("changed_at").alias("valid_from"))
        .agg(F.max_by("price", "update_id").alias("price"))
    )
    periods_df = _merge_slice_periods(_periods_in_slices(prices_df)).where(
        "price IS NOT NULL"
    )
    return periods_df.select(*PRODUCT_KEY, "valid_from", "valid_to", "price")


def _periods_in_slices(prices_df: DataFrame) -> DataFrame:
    """Compute periods per range. `ends_at` is null for a product's last period in each range."""
    range_window = Window.partitionBy(*PRODUCT_KEY, RANGE_ID_COLUMN).orderBy(
        "valid_from"
    )
    return (
        with_range_id(prices_df, [*PRODUCT_KEY, "valid_from"])
        .withColumn("is_first", F.isnull(F.lag("valid_from").over(range_window)))
        .withColumn(
            "is_repeat", F.col("price").eqNullSafe(F.lag("price").over(range_window))
        )
        .where("is_first OR NOT is_repeat")
        .withColumn("ends_at", F.lead("valid_from").over(range_window))
    )


def _merge_slice_periods(periods_df: DataFrame) -> DataFrame:
    """Merge adjacent periods with the same price across range boundaries, and add `valid_to`."""
    # Interior periods stay partitioned by range, so the steps below leave them unchanged.
    interior_range_id = F.when(
        ~F.col("is_first") & F.isnotnull("ends_at"), F.col(RANGE_ID_COLUMN)
    )
    desc_window = Window.partitionBy(*PRODUCT_KEY, "inner_slice").orderBy(
        F.desc("valid_from")
    )
    later_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    extends_prev = F.col("is_first") & F.col("price").eqNullSafe(
        F.lead("price").over(desc_window)
    )
    first_change_at = F.expr("if(continues, ends_at, valid_from)")
    return (
        periods_df.withColumn("inner_slice", interior_range_id)
        .withColumn("continues", extends_prev)
        .withColumn(
            "valid_to", F.coalesce("ends_at", F.min(first_change_at).over(later_window))
        )
        .where("NOT continues")
    )


def daily_segment_sizes(periods_df: DataFrame) -> DataFrame:
    """Return each price segment's size and `net_change` for every UTC `day` its size changed.

    Each period emits +1 at its start and -1 at its end. This avoids exploding periods into one row
    per day, and the running total only has to sum daily aggregates.
    """
    deltas_df = periods_df.withColumn("segment_prix", price_segment()).selectExpr(
        "segment_prix", "stack(2, valid_from, 1, valid_to, -1) AS (instant, step)"
    )
    cumulative_window = Window.partitionBy("segment_prix").orderBy("day")
    return (
        deltas_df.where("instant IS NOT NULL")
        .groupBy(utc_date("instant").alias("day"), "segment_prix")
        .agg(F.sum("step").alias("net_change"))
        .where("net_change != 0")
        .withColumn("nb_produits", F.sum("net_change").over(cumulative_window))
    )
