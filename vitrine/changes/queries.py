"""Queries on changes since a dataset's previous export, and on its change feed."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.changes import exports
from vitrine.changes.history import daily_segment_sizes, build_price_history
from vitrine.sources.dataset import read_table


def _read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    old_df = read_table(spark, data_dir, "prior_products")
    return old_df, read_table(spark, data_dir, "raw_products")


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in the latest export."""
    return exports.diff_exports(*_read_exports(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions between price segments."""
    return exports.count_segment_transitions(*_read_exports(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's price index over the products in both exports."""
    return exports.price_index(*_read_exports(spark, data_dir))


def ingredient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reformulated products that added or removed each ingredient."""
    return exports.count_ingredient_changes(*_read_exports(spark, data_dir))


def brand_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's change of position in the ranking by rating."""
    return exports.compute_rank_changes(*_read_exports(spark, data_dir))


def segment_sizes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day product counts per price segment from the change feed."""
    return daily_segment_sizes(
        build_price_history(read_table(spark, data_dir, "product_updates"))
    )
