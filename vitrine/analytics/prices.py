"""Price distribution statistics per category.

Categories can be heavily skewed, so none is ever sorted in a single task. Exact order statistics
are computed from cumulative counts of each category's distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.rounding import decimal_sql
from vitrine.operators.joins import join_lookup
from vitrine.operators.ordering import with_running_total
from vitrine.session import shuffle_partitions
from vitrine.storage.scratch import materialize

OUTLIER_FACTOR = 10
PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def has_finite_price() -> Column:
    """Check that the price is finite. Infinite prices pass cleaning but break statistics."""
    return F.col("price") < float("inf")


def _cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the rows `below` and `up_to` each distinct value in a group, and the group `size`."""
    counts = df.groupBy(*keys, column).count()
    cumulative = with_running_total(
        counts, "up_to", F.col("count"), [column], keys, total="size"
    )
    return cumulative.withColumn("below", F.col("up_to") - F.col("count"))


def compute_percent_ranks(products: DataFrame) -> DataFrame:
    """Compute each product's percent rank within its category, by price and by rating."""
    measures = ["price", "rank"]
    df = materialize(
        products.select("row_id", F.col("label").alias("categorie"), *measures)
    )
    unpivoted = df.unpivot("categorie", measures, "measure", "value")
    cumulative = _cumulative_counts(unpivoted, ["categorie", "measure"], "value")
    percentile = F.col("below") / F.greatest(F.col("size") - 1, F.lit(1))
    ranked = df
    for measure in measures:
        percentiles = cumulative.where(F.col("measure") == measure).select(
            "categorie",
            F.col("value").alias(measure),
            percentile.alias(f"{measure}_percentile"),
        )
        ranked = join_lookup(ranked, percentiles, ["categorie", measure])
    return ranked.select(*df.columns, "price_percentile", "rank_percentile")


def _weighted_sum_exceeds(
    left: Sequence[tuple[int, str]], right: Sequence[tuple[int, str]]
) -> Column:
    """Check whether the `left` sum of `(factor, price)` terms exceeds the `right` sum.

    Compares doubles, falling back to exact decimals when floating-point error could affect the
    result.
    """

    def total(terms: Sequence[tuple[int, str]], exact: bool) -> Column:
        return F.expr(
            " + ".join(f"{n} * ({decimal_sql(x) if exact else x})" for n, x in terms)
        )

    is_close = (
        F.abs(total(left, False) - total(right, False)) < total(right, False) * 1e-14
    )
    decimal_result = F.coalesce(total(left, True) > total(right, True), F.lit(False))
    return F.when(is_close, decimal_result).otherwise(
        total(left, False) > total(right, False)
    )


def find_outliers(products: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find products priced over `factor` times above or below their category's exact median."""
    df = materialize(
        products.select("row_id", F.col("label").alias("categorie"), "price")
    )
    median_bounds = (
        _cumulative_counts(df, ["categorie"], "price")
        .where("below <= size DIV 2 AND up_to >= (size + 1) DIV 2")
        .groupBy("categorie")
        .agg(F.min("price").alias("lower"), F.max("price").alias("upper"))
    )
    is_high = _weighted_sum_exceeds(
        [(2, "price")], [(factor, "lower"), (factor, "upper")]
    )
    is_low = _weighted_sum_exceeds(
        [(1, "lower"), (1, "upper")], [(2 * factor, "price")]
    )
    return (
        join_lookup(df, median_bounds, ["categorie"])
        .select(
            *df.columns,
            (F.col("lower") / 2 + F.col("upper") / 2).alias("median_price"),
            F.when(is_high, "high").when(is_low, "low").alias("direction"),
        )
        .where("direction IS NOT NULL")
    )


def approximate_percentiles(
    products: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate price percentiles using one mergeable sketch per category."""
    fractions = [percent / 100 for percent in percents]
    aggregated = products.groupBy(F.col("label").alias("categorie")).agg(
        F.count("*").alias("nb_produits"),
        F.lit(list(percents)).cast("array<bigint>").alias("pct"),
        F.percentile_approx("price", fractions, _PERCENTILE_ACCURACY).alias(
            "approx_price"
        ),
    )
    percentiles = F.inline(F.arrays_zip("pct", "approx_price"))
    exploded = aggregated.select("categorie", "nb_produits", percentiles)
    return exploded.select("categorie", "pct", "nb_produits", "approx_price")


def correlate_price_and_rating(products: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope of rating on price per category."""
    price_varies = F.min("price") < F.max("price")
    both_vary = price_varies & (F.min("rank") < F.max("rank"))
    covariance = F.covar_pop("price", "rank")
    correlation = F.try_divide(covariance, F.stddev_pop("price") * F.stddev_pop("rank"))
    slope = F.try_divide(covariance, F.var_pop("price"))
    return (
        products.where(has_finite_price())
        .groupBy(F.col("label").alias("categorie"))
        .agg(
            F.count("*").alias("nb_produits"),
            F.when(both_vary, correlation).alias("correlation"),
            F.when(both_vary, slope).when(price_varies, 0.0).alias("slope"),
        )
    )


def find_pareto_front(products: DataFrame) -> DataFrame:
    """Return each category's Pareto front: the products not dominated on price and rating.

    A product dominates another if it is at least as good on both and strictly better on one.
    """
    df = materialize(products)
    candidates = df.groupBy("label", "rank").agg(F.min("price").alias("price"))
    # Prune dominated rows per hash bucket first, so fewer reach the final per-category task.
    bucket = F.pmod(F.xxhash64("rank"), F.lit(shuffle_partitions(df.sparkSession)))
    for window in (Window.partitionBy("label", bucket), Window.partitionBy("label")):
        better_rated = window.orderBy(F.desc("rank")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        candidates = candidates.withColumn("to_beat", F.min("price").over(better_rated))
        candidates = candidates.where("to_beat IS NULL OR price < to_beat").drop(
            "to_beat"
        )
    return join_lookup(df, candidates, candidates.columns, "left_semi").select(
        df.columns
    )
