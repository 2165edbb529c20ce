"""Analyses that compare brands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.analytics.models import VALUE_CLASS_SQL
from vitrine.domain import BRAND_POSITIONS, DEFAULT_VALUE_CLASS, VALUE_CLASSES
from vitrine.functions.rounding import rounded_mean_sql
from vitrine.operators.joins import LookupJoin
from vitrine.storage.scratch import materialize
from vitrine.transform.star import BRAND_ROUNDING_MODE


def summarize_value_classes(products: DataFrame) -> DataFrame:
    """Return each brand's price positioning and product count per value class."""
    classified = products.withColumn("value_class", F.expr(VALUE_CLASS_SQL))
    return classified.groupBy(F.col("brand").alias("marque")).agg(
        BRAND_POSITIONS.of(rounded_mean_sql("price", BRAND_ROUNDING_MODE)).alias(
            "positionnement"
        ),
        F.count("*").alias("nb_produits"),
        *(
            F.count_if(F.col("value_class") == name).alias(f"nb_{name}")
            for name in (*VALUE_CLASSES, DEFAULT_VALUE_CLASS)
        ),
    )


def adjust_ratings(products: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each brand's mean rating, both raw and adjusted for category effects.

    A rating is modelled as a brand score plus a category effect, estimated by backfitting. Each
    iteration fits the scores given the current effects, then the effects given those scores.

    Iterations run on totals pre-aggregated by brand and category, which limits skew: even the
    largest brand has at most one row per category. The totals are partitioned by brand once and
    cached, so iterations reuse that partitioning.
    """
    agg_exprs = F.count("*").alias("n"), F.sum("rank").alias("total")
    totals = materialize(products.groupBy("brand", "label").agg(*agg_exprs))
    by_brand = totals.repartition("brand").sortWithinPartitions("brand").persist()
    try:
        effects = _fit_category_effects(by_brand, num_iterations - 1)
    finally:
        by_brand.unpersist()
    return (
        LookupJoin(totals, ["label"], effects)
        .join(effects)
        .groupBy(F.col("brand").alias("marque"))
        .agg(
            F.expr("sum(n) AS nb_produits"),
            F.expr("sum(total) / sum(n) AS score_moyen"),
            F.expr("sum(total - n * effect) / sum(n) AS adjusted_score"),
        )
    )


def _fit_category_effects(totals: DataFrame, num_iterations: int) -> DataFrame:
    brand_window = Window.partitionBy("brand")
    score = F.sum(F.expr("total - n * effect")).over(brand_window) / F.sum("n").over(
        brand_window
    )
    effect = F.expr("sum(total - n * score) / sum(n) AS effect")
    effects = totals.select("label", F.lit(0.0).alias("effect")).distinct()
    category_join = LookupJoin(totals, ["label"], effects)
    for _ in range(num_iterations):
        scored = category_join.join(effects).withColumn("score", score)
        effects = materialize(scored.groupBy("label").agg(effect))
    return effects
