"""Comparison of two raw exports.

Products are keyed by exact brand and name. Each export is deduplicated to the first valid row
per product.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.models import BRAND_RANKING
from vitrine.domain import MEASURES, PRODUCT_KEY, SKIN_FLAGS
from vitrine.functions.ingredients import ingredient_set
from vitrine.functions.text import fingerprint
from vitrine.session import map_concurrently
from vitrine.storage.scratch import materialize
from vitrine.transform.cleaning import clean_records
from vitrine.transform.enrichment import price_segment, select_product_columns
from vitrine.transform.star import summarize_brands

ABSENT = "absent"


def align_exports(
    old_df: DataFrame, new_df: DataFrame, cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per product, with `cols` from each export in the structs `old` and `new`.

    A struct is null if the product is missing from that export. Needs only one shuffle, since
    selecting the first row per product also deduplicates.
    """
    tagged_dfs = [
        clean_records(export_df).select(
            *PRODUCT_KEY,
            "row_id",
            F.struct(*cols).alias("values"),
            F.lit(side).alias("side"),
        )
        for side, export_df in (("old", old_df), ("new", new_df))
    ]
    union_df = tagged_dfs[0].union(tagged_dfs[1])

    def get_first_values(side: str) -> Column:
        # Separate numeric fields allow hash aggregation. A struct would force sort aggregation.
        row_id = F.expr(f"if(side = '{side}', row_id, NULL)")
        field_names = union_df.schema["values"].dataType.names
        first_values = (
            F.min_by(f"values.{name}", row_id).alias(name) for name in field_names
        )
        return F.when(F.count(row_id) > 0, F.struct(*first_values)).alias(side)

    return union_df.groupBy(*PRODUCT_KEY).agg(
        get_first_values("old"), get_first_values("new")
    )


def diff_exports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the `added`, `removed` and `changed` products, with old and new prices and ratings."""
    attr_hash = fingerprint("label", "ingredients", *SKIN_FLAGS)
    compare_cols = [*MEASURES, attr_hash.high.alias("high"), attr_hash.low.alias("low")]
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    return (
        align_exports(old_df, new_df, compare_cols)
        .withColumn("change_kind", change_kind)
        .where("change_kind IS NOT NULL")
        .selectExpr(
            *PRODUCT_KEY,
            "change_kind",
            "old.price AS old_price",
            "new.price AS new_price",
            "old.rank AS old_rank",
            "new.rank AS new_rank",
        )
    )


def count_segment_transitions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count products, price increases and price decreases by old and new price segment."""

    def get_segment(side: str) -> Column:
        return F.when(F.isnull(side), ABSENT).otherwise(price_segment(f"{side}.price"))

    return (
        align_exports(old_df, new_df, ["price"])
        .groupBy(
            get_segment("old").alias("old_segment"),
            get_segment("new").alias("new_segment"),
        )
        .agg(
            F.count("*").alias("nb_produits"),
            F.expr("count_if(new.price > old.price)").alias("nb_dearer"),
            F.expr("count_if(new.price < old.price)").alias("nb_cheaper"),
        )
    )


def price_index(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute a price index per category of the new export, over products in both exports.

    `price_index` is the geometric mean of the new-to-old price ratios (a Jevons index).
    Unlike a change in the mean price, it is unaffected by added or removed products.
    """
    aligned_df = align_exports(old_df, new_df, ["label", "price"])
    is_comparable = (F.col("old.price") < math.inf) & (F.col("new.price") < math.inf)
    return (
        aligned_df.where(is_comparable)
        .groupBy(F.col("new.label").alias("categorie"))
        .agg(
            F.count("*").alias("nb_produits"),
            F.expr("count_if(new.price > old.price)").alias("nb_dearer"),
            F.expr("count_if(new.price < old.price)").alias("nb_cheaper"),
            F.expr("exp(avg(ln(new.price) - ln(old.price)))").alias("price_index"),
        )
    )


def count_ingredient_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count additions and removals of each ingredient across products in both exports.

    Disjoint old and new lists are skipped, as they indicate a placeholder, not a reformulation.
    """
    sets_df = (
        align_exports(old_df, new_df, ["ingredients"])
        .where("old.ingredients != new.ingredients")
        .select(
            [
                ingredient_set(f"{side}.ingredients").alias(side)
                for side in ("old", "new")
            ]
        )
    )
    changed = F.concat(F.array_except("new", "old"), F.array_except("old", "new"))
    return (
        sets_df.withColumn(
            "ingredient", F.explode(F.when(F.arrays_overlap("old", "new"), changed))
        )
        .groupBy("ingredient")
        .agg(
            F.expr("count_if(array_contains(new, ingredient))").alias("nb_added"),
            F.expr("count_if(array_contains(old, ingredient))").alias("nb_removed"),
        )
    )


def compute_rank_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each brand's rating and ranking position in both exports, and the positions gained."""

    def rank_brands(df: DataFrame) -> DataFrame:
        brands_df = materialize(
            summarize_brands(select_product_columns(df, "brand", *MEASURES))
        )
        return BRAND_RANKING(brands_df).select("marque", "score_moyen", "rang_score")

    old_rank_df, new_rank_df = map_concurrently(
        new_df.sparkSession, rank_brands, [old_df, new_df]
    )
    return (
        old_rank_df.toDF("marque", "old_score", "old_place")
        .join(new_rank_df.toDF("marque", "new_score", "new_place"), "marque", "full")
        .selectExpr(
            "marque",
            "old_score",
            "new_score",
            "old_place",
            "new_place",
            "old_place - new_place AS places_gained",
        )
    )
