"""Cross-row and cross-table audits that complement the standard row-level checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.domain import PRODUCT_KEY
from vitrine.functions.numbers import nan_to_null
from vitrine.functions.spelling import spelling_key
from vitrine.operators.joins import join_lookup
from vitrine.storage.scratch import materialize
from vitrine.transform.enrichment import popularity, premium_flag, price_segment

POPULARITY_TOLERANCE = 1e-6


def find_duplicate_products(products_df: DataFrame) -> DataFrame:
    """Return the (brand, name) keys with multiple cleaned rows, along with their price ranges."""
    price_counts_df = products_df.groupBy(*PRODUCT_KEY, "price").agg(
        F.count("*").alias("nb_rows"), F.min("row_id").alias("first_row_id")
    )
    return (
        price_counts_df.groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("nb_rows").alias("nb_rows"),
            F.min("first_row_id").alias("first_row_id"),
            F.count("*").alias("nb_prices"),
            F.min("price").alias("prix_min"),
            F.max("price").alias("prix_max"),
        )
        .where("nb_rows > 1")
    )


def find_brand_key_violations(facts_df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """Return brand keys that are `missing`, `ambiguous` or `unused` in the dimension table."""
    fact_keys_df = facts_df.where("brand IS NOT NULL").selectExpr(
        "brand AS marque", "true AS is_fact"
    )
    dimension_keys_df = brands_df.selectExpr("marque", "false AS is_fact")
    fact_count = F.count_if("is_fact")
    key_count = F.count_if(~F.col("is_fact"))
    violation_type = (
        F.when(key_count == 0, "missing")
        .when(key_count > 1, "ambiguous")
        .when(fact_count == 0, "unused")
    )
    return (
        fact_keys_df.union(dimension_keys_df)
        .groupBy("marque")
        .agg(
            violation_type.alias("problem"),
            fact_count.alias("nb_facts"),
            key_count.alias("nb_keys"),
        )
        .where("problem IS NOT NULL")
    )


def find_derived_column_mismatches(facts_df: DataFrame) -> DataFrame:
    """Return fact rows whose derived columns are inconsistent with their price and rating."""
    segment = price_segment()
    premium = premium_flag()
    score = popularity()
    stored_score = F.col("score_popularite")
    # Add an epsilon so a difference equal to the tolerance passes despite floating-point error.
    is_close = F.abs(stored_score - score) <= POPULARITY_TOLERANCE + 1e-15
    return (
        nan_to_null(facts_df)
        .select(
            "fact_id",
            segment.alias("expected_segment"),
            premium.alias("expected_premium"),
            score.alias("expected_popularity"),
            (~segment.eqNullSafe(F.col("segment_prix"))).alias("segment_wrong"),
            (~premium.eqNullSafe(F.col("est_premium"))).alias("premium_wrong"),
            F.when(is_close | stored_score.eqNullSafe(score), False)
            .otherwise(True)
            .alias("popularity_wrong"),
        )
        .where("segment_wrong OR premium_wrong OR popularity_wrong")
    )


def find_spelling_variants(products_df: DataFrame) -> DataFrame:
    """Return brand names that differ from another only in case, whitespace or Unicode form.

    `usual_marque` is the canonical spelling: the one with the most products, with ties broken
    by sort order.
    """
    brands_df = products_df.groupBy(F.col("brand").alias("marque")).agg(
        F.count("*").alias("nb_produits")
    )
    brands_df = materialize(brands_df.withColumn("spelling", spelling_key("marque")))
    canonical_df = brands_df.groupBy("spelling").agg(
        F.count("*").alias("nb_spellings"),
        F.min_by("marque", F.struct(-F.col("nb_produits"), "marque")).alias(
            "usual_marque"
        ),
    )
    return join_lookup(
        brands_df, canonical_df.where("nb_spellings > 1"), ["spelling"]
    ).drop("spelling")
