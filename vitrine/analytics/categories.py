"""Breakdowns of the catalogue by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.domain import SKIN_FLAGS, TOP_N
from vitrine.storage.scratch import materialize


def cube(products: DataFrame) -> DataFrame:
    """Build a cube of counts and means by brand, category and segment. Null marks a subtotal."""
    # Pre-aggregate so that the eight grouping sets expand the totals instead of every product row.
    totals = products.groupBy(
        F.col("brand").alias("marque"),
        F.col("label").alias("categorie"),
        "segment_prix",
    ).agg(
        F.count("*").alias("n"),
        F.sum("est_premium").alias("premium"),
        F.sum("price").alias("price"),
        F.sum("rank").alias("rank"),
    )
    return totals.cube("marque", "categorie", "segment_prix").agg(
        F.sum("n").alias("nb_produits"),
        F.sum("premium").alias("nb_produits_premium"),
        (F.sum("price") / F.sum("n")).alias("prix_moyen"),
        (F.sum("rank") / F.sum("n")).alias("score_moyen"),
    )


def get_top_brands(products: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each category's top brands by product count, with their share and rating in it."""
    brand_stats = materialize(
        products.groupBy(
            F.col("label").alias("categorie"), F.col("brand").alias("marque")
        ).agg(F.count("*").alias("nb_produits"), F.avg("rank").alias("score_moyen"))
    )
    rank_window = Window.partitionBy("categorie").orderBy(
        F.desc("nb_produits"), "marque"
    )
    ranked = brand_stats.withColumn("place", F.row_number().over(rank_window))
    top_brands = ranked.where(F.col("place") <= top_n)
    totals = brand_stats.groupBy("categorie").agg(
        F.sum("nb_produits").alias("category_size")
    )
    return top_brands.join(totals, "categorie").select(
        "categorie",
        F.col("place").cast("bigint"),
        "marque",
        "nb_produits",
        (F.col("nb_produits") / F.col("category_size")).alias("category_share"),
        "score_moyen",
    )


def compute_skin_coverage(products: DataFrame) -> DataFrame:
    """Count suitable products per category and skin type, with their mean price and rating."""
    skin_type_stats = []
    for flag in SKIN_FLAGS:
        is_suitable = F.col(flag) == 1
        skin_type_stats.append(
            F.struct(
                F.lit(flag).alias("skin_type"),
                F.count("*").alias("nb_produits"),
                F.count_if(is_suitable).alias("nb_suitable"),
                F.count_if(F.isnull(flag)).alias("nb_unknown"),
                F.avg(F.when(is_suitable, F.col("price"))).alias("prix_moyen"),
                F.avg(F.when(is_suitable, F.col("rank"))).alias("score_moyen"),
            )
        )
    return (
        products.groupBy(F.col("label").alias("categorie"))
        .agg(F.array(*skin_type_stats).alias("per_type"))
        .select("categorie", F.inline("per_type"))
    )
