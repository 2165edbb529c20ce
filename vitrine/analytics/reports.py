"""Summary reports generated at the end of a refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.models import REPORT_ROUNDING_MODE
from vitrine.domain import BRAND_POSITIONS, MEASURES, TOP_N
from vitrine.functions.rounding import (
    SUM_PARTS,
    mean_of_totals_sql,
    parts_sql,
    rounded_mean_sql,
    rounded_ratio_sql,
)
from vitrine.operators.ordering import with_row_number


def _count_and_means() -> list[Column]:
    return [
        F.count("*").alias("nb_produits"),
        F.expr(rounded_mean_sql("price", REPORT_ROUNDING_MODE)).alias("prix_moyen"),
        F.expr(rounded_mean_sql("rank", REPORT_ROUNDING_MODE)).alias("score_moyen"),
    ]


def get_top_rated_brands(brands: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top-rated brands in the brand dimension, with their price positioning."""
    position = BRAND_POSITIONS.of("prix_moyen").alias("positionnement")
    return (
        brands.select("marque", "nb_produits", "prix_moyen", "score_moyen", position)
        .orderBy(F.desc("score_moyen"), "marque")
        .limit(top_n)
    )


def rank_categories(facts: DataFrame) -> DataFrame:
    """Rank categories by descending rating (`line_no`), with counts, means and premium share."""
    pct_sql = rounded_ratio_sql(
        "100 * count_if(est_premium = 1)", "count(*)", REPORT_ROUNDING_MODE, 1
    )
    categories = facts.groupBy(F.col("label").alias("categorie")).agg(
        *_count_and_means(), F.expr(pct_sql).alias("pct_premium")
    )
    ranked = with_row_number(
        categories, "line_no", [F.desc("score_moyen"), "categorie"]
    )
    return ranked.select("line_no", *categories.columns).orderBy("line_no")


def summarize_segments(facts: DataFrame) -> DataFrame:
    """Return the count, mean price and mean rating of the few price segments, cheapest first."""
    segments = facts.groupBy("segment_prix").agg(*_count_and_means())
    return segments.coalesce(1).sortWithinPartitions("prix_moyen")


def summarize_warehouse(facts: DataFrame) -> DataFrame:
    """Return overall product, brand and category counts and mean price, rating and ingredient count."""
    label = "label" if "label" in facts.columns else "string(NULL)"
    nb_ingredients = (
        "nb_ingredients" if "nb_ingredients" in facts.columns else "int(NULL)"
    )
    agg_exprs = {
        "n": "count(*)",
        "listed": f"sum({nb_ingredients})",
        "lists": f"count({nb_ingredients})",
    }
    means = []
    for measure in MEASURES:
        names = [f"{measure}_{part}" for part in SUM_PARTS]
        agg_exprs |= {
            name: f"sum({part})" for name, part in zip(names, parts_sql(measure))
        }
        agg_exprs[f"nb_{measure}"] = f"count({measure})"
        sums = [f"sum({name})" for name in names]
        means.append(
            mean_of_totals_sql(sums, f"sum(nb_{measure})", REPORT_ROUNDING_MODE)
        )

    # Two distinct counts triple their input rows, so pre-aggregate by brand and label.
    totals = facts.groupBy("brand", F.expr(label).alias("label")).agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    return totals.selectExpr(
        "coalesce(sum(n), 0) AS nb_produits",
        "count(DISTINCT brand) AS nb_marques",
        "count(DISTINCT label) AS nb_categories",
        f"{means[0]} AS prix_moyen",
        f"{means[1]} AS score_moyen",
        "try_divide(sum(listed), sum(lists)) AS nb_ingredients_moyen",
    )
