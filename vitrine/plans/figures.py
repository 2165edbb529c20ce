"""Build both dimensions and the category and segment reports in one scan of the staging table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.analytics.models import REPORT_ROUNDING_MODE
from vitrine.functions.rounding import (
    SUM_PARTS,
    RoundingMode,
    mean_of_totals_sql,
    parts_sql,
    rounded_ratio_sql,
)
from vitrine.operators.ordering import RowNumberer
from vitrine.transform.star import BRAND_ROUNDING_MODE

_GROUPINGS = ("brand", "label", "segment_prix")
_MEANS = {"price": "prix_moyen", "rank": "score_moyen"}


class GroupAggregates:
    """Materialized aggregates of enriched products by brand, category and price segment.

    Categories are skipped if the input has no `label` column.
    """

    def __init__(self, products: DataFrame):
        group_cols = [name for name in _GROUPINGS if name in products.columns]
        self.has_categories = "label" in group_cols

        # Decimal conversion dominates the cost, so do it before unpivot copies rows per grouping.
        sum_exprs = {"nb_produits": "1", "nb_premium": "int(est_premium <=> 1)"}
        for measure in _MEANS:
            sum_exprs[f"nb_{measure}"] = f"int({measure} IS NOT NULL)"
            sum_exprs |= zip(_part_names(measure), parts_sql(measure), strict=True)
        unpivoted_df = products.selectExpr(
            "row_id",
            *group_cols,
            *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
        ).unpivot(["row_id", *sum_exprs], group_cols, "grouped_by", "name")
        totals = unpivoted_df.groupBy("grouped_by", "name").agg(
            F.min("row_id").alias("first_row_id"),
            *(F.sum(name).alias(name) for name in sum_exprs),
        )
        self._groups = RowNumberer(totals)

    def brands(self) -> DataFrame:
        """Return the brand dimension, equivalent to `build_brands`."""
        brands_df = self._groups.add("marque_id", ["name"], _is_grouped_by("brand"))
        mean_exprs = _means_sql(BRAND_ROUNDING_MODE, as_double=True)
        return brands_df.selectExpr(
            "name AS marque", "nb_produits", *mean_exprs, "marque_id"
        )

    def categories(self) -> DataFrame:
        """Return the category dimension, equivalent to `build_categories`."""
        categories_df = self._groups.add(
            "categorie_id", ["first_row_id"], _is_grouped_by("label")
        )
        return categories_df.selectExpr("name AS categorie", "categorie_id")

    def category_report(self) -> DataFrame:
        """Return categories by descending mean rating, equivalent to `rank_categories`."""
        sort_order = [F.expr(_mean_sql("rank", REPORT_ROUNDING_MODE)).desc(), "name"]
        pct_sql = rounded_ratio_sql(
            "100 * nb_premium", "nb_produits", REPORT_ROUNDING_MODE, 1
        )
        metrics = [
            "nb_produits",
            *_means_sql(REPORT_ROUNDING_MODE),
            f"{pct_sql} AS pct_premium",
        ]
        ranked_df = self._groups.add("line_no", sort_order, _is_grouped_by("label"))
        return ranked_df.selectExpr("line_no", "name AS categorie", *metrics).orderBy(
            "line_no"
        )

    def segment_report(self) -> DataFrame:
        """Return the few segments by ascending mean price, equivalent to `summarize_segments`."""
        totals = self._groups.rows.where(_is_grouped_by("segment_prix"))
        report = totals.selectExpr(
            "name AS segment_prix", "nb_produits", *_means_sql(REPORT_ROUNDING_MODE)
        )
        return report.coalesce(1).sortWithinPartitions("prix_moyen")


def _is_grouped_by(group_col: str) -> Column:
    return F.col("grouped_by") == group_col


def _part_names(measure: str) -> list[str]:
    return [f"{measure}_{part}" for part in SUM_PARTS]


def _mean_sql(measure: str, mode: RoundingMode, *, as_double: bool = False) -> str:
    return mean_of_totals_sql(
        _part_names(measure), f"nb_{measure}", mode, as_double=as_double
    )


def _means_sql(mode: RoundingMode, *, as_double: bool = False) -> list[str]:
    return [
        f"{_mean_sql(m, mode, as_double=as_double)} AS {name}"
        for m, name in _MEANS.items()
    ]
