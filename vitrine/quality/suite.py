"""The ten standard warehouse quality checks, and breakdowns of their violations."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.domain import (
    BRANDS,
    FACTS,
    MAX_RATING,
    PREMIUM_PRICE_THRESHOLD,
    PRICE_SEGMENTS,
)
from vitrine.functions.numbers import nan_to_null
from vitrine.functions.times import utc_date
from vitrine.quality.checks import (
    FAIL,
    PASS,
    QualityReport,
    RowCheck,
    violates_implication,
    is_missing,
    is_not_in,
    is_outside,
    not_empty,
    run_checks,
)


def standard_row_checks() -> list[RowCheck]:
    """Return the nine row-level fact table checks, named as they appear in the report."""
    segments = (*PRICE_SEGMENTS.labels, PRICE_SEGMENTS.missing)
    premium_violation = violates_implication(
        F.col("est_premium") == 1, F.col("price") > PREMIUM_PRICE_THRESHOLD
    )
    return [
        RowCheck("not_null: nom_produit", is_missing("name")),
        RowCheck("not_null: marque", is_missing("brand")),
        RowCheck("not_null: prix", is_missing("price")),
        RowCheck("range: prix > 0", F.col("price") <= 0),
        RowCheck("range: score entre 0 et 5", is_outside("rank", 0, MAX_RATING)),
        RowCheck(
            "range: score_popularite entre 0 et 1", is_outside("score_popularite", 0, 1)
        ),
        RowCheck("accepted_values: segment_prix", is_not_in("segment_prix", segments)),
        RowCheck(
            "accepted_values: est_premium (0 ou 1)", is_not_in("est_premium", (0, 1))
        ),
        RowCheck("coherence: produit premium => prix > 60", premium_violation),
    ]


def check_facts(facts_df: DataFrame) -> QualityReport:
    """Run the nine row-level checks in a single scan."""
    checks = dict(enumerate(standard_row_checks(), start=1))
    return run_checks(facts_df.sparkSession, checks, {FACTS: facts_df})


def with_brand_check(report: QualityReport, brands_df: DataFrame) -> QualityReport:
    """Check that `brands_df` is not empty and return a copy of `report` with the result added."""
    brand_report = run_checks(
        report.spark, {len(report.results) + 1: not_empty(BRANDS)}, {BRANDS: brands_df}
    )
    return QualityReport(report.spark, report.results + brand_report.results)


def run_standard_suite(facts_df: DataFrame, brands_df: DataFrame) -> QualityReport:
    """Run the nine row-level checks on `facts_df`, then check that `brands_df` is not empty."""
    return with_brand_check(check_facts(facts_df), brands_df)


def list_violations(facts_df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return `fact_id`, `load_id` and `test` for each row and each check that it violates."""
    violated_checks = F.array(
        *(F.when(check.violation, check.name) for check in checks)
    )
    return (
        nan_to_null(facts_df)
        .where(reduce(or_, (check.violation for check in checks)))
        .select("fact_id", "load_id", F.explode(violated_checks).alias("test"))
        .where("test IS NOT NULL")
    )


def violations_by_day(facts_df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return row and violation counts, error rate and status per check and UTC `loaded_at` date."""
    check_results = (
        F.struct(
            F.lit(check.name).alias("test"),
            F.count_if(check.violation).alias("nb_erreurs"),
        )
        for check in checks
    )
    return (
        nan_to_null(facts_df)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(F.count("*").alias("nb_rows"), F.array(*check_results).alias("outcomes"))
        .select("load_date", "nb_rows", F.inline("outcomes"))
        .select(
            "load_date",
            "test",
            "nb_rows",
            "nb_erreurs",
            (F.col("nb_erreurs") / F.col("nb_rows")).alias("error_rate"),
            F.when(F.col("nb_erreurs") == 0, PASS).otherwise(FAIL).alias("statut"),
        )
    )


def violations_by_load(facts_df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Count total rows and rows that violate at least one check, per `load_id`."""
    has_violation = reduce(or_, (check.violation for check in checks))
    return (
        nan_to_null(facts_df)
        .groupBy("load_id")
        .agg(
            F.count("*").alias("nb_rows"),
            F.count_if(has_violation).alias("nb_bad_rows"),
        )
    )
