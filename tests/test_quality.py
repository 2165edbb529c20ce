"""Test data quality checks, quality gates and quarantining with deliberately invalid rows."""

import pytest
from pyspark.sql import functions as F

from tests.samples import NAN, export, make_fact, facts, make_product
from tests.support import assert_same_rows, collect_rows
from vitrine.domain import FACTS
from vitrine.plans import quarantine
from vitrine.plans.gate import CHECK_DETAILS, CHECK_SUMMARY, enforce_quality_gate
from vitrine.quality.checks import (
    ERROR,
    FAIL,
    PASS,
    CheckResult,
    QualityGateError,
    QualityReport,
    QueryCheck,
    RowCheck,
    is_missing,
    not_empty,
    run_checks,
)
from vitrine.quality.profiling import estimate_distinct
from vitrine.quality.suite import run_standard_suite, standard_row_checks
from vitrine.sources.dataset import read_table
from vitrine.transform.cleaning import clean

SINGLE_VIOLATION_FACTS = [
    make_fact(name=None),
    make_fact(brand=None),
    make_fact(price=NAN),
    make_fact(price=0.0),
    make_fact(rank=5.5),
    make_fact(score_popularite=1.1),
    make_fact(segment_prix="other"),
    make_fact(est_premium=2),
    make_fact(est_premium=1, price=60.0),
]
VALID_EDGE_CASE_FACTS = [
    make_fact(rank=NAN, segment_prix=None, est_premium=None),
    make_fact(price=100.0),
]


def outcomes(report: QualityReport) -> list[tuple[str, int]]:
    return [(result.status, result.nb_errors) for result in report.results]


def test_each_standard_check_detects_its_violation(spark):
    report = run_standard_suite(
        facts(spark, *SINGLE_VIOLATION_FACTS, *VALID_EDGE_CASE_FACTS), spark.range(0)
    )
    assert outcomes(report) == [(FAIL, 1)] * 10
    with pytest.raises(QualityGateError, match="10 of 10"):
        report.enforce()


def test_errored_check_fails_gate_only_in_strict_mode(spark):
    report = run_standard_suite(
        facts(spark, make_fact()).drop("score_popularite"), spark.range(1)
    )
    assert outcomes(report) == [(PASS, 0)] * 5 + [(ERROR, -1)] + [(PASS, 0)] * 4
    assert collect_rows(report.summary()) == [(10, 9, 0, 1, 90.0, "", True)]
    report.enforce()
    with pytest.raises(QualityGateError, match="score_popularite"):
        report.enforce(strict=True)


def test_quality_gate_saves_reports_before_raising(spark, warehouse):
    report = run_standard_suite(
        facts(spark, make_fact(name=None), make_fact(name=None)), spark.range(1)
    )
    for _ in range(2):
        with pytest.raises(QualityGateError, match=r"nom_produit \(FAIL, 2 errors\)"):
            enforce_quality_gate(report, warehouse)
    failed_checks = warehouse.report(CHECK_DETAILS).read().where("statut = 'FAIL'")
    assert collect_rows(failed_checks) == [(1, "not_null: nom_produit", FAIL, 2)]
    assert collect_rows(warehouse.report(CHECK_SUMMARY).read()) == [
        (10, 9, 1, 0, 90.0, "1", False)
    ]


def test_run_checks_handles_tolerances_custom_queries_and_runtime_errors(spark):
    checks = [
        RowCheck("within tolerance", is_missing("name"), tolerance=1),
        RowCheck("fails on the data", F.col("brand").cast("int") > 0),
        RowCheck("on an absent table", is_missing("name"), table="absent"),
        QueryCheck("any query", lambda tables: tables[FACTS].count(), tolerance=8),
        not_empty("absent"),
    ]
    report = run_checks(
        spark, dict(enumerate(checks)), {FACTS: facts(spark, *SINGLE_VIOLATION_FACTS)}
    )
    assert outcomes(report) == [
        (PASS, 1),
        (ERROR, -1),
        (ERROR, -1),
        (FAIL, 9),
        (ERROR, -1),
    ]


def test_unreadable_table_is_scanned_only_once(spark, tmp_path):
    # Deliberately write a corrupt Parquet file.
    (tmp_path / "part.parquet").write_text("not Parquet")
    corrupt_df = spark.read.schema(facts(spark).schema).parquet(str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    report = run_checks(
        spark, dict(enumerate(standard_row_checks())), {FACTS: corrupt_df}
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert outcomes(report) == [(ERROR, -1)] * 9
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))) <= 1


def test_run_checks_supports_hundreds_of_checks(spark):
    checks = {n: RowCheck(f"below {n}", F.col("id") < n) for n in range(600)}
    report = run_checks(spark, checks, {FACTS: spark.range(1000)})
    assert [result.nb_errors for result in report.results] == list(range(600))


@pytest.mark.parametrize(("nb_pass", "rate"), [(1, 6.2), (3, 18.8)])
def test_pass_rate_rounds_half_to_even(spark, nb_pass, rate):
    results = tuple(
        CheckResult(n, "", PASS if n < nb_pass else FAIL, 0) for n in range(16)
    )
    assert QualityReport(spark, results).pass_rate == rate


def test_rows_rejected_by_cleaning_are_quarantined_unchanged(
    spark, warehouse, awkward_dir
):
    quarantine.quarantine_rejected_rows(
        export(spark, make_product(price="stale")), warehouse
    )
    raw = read_table(spark, awkward_dir, "raw_products")
    rejected = quarantine.quarantine_rejected_rows(raw, warehouse)
    assert_same_rows(
        rejected.select(raw.columns), raw.join(clean(raw), "row_id", "left_anti")
    )


def test_facts_are_published_or_quarantined_unchanged(spark, warehouse):
    valid_facts = [make_fact(load_id=1, rank=NAN), make_fact(load_id=1)]
    df = facts(
        spark,
        *valid_facts,
        make_fact(load_id=2),
        make_fact(load_id=2, name=None, price=0.0),
    )
    for _ in range(2):
        load_statuses = quarantine.publish_sound_loads(df, warehouse)
    assert_same_rows(load_statuses, [(1, 2, 0, "published", 2), (2, 2, 1, "held", 0)])
    assert_same_rows(
        warehouse.read(quarantine.PUBLISHED_FACTS), df.where("load_id = 1")
    )
    assert_same_rows(warehouse.read(quarantine.HELD_FACTS), df.where("load_id = 2"))


def test_distinct_estimates_are_within_tolerance_across_cardinalities(spark):
    cardinalities = [1, 20, 1000, 50_000, 300_000]
    columns = [
        f"string(id % {cardinality}) AS of_{cardinality}"
        for cardinality in cardinalities
    ]
    columns += ["string(NULL) AS of_0", "repeat(' ', int(id % 3)) AS of_3"]
    raw = spark.range(300_000).selectExpr(*columns)
    estimates = collect_rows(estimate_distinct(raw))
    assert len(estimates) == len(raw.columns)
    for name, nb_values, estimate in estimates:
        cardinality = int(name.removeprefix("of_"))
        assert nb_values == (300_000 if cardinality else 0)
        assert estimate == pytest.approx(cardinality, rel=0.02)
