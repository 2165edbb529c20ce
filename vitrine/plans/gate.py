"""Data quality gate: save the check results, then fail the run if any check failed."""

from pyspark.sql import DataFrame

from vitrine.quality.checks import QualityReport
from vitrine.session import map_concurrently
from vitrine.storage.warehouse import Warehouse

CHECK_DETAILS = "quality"
CHECK_SUMMARY = "quality_summary"


def save_quality_reports(
    report: QualityReport, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Save each check's status and error count, plus a summary. Returns both reports by name."""
    tables = {CHECK_DETAILS: report.details(), CHECK_SUMMARY: report.summary()}
    saved_reports = map_concurrently(
        warehouse.spark,
        lambda name: warehouse.save_report(name, tables[name].coalesce(1)),
        tables,
    )
    return dict(zip(tables, saved_reports, strict=True))


def enforce_quality_gate(
    report: QualityReport, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Save the reports, then raise `QualityGateError` on any FAIL or, if `strict`, any ERROR."""
    save_quality_reports(report, warehouse)
    report.enforce(strict=strict)
