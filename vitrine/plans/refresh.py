"""Full refresh: rebuild the warehouse from an export, publish views, run checks and save reports.

A refresh depends only on its input and fully overwrites each table, so an interrupted refresh
can be recovered by rerunning it.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.analytics import reports
from vitrine.domain import BRANDS, CATEGORIES, EXPECTED_FIELDS, FACTS, STAGING
from vitrine.plans.extract import export_columns
from vitrine.plans.figures import GroupAggregates
from vitrine.plans.gate import save_quality_reports
from vitrine.plans.views import publish_models
from vitrine.quality.checks import PASS, QualityGateError, QualityReport
from vitrine.quality.profiling import LoadProfile, observe_profile
from vitrine.quality.suite import check_facts, with_brand_check
from vitrine.session import map_concurrently, run_concurrently, create_small_dataframe
from vitrine.sources.csv_files import ClassifiedRecords, read_csv_files
from vitrine.storage.scratch import scratch_scope
from vitrine.storage.warehouse import Warehouse
from vitrine.transform import star
from vitrine.transform.cleaning import (
    clean_records,
    deduplicate_with_counts,
    require_fields,
)
from vitrine.transform.enrichment import enrich

log = logging.getLogger(__name__)

MALFORMED_RECORDS = "staging.malformed_records"
LOAD_REPORT = "load"


@dataclass(frozen=True)
class RefreshReport:
    """Refresh results: raw data profile, table row counts, view statuses, checks and reports."""

    profile: LoadProfile
    tables: dict[str, int]
    views: dict[str, bool]
    quality: QualityReport
    reports: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return a single-row summary of the run."""
        counts = {
            "nb_lignes": self.profile.nb_rows,
            "nb_produits": self.tables[FACTS],
            "nb_marques": self.tables[BRANDS],
            "nb_categories": self.tables.get(CATEGORIES, 0),
            "nb_tables": len(self.tables),
            "nb_modeles": sum(self.views.values()),
            "nb_tests": len(self.quality.results),
            "nb_pass": len(self.quality.having(PASS)),
        }
        ddl = ", ".join([*(f"{name} bigint" for name in counts), "succes boolean"])
        return create_small_dataframe(
            self.quality.spark, [(*counts.values(), self.quality.succeeded)], ddl
        )


class RefreshFailedError(RuntimeError):
    """Raised when the loaded warehouse fails its quality checks. The load is not rolled back."""

    def __init__(self, report: RefreshReport, cause: QualityGateError):
        super().__init__(str(cause))
        self.report = report


def refresh_from_csv(
    path: str,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    max_columns: int | None = None,
) -> RefreshReport:
    """Run a full refresh from a single CSV file or a directory of part files.

    Raises `FileNotFoundError` before any write if the path is missing, and `ValueError` if the
    headers exceed `max_columns` columns. Records with too many fields are quarantined in
    `staging.malformed_records`.
    """
    with scratch_scope(warehouse.spark):
        export = read_csv_files(warehouse.spark, path)
        classified, _ = run_concurrently(
            warehouse.spark, lambda: ClassifiedRecords(export), lambda: export.listing
        )
        headers = export_columns(classified.headers(), max_columns)
        raw_df = export.pool(classified.loadable(headers))
        _, report = run_concurrently(
            warehouse.spark,
            lambda: warehouse.store(MALFORMED_RECORDS, classified.malformed()),
            lambda: refresh(raw_df, warehouse, strict=strict, headers=headers),
        )
    return report


def refresh(
    raw_df: DataFrame,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    headers: Mapping[str, str] | None = None,
) -> RefreshReport:
    """Run a full refresh from raw rows. Reports use `headers` as column labels, if provided.

    Raises `MissingColumnsError` before any write if a required column is absent. Raises
    `RefreshFailedError` after saving the reports if a check fails or, when `strict`, cannot run.
    """
    staging_df, profile = _load_staging(raw_df, warehouse)
    aggregates, (fact_count, fact_quality), profile_reports = run_concurrently(
        warehouse.spark,
        lambda: GroupAggregates(staging_df),
        lambda: (
            _store_facts(staging_df, warehouse),
            check_facts(warehouse.read(FACTS)),
        ),
        lambda: _save_profile(profile, headers or {}, warehouse),
    )
    (dimension_counts, views, quality, final_reports), group_reports = run_concurrently(
        warehouse.spark,
        lambda: _finalize_refresh(aggregates, fact_quality, warehouse),
        lambda: _save_reports(
            {
                "categories": aggregates.category_report,
                "segments": aggregates.segment_report,
            },
            warehouse,
        ),
    )
    row_counts = _table_sizes(profile, dimension_counts, fact_count)
    log.info("stored rows: %s", row_counts)
    saved_reports = final_reports | group_reports | profile_reports
    report = RefreshReport(profile, row_counts, views, quality, saved_reports)
    try:
        quality.enforce(strict=strict)
    except QualityGateError as error:
        raise RefreshFailedError(report, error) from error
    return report


def load_star(
    raw_df: DataFrame, warehouse: Warehouse
) -> tuple[dict[str, int], LoadProfile]:
    """Overwrite the star schema from raw rows and return its row counts and the raw data profile.

    The export is read and shuffled once to build the staging table, which feeds the other tables.
    If there is no `row_id` column, IDs are assigned in input order.
    """
    staging_df, profile = _load_staging(raw_df, warehouse)
    dimension_counts, fact_count = run_concurrently(
        warehouse.spark,
        lambda: _store_dimensions(GroupAggregates(staging_df), warehouse),
        lambda: _store_facts(staging_df, warehouse),
    )
    return _table_sizes(profile, dimension_counts, fact_count), profile


def _load_staging(
    raw_df: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, LoadProfile]:
    require_fields(raw_df)
    if missing := [field for field in EXPECTED_FIELDS if field not in raw_df.columns]:
        log.warning("the export lacks the columns %s", ", ".join(missing))
    if "row_id" not in raw_df.columns:
        raw_df = raw_df.withColumn("row_id", F.monotonically_increasing_id())

    deduplicated_df, get_profile = observe_profile(deduplicate_with_counts(raw_df))
    staging_df = warehouse.store(
        STAGING, enrich(clean_records(deduplicated_df.drop("nb_copies")))
    )
    profile = get_profile()
    log.info("read %d rows, and removed %s", profile.nb_rows, profile.nb_removed)
    return staging_df, profile


def _store_and_count(name: str, df: DataFrame, warehouse: Warehouse) -> int:
    """Write a table and return the row count observed during the write."""
    observation = Observation()
    warehouse.store(name, df.observe(observation, F.count("*").alias("nb_rows")))
    return observation.get["nb_rows"]


def _store_facts(staging_df: DataFrame, warehouse: Warehouse) -> int:
    return _store_and_count(FACTS, star.build_facts(staging_df), warehouse)


def _store_dimensions(
    aggregates: GroupAggregates, warehouse: Warehouse
) -> dict[str, int]:
    """Write the dimension tables and return their row counts.

    If the input has no category labels, any existing category table is emptied.
    """
    builders = {BRANDS: aggregates.brands}
    if aggregates.has_categories:
        builders[CATEGORIES] = aggregates.categories
    elif warehouse.table(CATEGORIES).exists():
        warehouse.store(CATEGORIES, aggregates.categories())
    row_counts = map_concurrently(
        warehouse.spark,
        lambda name: _store_and_count(name, builders[name](), warehouse),
        builders,
    )
    return dict(zip(builders, row_counts, strict=True))


def _table_sizes(
    profile: LoadProfile, dimension_counts: dict[str, int], fact_count: int
) -> dict[str, int]:
    staging_count = profile.nb_rows - sum(profile.nb_removed.values())
    return {STAGING: staging_count, **dimension_counts, FACTS: fact_count}


def _finalize_refresh(
    aggregates: GroupAggregates, fact_quality: QualityReport, warehouse: Warehouse
) -> tuple[dict[str, int], dict[str, bool], QualityReport, dict[str, DataFrame]]:
    """Write the dimensions, then run the dependent steps: views, brand check and top brands."""
    dimension_counts = _store_dimensions(aggregates, warehouse)
    brands_df = warehouse.read(BRANDS)

    def finalize_quality_checks() -> tuple[QualityReport, dict[str, DataFrame]]:
        quality = with_brand_check(fact_quality, brands_df)
        return quality, save_quality_reports(quality, warehouse)

    views, (quality, quality_reports), top_brands_df = run_concurrently(
        warehouse.spark,
        lambda: publish_models(warehouse),
        finalize_quality_checks,
        lambda: warehouse.save_report(
            "top_brands", reports.get_top_rated_brands(brands_df)
        ),
    )
    return (
        dimension_counts,
        views,
        quality,
        quality_reports | {"top_brands": top_brands_df},
    )


def _save_profile(
    profile: LoadProfile, headers: Mapping[str, str], warehouse: Warehouse
) -> dict[str, DataFrame]:
    builders = {
        "profile": lambda: profile.details().coalesce(1),
        LOAD_REPORT: lambda: profile.account(headers).coalesce(1),
    }
    return _save_reports(builders, warehouse)


def _save_reports(
    builders: Mapping[str, Callable[[], DataFrame]], warehouse: Warehouse
) -> dict[str, DataFrame]:
    saved_reports = map_concurrently(
        warehouse.spark,
        lambda name: warehouse.save_report(name, builders[name]()),
        builders,
    )
    return dict(zip(builders, saved_reports, strict=True))
