"""Full refresh from supplier CSV files, which may have different headers or be invalid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.domain import STAGING
from vitrine.plans.refresh import MALFORMED_RECORDS, load_star
from vitrine.plans.views import publish_models
from vitrine.session import run_concurrently
from vitrine.sources.csv_files import CsvFolder, ClassifiedRecords, read_csv_files
from vitrine.storage.scratch import scratch_scope
from vitrine.storage.warehouse import Warehouse

REJECTED_FILES = "staging.rejected_files"


def refresh_from_folder(path: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild the star schema and its views from the files under `path`. Returns a per-file report.

    Files are combined in path order, so a duplicate record is attributed to the first file that
    contains it and a resent file loads no rows. Missing columns are null and unexpected columns are
    ignored. Rejected files and malformed records are quarantined in staging tables. The report is
    also saved as `files`.
    """
    with scratch_scope(warehouse.spark):
        folder = read_csv_files(warehouse.spark, path)
        records = ClassifiedRecords(folder)
        run_concurrently(
            warehouse.spark,
            lambda: load_star(folder.pool(records.loadable()), warehouse),
            lambda: warehouse.store(
                REJECTED_FILES, records.rejected_files(folder.paths)
            ),
            lambda: warehouse.store(MALFORMED_RECORDS, records.malformed()),
        )
        publish_models(warehouse)
        return warehouse.save_report(
            "files", _build_file_report(folder, records, warehouse)
        )


def _build_file_report(
    folder: CsvFolder, records: ClassifiedRecords, warehouse: Warehouse
) -> DataFrame:
    """Return each file's `status` and its counts of read, malformed and loaded records."""

    def count_by(df: DataFrame, key: str, count_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(count_col))

    rejected_df = warehouse.read(REJECTED_FILES).select(
        "file", F.lit("rejected").alias("status")
    )
    staged_df = warehouse.read(STAGING).withColumn("file_no", folder.file_no())
    return (
        folder.listing.join(rejected_df, "file", "left")
        .join(count_by(records.loadable(), "file", "nb_sound"), "file", "left")
        .join(count_by(records.malformed(), "file", "nb_malformed"), "file", "left")
        .join(count_by(staged_df, "file_no", "nb_loaded"), "file_no", "left")
        .fillna({"status": "loaded", "nb_sound": 0, "nb_malformed": 0, "nb_loaded": 0})
        .withColumn("nb_records", F.col("nb_sound") + F.col("nb_malformed"))
        .select("file", "status", "nb_records", "nb_malformed", "nb_loaded")
    )
