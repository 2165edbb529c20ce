"""Queries on the CSV files stored in a dataset's `catalog_files` table."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.csv_files import CsvFiles, parse_csv_contents
from vitrine.sources.csv_profiles import infer_types, locate_columns
from vitrine.sources.dataset import read_table


def _read_dataset_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    table = read_table(spark, data_dir, "catalog_files")
    return parse_csv_contents(table.withColumnRenamed("file_id", "file"))


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and position of the six expected columns in each file."""
    return locate_columns(_read_dataset_files(spark, data_dir)).withColumnRenamed(
        "file", "file_id"
    )


def profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's column types and null counts, to detect numbers that arrive as text."""
    return infer_types(_read_dataset_files(spark, data_dir)).withColumnRenamed(
        "file", "file_id"
    )
