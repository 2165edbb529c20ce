"""Readers for datasets: directories that store each input table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.storage.files import opening_input
from vitrine.transform.enrichment import select_product_columns


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. Raises `FileNotFoundError` if the path does not exist."""
    with opening_input():
        return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a dataset."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_products(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns, which may be derived, from the latest export's cleaned rows."""
    return select_product_columns(read_table(spark, data_dir, "raw_products"), *columns)
