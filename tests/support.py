"""Helpers for comparing results."""

import math
import os
import time
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.samples import SCHEMAS
from vitrine.storage.scratch import new_scratch_path


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or repr(
            left
        ) == repr(right)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine significant digits."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else list(map(tuple, expected))
    )
    actual_rows = collect_rows(actual)
    for left, right in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of a dataset."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual_df` has the columns, types and rows that DuckDB returns for `sql`."""
    expected = run_sql(sql, data_dir)
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_with_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run `job` and return its rows and the shuffle bytes written by the local executor."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    shuffle_counter = registry.getCounters()["shuffleBytesWritten"]
    bytes_before = shuffle_counter.getCount()
    return collect_rows(job()), shuffle_counter.getCount() - bytes_before


def _get_temp_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the sizes of this application's shuffle and scratch files, keyed by path."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    scratch_dir = os.path.dirname(urlparse(new_scratch_path(spark, "table")).path)
    sizes = {}
    for root in [*block_manager.localDirsString(), scratch_dir]:
        for path in (
            f"{dirpath}/{name}"
            for dirpath, _, filenames in os.walk(root)
            for name in filenames
        ):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes


@contextmanager
def leaving_on_disk(spark: SparkSession, most_bytes: int):
    """Assert that the `with` block leaves at most `most_bytes` of new shuffle and scratch files."""
    existing_files = _get_temp_file_sizes(spark)
    yield
    # Poll, because Spark removes shuffle files asynchronously.
    for _ in range(20):
        leftover_bytes = sum(
            size
            for path, size in _get_temp_file_sizes(spark).items()
            if path not in existing_files
        )
        if leftover_bytes <= most_bytes:
            break
        time.sleep(0.1)
    assert (
        leftover_bytes <= most_bytes
    ), f"{leftover_bytes} bytes are left, more than {most_bytes}"
