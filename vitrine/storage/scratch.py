"""Intermediate tables in the cluster's shared checkpoint directory.

They survive executor loss, so a job can recover from the last materialized table.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import shuffle_cleanup
from vitrine.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COMPACT_ROW_GROUP_BYTES = 4 << 20

_run_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_run_folder(spark: SparkSession) -> TemporaryFolder:
    path_prefix = (
        f"{_get_scratch_root(spark)}/vitrine-{spark.sparkContext.applicationId}"
    )
    if path_prefix not in _run_folders:
        _run_folders[path_prefix] = TemporaryFolder(spark, path_prefix)
    return _run_folders[path_prefix]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared storage path, scoped to the application or `scratch_scope`."""
    folder = _scope_folder.get() or _get_run_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Intended for long-running applications."""
    folder = TemporaryFolder(spark, f"{_get_run_folder(spark).path}/scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def temporary_table(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the result of `job` and delete its scratch tables on exit.

    Scratch tables created by the `with` block itself are retained.
    """
    outer_folder = _scope_folder.get()
    with scratch_scope(spark):
        result_df = job()
        _scope_folder.set(outer_folder)
        yield result_df


def materialize(
    df: DataFrame, *, row_group_bytes: int | None = None, compression: str | None = None
) -> DataFrame:
    """Evaluate `df` once into a scratch table and return a DataFrame backed by that table."""
    return _store(
        df, new_scratch_path(df.sparkSession, "table"), row_group_bytes, compression
    )


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame with zstd and small row groups for parallel reads."""
    return materialize(df, row_group_bytes=_COMPACT_ROW_GROUP_BYTES, compression="zstd")


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and clean up its intermediate data.

    Shuffle files are deleted after each step, and scratch tables when the job ends.
    """
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark), shuffle_cleanup(spark):
        return _store(job(), path)


def _store(
    df: DataFrame,
    path: str,
    row_group_bytes: int | None = None,
    compression: str | None = None,
) -> DataFrame:
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
