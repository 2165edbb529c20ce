"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered folder and is committed only once Spark adds the `_SUCCESS`
marker. Existing files are never overwritten or deleted. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from vitrine.storage import files

# Commit types: full overwrite, append and partition overwrite.
FULL, PART, SWAP = "full", "part", "swap"

_FOLDER_NAME = re.compile(rf"(\d{{10}})-({FULL}|{PART}|{SWAP})(?:-([\w-]+))?")


class TableCommit(NamedTuple):
    """Metadata for a single write and its numbered folder."""

    number: int
    kind: str
    batch: str | None
    folder: str


class StoredTable:
    """A table consisting of its latest full overwrite and any subsequent appends.

    A write can record the ID of its input batch, which is used to detect replays.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known_schema: dict[int, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a completed commit, even an empty one."""
        return any(self._live_writes())

    def latest_folder(self) -> str | None:
        """Return the folder of the latest completed commit, if any."""
        return next((commit.folder for commit in self._live_writes()), None)

    def batch(self, writes_ago: int = 0) -> str | None:
        """Return the latest batch ID, or an earlier one back to the last full overwrite."""
        batch_ids = (
            commit.batch for commit in self._live_writes() if commit.kind != SWAP
        )
        return next(islice(batch_ids, writes_ago, None), None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        reader = self.spark.read
        if schema := self._known_schema.get(self._last_write().number):
            reader = reader.schema(schema)
        return reader.parquet(*(commit.folder for commit in self._live_writes()))

    def replace(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, self._next_write(FULL, batch_id))

    def add(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append `df` unless it is a replay of the last committed batch."""
        if batch_id is None or batch_id != self.batch():
            self._write(df, self._next_write(PART, batch_id))

    def superseded_folders(self) -> list[str]:
        """Return folders of old versions and aborted writes that a retention job can delete."""
        active = set(self._live_writes())
        latest_version = max((commit.number for commit in active), default=0)
        return [
            c.folder
            for c in self._writes()
            if c.number < latest_version and c not in active
        ]

    def _writes(self) -> list[TableCommit]:
        matches = map(_FOLDER_NAME.fullmatch, files.list_names(self.spark, self.path))
        return [
            TableCommit(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]

    def _live_writes(self) -> Iterator[TableCommit]:
        """Yield completed commits, newest first, up to and including the last full overwrite."""
        for commit in reversed(self._writes()):
            if files.exists(self.spark, f"{commit.folder}/_SUCCESS"):
                yield commit
                if commit.kind == FULL:
                    return

    def _last_write(self) -> TableCommit:
        for commit in self._live_writes():
            return commit
        raise FileNotFoundError(f"no table is stored at {self.path}")

    def _next_write(self, kind: str, batch_id: str | None = None) -> TableCommit:
        version = 1 + max((commit.number for commit in self._writes()), default=0)
        folder_name = f"{version:010d}-{kind}" + (f"-{batch_id}" if batch_id else "")
        if not _FOLDER_NAME.fullmatch(folder_name):
            raise ValueError(f"not a batch name: {batch_id!r}")
        return TableCommit(version, kind, batch_id, f"{self.path}/{folder_name}")

    def _write(self, df: DataFrame, commit: TableCommit) -> None:
        self._writer(df).parquet(commit.folder)
        self._known_schema = {commit.number: df.schema}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
