"""Partitioned tables that support partition pruning and partition-level overwrites."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.session import shuffle_partitions
from vitrine.storage import files
from vitrine.storage.tables import FULL, SWAP, StoredTable, TableCommit

LAYOUT_FILE = "_layout.json"

_PARTITION = "partition"
_WRITE_NO = "write_no"


class PartitionedTable(StoredTable):
    """A table partitioned by an integer or date `column`, with one folder per value.

    Each commit records its schema and the partitions it overwrites, since it may contain no rows.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column
        self._layouts: dict[TableCommit, dict] = {}

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = self._folders()
        selected = folders if partitions is None else map(str, partitions)
        return self._scan(
            chain.from_iterable(folders.get(partition, ()) for partition in selected)
        )

    def replace_partitions(self, df: DataFrame, partitions: Collection) -> None:
        """Atomically overwrite `partitions` with `df`, leaving other partitions unchanged."""
        self._write(df, self._next_write(SWAP), replaces=list(map(str, partitions)))

    def superseded_folders(self) -> list[str]:
        """Return obsolete folders, including those of overwritten partitions."""
        active = set(chain.from_iterable(self._folders().values()))
        written = (
            f
            for commit in self._live_writes()
            for f in self._layout(commit)["folders"].values()
        )
        return super().superseded_folders() + sorted(set(written) - active)

    def _live_writes(self) -> Iterator[TableCommit]:
        """Yield active commits, stopping early once every bucket has been overwritten.

        Stopping early never omits the last two batches.
        """
        overwritten, num_batches = set(), 0
        for commit in super()._live_writes():
            yield commit
            overwritten.update(self._layout(commit).get("replaces", ()))
            num_batches += commit.kind != SWAP
            if num_batches > 1 and len(overwritten) == self._layout(commit).get(
                "nb_buckets"
            ):
                return

    def _folders(self) -> dict[str, list[str]]:
        """Map each partition to its active folders, newest first."""
        folders, overwritten = defaultdict(list), set()
        for layout in map(self._layout, self._live_writes()):
            for partition in layout["folders"].keys() - overwritten:
                folders[partition].append(layout["folders"][partition])
            overwritten.update(layout.get("replaces", ()))
        return folders

    def _layout(self, commit: TableCommit) -> dict:
        if commit not in self._layouts:
            names = (
                name.partition("=")
                for name in files.list_names(self.spark, commit.folder)
            )
            folders = {
                v: f"{commit.folder}/{key}={v}"
                for key, _, v in names
                if key == _PARTITION
            }
            metadata = json.loads(
                files.read_text(self.spark, f"{commit.folder}/{LAYOUT_FILE}")
            )
            self._layouts[commit] = metadata | {"folders": folders}
        return self._layouts[commit]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self._layout(self._last_write())["schema"])
        return self.spark.read.schema(schema).parquet(
            *sorted(folders), recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, commit: TableCommit, **metadata) -> None:
        layout = json.dumps({"schema": df.schema.jsonValue(), **metadata})
        files.write_text(self.spark, f"{commit.folder}/{LAYOUT_FILE}", layout)
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.withColumn(_PARTITION, F.col(self.column)).hint(
            "rebalance", _PARTITION
        )
        self._writer(rebalanced_df).parquet(
            commit.folder, mode="append", partitionBy=_PARTITION
        )


class KeyedTable(PartitionedTable):
    """A table with upsert semantics and one row per non-null key.

    Rows are hash-bucketed by key. An upsert writes only the incoming rows, and a lookup scans only
    the buckets for its keys. A bucket with more than `compact_after` parts is compacted
    independently. The bucket count is the shuffle partition count of the session that last
    overwrote the table, or first wrote to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 30,
    ):
        super().__init__(spark, path, "key_bucket")
        self.key = list(key)
        self.compact_after = compact_after

    def bucket(self) -> Column:
        """Return an expression that computes the bucket ID from the key columns."""
        return self._bucket_among(self._nb_buckets())

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the keys in `df`."""
        return [bucket for (bucket,) in df.select(self.bucket()).distinct().collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the latest row for each key, optionally limited to the given buckets."""
        folders = self._folders()
        buckets = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        # A bucket's oldest part holds most of its data and does not need sorting with the deltas.
        base_df = self._scan(folders[bucket][-1] for bucket in buckets).drop(
            _WRITE_NO, self.column
        )
        if not (
            delta_folders := [
                folder for bucket in buckets for folder in folders[bucket][:-1]
            ]
        ):
            return base_df
        delta_df = self._scan(delta_folders)
        return self._newest(delta_df).unionByName(
            base_df.join(delta_df, self.key, "left_anti")
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in `df`. Evaluates `df` twice."""
        keys_df = df.select(self.key).distinct()
        return self._newest(
            super().read(self.buckets_of(df)).join(keys_df, self.key, "left_semi")
        )

    def latest_rows(self) -> DataFrame:
        """Return the rows of the latest commit, ignoring partition overwrites."""
        commit = next(commit for commit in self._live_writes() if commit.kind != SWAP)
        return self._scan(self._layout(commit)["folders"].values()).drop(
            _WRITE_NO, self.column
        )

    def add(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert `df` unless the batch is a replay, then compact buckets over the threshold."""
        super().add(df, batch_id)
        parts = self._folders()
        if to_compact := [
            bucket for bucket in parts if len(parts[bucket]) > self.compact_after
        ]:
            self.replace_partitions(self.read(to_compact), to_compact)

    def _nb_buckets(self) -> int:
        if self.exists():
            return self._layout(self._last_write())["nb_buckets"]
        return shuffle_partitions(self.spark)

    def _bucket_among(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(num_buckets))

    def _write(self, df: DataFrame, commit: TableCommit, **metadata) -> None:
        num_buckets = (
            shuffle_partitions(self.spark)
            if commit.kind == FULL
            else self._nb_buckets()
        )
        system_cols = {
            _WRITE_NO: F.lit(commit.number),
            self.column: self._bucket_among(num_buckets),
        }
        super()._write(
            df.withColumns(system_cols), commit, nb_buckets=num_buckets, **metadata
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc(_WRITE_NO))
        )
        latest_df = versions_df.withColumn("_age", row_number).where("_age = 1")
        return latest_df.drop("_age", _WRITE_NO, self.column)
