"""Shared readers, query lifecycle and checkpointing for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from vitrine.changes.feed import FEED_SCHEMA
from vitrine.session import BATCH_BYTES, session_defaults
from vitrine.storage import files
from vitrine.storage.scratch import scratch_scope
from vitrine.storage.warehouse import Warehouse

_STREAM_DEFAULTS = {
    # Duplicates can arrive arbitrarily late, so no watermark may evict the deduplication state.
    # RocksDB keeps that state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark would otherwise launch one task per file in a batch just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def create_landing_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that discovers all new files in a folder recursively."""
    # The default maxFileAge silently skips late files over a week older than the newest file.
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def read_feed(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the change feed as a stream of Parquet files from `landing_path`."""
    reader = create_landing_reader(spark, FEED_SCHEMA)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.get(spark)).parquet(
        landing_path
    )


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `update_id`, however late the duplicates arrive."""
    return updates_df.dropDuplicates(["update_id"])


class StreamJob(ABC):
    """Base class for jobs that stream from a landing folder into a warehouse.

    Checkpoints are stored in the warehouse, so a new job with the same landing and warehouse
    paths resumes where the previous one stopped, without data loss or duplicates.
    """

    def __init__(self, landing_path: str, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.landing = landing_path
        self.warehouse = warehouse

    @abstractmethod
    def writers(self) -> list[DataStreamWriter]:
        """Return the job's stream writers in dependency order, upstream first."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        with session_defaults(self.spark, _STREAM_DEFAULTS):
            for writer in self._open():
                writer.trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as `1 minute`. They run until stopped."""
        with session_defaults(self.spark, _STREAM_DEFAULTS):
            return [
                writer.trigger(processingTime=interval).start()
                for writer in self._open()
            ]

    def _open(self) -> list[DataStreamWriter]:
        with files.opening_input():
            return self.writers()

    def _writer(self, df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        checkpoint_path = f"{self.warehouse.root}/checkpoints/{checkpoint_name}"
        return df.writeStream.option("checkpointLocation", checkpoint_path)

    def _append_to(self, df: DataFrame, table_name: str) -> DataStreamWriter:
        """Append through Spark's file sink, whose metadata log gives exactly-once output."""
        writer = self._writer(df, table_name).format("parquet")
        return writer.option("path", self.warehouse.path(table_name))

    def _read_appended(self, table_name: str, template_df: DataFrame) -> DataFrame:
        """Read `_append_to` output with `template_df`'s schema. Empty before the first batch."""
        path = self.warehouse.path(table_name)
        paths = [path] if files.exists(self.spark, path) else []
        return self.spark.read.schema(template_df.schema).parquet(*paths)

    def _for_each_batch(
        self,
        df: DataFrame,
        checkpoint_name: str,
        handler: Callable[[DataFrame, str], None],
    ) -> DataStreamWriter:
        """Call `handler` with each micro-batch and a batch ID that is stable across replays."""

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            # Epoch IDs reset with a new checkpoint, but the query ID changes too, avoiding clashes.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                handler(batch_df, f"{query_id}-{epoch_id}")

        return self._writer(df, checkpoint_name).foreachBatch(process_batch)
