"""Hourly data quality metrics for the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.changes.feed import ACCEPTED, update_status
from vitrine.functions.times import utc_hour
from vitrine.quality.checks import FAIL, PASS
from vitrine.storage.partitioned import KeyedTable
from vitrine.storage.warehouse import Warehouse
from vitrine.streaming.job import StreamJob, deduplicate_updates, read_feed

FEED_QUALITY = "mart.feed_quality"
LATENESS_THRESHOLD = "1 HOUR"


def get_hourly_table(warehouse: Warehouse) -> KeyedTable:
    """Return the feed quality table, which has one row per hourly window."""
    return KeyedTable(warehouse.spark, warehouse.path(FEED_QUALITY), ["window_start"])


class FeedQualityJob(StreamJob):
    """Counts rejected, redelivered and late updates per UTC hour of event time.

    Event time is `changed_at`, falling back to `received_at`. There is no watermark: late rows
    update their original window, and only updated windows are rewritten.
    """

    def writers(self) -> list[DataStreamWriter]:
        events_df = read_feed(self.spark, self.landing).select(
            "update_id",
            utc_hour(F.coalesce("changed_at", "received_at")).alias("window_start"),
            (update_status() != ACCEPTED).alias("is_rejected"),
            F.expr(f"received_at > changed_at + INTERVAL {LATENESS_THRESHOLD}").alias(
                "is_late"
            ),
        )
        # Streaming does not support distinct counts, so count both raw and deduplicated events.
        deduplicated_df = deduplicate_updates(events_df).withColumn(
            "is_update", F.lit(True)
        )
        is_update = F.col("is_update")
        hourly_df = (
            deduplicated_df.union(events_df.withColumn("is_update", F.lit(False)))
            .groupBy("window_start")
            .agg(
                F.count_if(is_update).alias("nb_updates"),
                (F.count_if(~is_update) - F.count_if(is_update)).alias(
                    "nb_redelivered"
                ),
                F.count_if(is_update & F.col("is_rejected")).alias("nb_rejected"),
                F.count_if(is_update & F.col("is_late")).alias("nb_late"),
            )
            .withColumn(
                "statut", F.when(F.col("nb_rejected") == 0, PASS).otherwise(FAIL)
            )
        )
        # Rows hold cumulative totals, so upserting a replayed batch is idempotent.
        writer = self._writer(hourly_df, FEED_QUALITY).outputMode("update")
        return [
            writer.foreachBatch(lambda df, _: get_hourly_table(self.warehouse).add(df))
        ]

    def read(self) -> DataFrame:
        """Return the stored counts and status for each non-empty hourly window."""
        return get_hourly_table(self.warehouse).read()
