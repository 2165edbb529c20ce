"""Streaming validation of the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.changes.feed import (
    ACCEPTED,
    FEED_SCHEMA,
    accepted_updates,
    rejected_updates,
)
from vitrine.session import map_concurrently, create_small_dataframe
from vitrine.storage.scratch import materialize
from vitrine.streaming.job import StreamJob, deduplicate_updates, read_feed
from vitrine.transform.cleaning import strip_text

ACCEPTED_UPDATES = "staging.accepted_updates"
QUARANTINED_UPDATES = "staging.quarantined_updates"

_ROUTES = {ACCEPTED_UPDATES: accepted_updates, QUARANTINED_UPDATES: rejected_updates}


class CleanUpdatesJob(StreamJob):
    """Deduplicates updates, cleans and stages valid ones, and quarantines the rest unmodified."""

    def writers(self) -> list[DataStreamWriter]:
        updates_df = deduplicate_updates(read_feed(self.spark, self.landing))
        return [self._for_each_batch(updates_df, "staging.updates", self._route)]

    def read(self) -> DataFrame:
        """Return all accepted and quarantined updates with their `status` and cleaned values."""
        accepted_df, quarantined_df = map(self._read_table, _ROUTES)
        common_cols = ["update_id", "status", "op", "changed_at", "brand", "name"]
        return (
            accepted_df.withColumn("status", F.lit(ACCEPTED))
            .select(*common_cols, "label", "price", "rank")
            .unionByName(
                strip_text(quarantined_df.select(common_cols)), allowMissingColumns=True
            )
        )

    def _read_table(self, name: str) -> DataFrame:
        if (table := self.warehouse.table(name)).exists():
            return table.read()
        return _ROUTES[name](create_small_dataframe(self.spark, [], FEED_SCHEMA))

    def _route(self, updates_df: DataFrame, batch_id: str) -> None:
        # Consume the whole batch, even on replay, so every row reaches the deduplication state.
        updates_df = materialize(updates_df)
        map_concurrently(
            self.spark,
            lambda name: self.warehouse.table(name).add(
                _ROUTES[name](updates_df), batch_id
            ),
            _ROUTES,
        )
