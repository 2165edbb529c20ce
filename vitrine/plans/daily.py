"""Daily load of supplier files, with support for backfills and reruns of any date.

The fact, rejected-file and malformed-record tables are partitioned by date. A date is logged only
after all three are written, so the dates of an interrupted run stay pending.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.domain import FACT_COLUMNS
from vitrine.functions.times import utc_date
from vitrine.session import map_concurrently, create_small_dataframe
from vitrine.sources.csv_files import ClassifiedRecords, parse_csv_contents
from vitrine.storage.partitioned import PartitionedTable
from vitrine.storage.scratch import scratch_scope
from vitrine.storage.warehouse import Warehouse
from vitrine.transform.enrichment import build_fingerprinted_facts

DAILY_FACTS = "mart.daily_facts"
REJECTED_FILES = "staging.daily_rejected_files"
MALFORMED_RECORDS = "staging.daily_malformed_records"
RUN_LOG = "staging.daily_runs"

_COUNT_COLUMNS = ["nb_rejected", "nb_records", "nb_loaded", "nb_new_brands"]


class DailyLoad:
    """Loads `files` (`file_id`, `received_at`, `content`) by UTC date of receipt.

    A record is stored under the date it was first received, so each date's output depends on all
    files up to that date. A date is therefore pending until its logged cumulative file count
    matches the input.
    """

    def __init__(self, files: DataFrame, warehouse: Warehouse):
        self.files = files.withColumn("run_date", utc_date("received_at"))
        self.warehouse = warehouse

    def run(self, start: date, end: date | None = None) -> DataFrame:
        """Load a date or date range, plus any earlier pending dates, and return the run log."""
        file_counts = self._arrivals(end or start)
        return self._run(
            {*self._due(file_counts), *(day for day in file_counts if day >= start)},
            file_counts,
        )

    def catch_up(self, until: date = date.max) -> DataFrame:
        """Backfill all pending dates in one batch and return the run log."""
        file_counts = self._arrivals(until)
        return self._run(self._due(file_counts), file_counts)

    def _arrivals(self, until: date) -> dict[date, tuple[int, int]]:
        """Return the daily and cumulative file counts for each date with files, through `until`."""
        counts = dict(sorted(self.files.groupBy("run_date").count().collect()))
        daily_stats = zip(counts, zip(counts.values(), accumulate(counts.values())))
        return {day: stats for day, stats in daily_stats if day <= until}

    def _due(self, file_counts: Mapping[date, tuple[int, int]]) -> set[date]:
        run_log = self.warehouse.table(RUN_LOG)
        if not run_log.exists():
            return set(file_counts)
        logged_totals = dict(
            run_log.read().select("run_date", "nb_files_so_far").collect()
        )
        return {
            day
            for day, (_, total) in file_counts.items()
            if logged_totals.get(day) != total
        }

    def _run(
        self, days: set[date], file_counts: Mapping[date, tuple[int, int]]
    ) -> DataFrame:
        run_log = self.warehouse.table(RUN_LOG)
        if days or not run_log.exists():
            log_df = create_small_dataframe(
                self.warehouse.spark,
                [(day, *file_counts[day]) for day in days],
                "run_date date, nb_files bigint, nb_files_so_far bigint",
            )
            with scratch_scope(self.warehouse.spark):
                for counts_df in self._load(
                    sorted(days), sorted(file_counts.keys() - days)
                ):
                    log_df = log_df.join(counts_df, "run_date", "left")
                if run_log.exists():
                    other_runs_df = run_log.read().where(
                        ~F.col("run_date").isin(sorted(days))
                    )
                    log_df = log_df.unionByName(other_runs_df.drop("nb_produits"))
                cumulative = F.sum("nb_loaded").over(Window.orderBy("run_date"))
                self.warehouse.store(
                    RUN_LOG, log_df.fillna(0).withColumn("nb_produits", cumulative)
                )
        return run_log.read().drop("nb_files_so_far")

    def _load(
        self, days: Sequence[date], other_days: Sequence[date]
    ) -> list[DataFrame]:
        """Overwrite the partitions for `days` and return each of `_COUNT_COLUMNS` by `run_date`."""
        files_df = self.files.where(F.col("run_date").isin(days))
        files_df = files_df.selectExpr("struct(run_date, file_id) AS file", "content")
        records = ClassifiedRecords(parse_csv_contents(files_df))
        valid_df, malformed_df, rejected_df = (
            df.selectExpr("file.*", "* EXCEPT (file)")
            for df in (
                records.loadable(),
                records.malformed(),
                records.rejected_files(files_df),
            )
        )
        facts = run_date_table(self.warehouse, DAILY_FACTS)
        new_facts = build_fingerprinted_facts(valid_df, "run_date").groupBy(
            "record", *FACT_COLUMNS
        )
        new_facts = new_facts.agg(F.min("run_date").alias("run_date"))
        if facts.exists():
            existing_df = facts.read(other_days).selectExpr(
                "record AS seen", "run_date AS seen_on"
            )
            new_facts = new_facts.join(
                existing_df, F.expr("record = seen AND seen_on < run_date"), "anti"
            )

        outputs = {
            DAILY_FACTS: new_facts,
            REJECTED_FILES: rejected_df,
            MALFORMED_RECORDS: malformed_df,
        }
        map_concurrently(
            self.warehouse.spark,
            lambda name: run_date_table(self.warehouse, name).replace_partitions(
                outputs[name], days
            ),
            outputs,
        )
        by_brand = facts.read([*days, *other_days]).groupBy("brand")
        dfs_to_count = (
            run_date_table(self.warehouse, REJECTED_FILES).read(days),
            valid_df.select("run_date").union(malformed_df.select("run_date")),
            facts.read(days),
            by_brand.agg(F.min("run_date").alias("run_date")),
        )
        return [
            df.groupBy("run_date").agg(F.count("*").alias(name))
            for name, df in zip(_COUNT_COLUMNS, dfs_to_count, strict=True)
        ]


def run_date_table(warehouse: Warehouse, name: str) -> PartitionedTable:
    """Return the daily load table `name`, partitioned by `run_date`."""
    return PartitionedTable(warehouse.spark, warehouse.path(name), "run_date")
