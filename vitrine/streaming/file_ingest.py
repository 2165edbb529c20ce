"""Streaming ingestion of supplier CSV files into a fact table."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vitrine.domain import PRODUCT_FIELDS
from vitrine.session import run_concurrently, create_small_dataframe
from vitrine.sources.csv_files import CsvFiles, ClassifiedRecords, is_single_task_file
from vitrine.sources.overlooked import create_proxy_files, resolve_original_path
from vitrine.storage.files import to_literal_path
from vitrine.streaming.job import StreamJob, create_landing_reader
from vitrine.transform.enrichment import build_fingerprinted_facts

PARSED_RECORDS = "staging.ingest_records"
REJECTED_FILES = "staging.ingest_rejected_files"
MALFORMED_RECORDS = "staging.ingest_malformed_records"
INGESTED_FACTS = "mart.ingested_facts"

FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileIngestJob(StreamJob):
    """Appends each distinct valid record exactly once, however late its duplicates arrive.

    The first query parses new files with the batch reader, which splits large files across tasks.
    The second deduplicates on a fingerprint of the raw record, which also removes any duplicates
    written when the first query replays a batch.

    Hidden and empty files reach the first query through proxy files. The landing folder is
    scanned for such files at startup and after each batch.
    """

    def writers(self) -> list[DataStreamWriter]:
        # Use globs because, unlike plain paths, they do not have to exist before the first write.
        files_df = self._arrivals(self.landing).union(
            self._arrivals(f"{self._stand_ins}*")
        )
        self._add_stand_ins()
        parsed_glob = f"{self.warehouse.path(PARSED_RECORDS)}*"
        parsed_df = self.spark.readStream.schema(self._no_facts().schema).parquet(
            parsed_glob
        )
        return [
            self._for_each_batch(files_df, PARSED_RECORDS, self._take_batch),
            self._append_to(
                parsed_df.dropDuplicates(["record"]).drop("record"), INGESTED_FACTS
            ),
        ]

    def read(self) -> DataFrame:
        """Read the ingested fact table."""
        return self._read_appended(INGESTED_FACTS, self._no_facts().drop("record"))

    @property
    def _stand_ins(self) -> str:
        return f"{self.warehouse.root}/stand_ins"

    def _add_stand_ins(self) -> None:
        create_proxy_files(self.spark, self.landing, self._stand_ins, for_empty=True)

    def _arrivals(self, path: str) -> DataFrame:
        """Stream each new `file` path, with its `content` if it is small enough for one task."""
        reader = create_landing_reader(self.spark, _BINARY_FILE_SCHEMA)
        df = reader.load(path, "binaryFile", maxFilesPerTrigger=FILES_PER_BATCH)
        file = F.col("_metadata.file_path").alias("file")
        is_small = is_single_task_file(self.spark)
        small_df = df.where(is_small).select(file, "content")
        return small_df.unionByName(
            df.where(~is_small).select(file), allowMissingColumns=True
        )

    def _no_facts(self) -> DataFrame:
        raw_schema = ", ".join(f"{field} string" for field in PRODUCT_FIELDS)
        return build_fingerprinted_facts(
            create_small_dataframe(self.spark, [], raw_schema)
        )

    def _take_batch(self, files_df: DataFrame, batch_id: str) -> None:
        files_df.persist(StorageLevel.DISK_ONLY)
        try:
            self._parse(files_df, batch_id)
        finally:
            files_df.unpersist()
        self._add_stand_ins()

    def _parse(self, df: DataFrame, batch_id: str) -> None:
        # Collecting to the driver is safe because the number of files per batch is bounded.
        large_paths = [
            to_literal_path(row.file) for row in df.where("content IS NULL").collect()
        ]
        lines_df = (
            df.sparkSession.read.text(large_paths, lineSep="\n")
            if large_paths
            else None
        )
        resolved_df = df.withColumn("file", resolve_original_path("file"))
        records = ClassifiedRecords(
            CsvFiles(resolved_df.where("content IS NOT NULL"), lines_df)
        )
        # Deduplicate early to avoid skew: the second query sends a record's duplicates to one task.
        facts_df = build_fingerprinted_facts(records.loadable()).distinct()
        rejected_df = records.rejected_files(resolved_df)
        run_concurrently(
            self.spark,
            lambda: facts_df.write.parquet(
                self.warehouse.path(PARSED_RECORDS), mode="append"
            ),
            lambda: self.warehouse.table(REJECTED_FILES).add(rejected_df, batch_id),
            lambda: self.warehouse.table(MALFORMED_RECORDS).add(
                records.malformed(), batch_id
            ),
        )
