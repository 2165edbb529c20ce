"""Readers for catalogue CSV files, where each file is parsed using its own header."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.domain import CSV_HEADERS, REQUIRED_FIELDS
from vitrine.operators.joins import LookupJoin
from vitrine.operators.ordering import with_row_number
from vitrine.session import WHOLE_FILE_BYTES
from vitrine.sources.csv_blocks import split_at_record_boundaries
from vitrine.sources.csv_records import (
    is_data_record,
    is_malformed,
    missing_headers,
    select_values_by_header,
)
from vitrine.sources.csv_text import (
    normalize_file_content,
    parse_first_record,
    parse_products,
    parse_chunks,
)
from vitrine.sources.overlooked import create_proxy_files, resolve_original_path
from vitrine.storage.files import list_input_files, opening_input
from vitrine.storage.scratch import materialize, new_scratch_path

# File extensions that Spark's text source decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_PATHS_PER_TASK = 50_000


class ClassifiedRecords:
    """Parsed CSV content, classified into loadable records, malformed records and rejected files.

    The files are parsed once into a scratch table with one column per product field. For files
    missing required columns, only the header is kept.
    """

    def __init__(self, files: "CsvFiles"):
        self._parsed = materialize(
            files.flat.where(F.col("is_complete") | ~is_data_record())
        )

    def headers(self) -> DataFrame:
        """Return `(file, header)` for each file with at least one record."""
        return self._parsed.where(~is_data_record()).select("file", "header")

    def loadable(self, columns: Mapping[str, str] = CSV_HEADERS) -> DataFrame:
        """Return `file`, `record_no` and the given columns for well-formed records.

        `columns` maps output column names to CSV header names.
        """
        extra_columns = {
            column: name
            for column, name in columns.items()
            if column not in CSV_HEADERS
        }
        records = self._parsed.where("is_sound").select(
            "*", *select_values_by_header(extra_columns)
        )
        return records.select("file", "record_no", *columns)

    def malformed(self) -> DataFrame:
        """Return the raw records that have more fields than their header."""
        records = self._parsed.where(is_data_record() & ~F.col("is_sound"))
        return records.select("file", "record_no", "header", "fields")

    def rejected_files(self, listing: DataFrame) -> DataFrame:
        """Return `(file, header, missing_columns)` for listed files missing required columns."""
        files = _join_file_headers(listing, self.headers())
        checked_files = files.withColumn(
            "missing_columns", missing_headers(REQUIRED_FIELDS)
        )
        return checked_files.where("size(missing_columns) > 0")


@dataclass(frozen=True)
class CsvFiles:
    """A set of lazily parsed CSV files, keyed by `file`.

    `small` holds `(file, content)` for files that are read by a single task. `lines` is an
    LF-delimited text scan of the remaining files, if any.
    """

    small: DataFrame
    lines: DataFrame | None = None

    @property
    def headers(self) -> DataFrame:
        """File headers as `(file, header)`, with an empty header for a file without records."""
        headers = self._texts.select("file", parse_first_record("text").alias("header"))
        return headers if self.lines is None else headers.union(self._cut[0])

    @property
    def records(self) -> DataFrame:
        """Parsed records as `(file, record_no, header, fields)`. Record 0 is the header row."""
        return parse_chunks(self._stretches)

    @property
    def flat(self) -> DataFrame:
        """Parsed records with one column per product field. See `parse_products`."""
        return parse_products(self._stretches)

    @cached_property
    def _texts(self) -> DataFrame:
        return self.small.select(
            "file", normalize_file_content("binary(content)").alias("text")
        )

    @cached_property
    def _cut(self) -> tuple[DataFrame, DataFrame]:
        return split_at_record_boundaries(self.lines)

    @property
    def _stretches(self) -> DataFrame:
        whole_files = self._texts.selectExpr(
            "*", "0 AS first_record_no", "NULL::array<string> AS header"
        )
        return (
            whole_files if self.lines is None else whole_files.unionByName(self._cut[1])
        )

    def data_records(self) -> DataFrame:
        """Return all records after the header, including malformed ones."""
        return self.records.where(is_data_record())

    def well_formed(self) -> DataFrame:
        """Return the data records with no more fields than their header."""
        return self.data_records().where(~is_malformed())

    def malformed(self) -> DataFrame:
        """Return the data records rejected for having more fields than their header."""
        return self.data_records().where(is_malformed())

    def products(self) -> DataFrame:
        """Return `file`, `record_no` and the product fields (as strings) of well-formed records."""
        return self.flat.where("is_sound").select("file", "record_no", *CSV_HEADERS)


class CsvContents(CsvFiles):
    """CSV files whose contents are stored in a table."""

    @property
    def records(self) -> DataFrame:
        """Parsed records, rebalanced for downstream stages because file sizes may be skewed."""
        return super().records.hint("rebalance")


@dataclass(frozen=True, kw_only=True)
class CsvFolder(CsvFiles):
    """CSV files read from storage. `paths` lists each of them in its `file` column."""

    paths: DataFrame
    nb_files: int

    @property
    def headers(self) -> DataFrame:
        """File headers as `(file, header)`, including zero-byte files."""
        return _join_file_headers(self.paths, super().headers)

    @cached_property
    def listing(self) -> DataFrame:
        """All files as `(file_no, file)`, numbered from 0 in path order."""
        paths = self.paths.coalesce(1 + self.nb_files // _PATHS_PER_TASK)
        numbered = with_row_number(paths, "n", ["file"])
        return numbered.selectExpr("n - 1 AS file_no", "file")

    def pool(self, records: DataFrame) -> DataFrame:
        """Combine `records` into one raw export, with `row_id` ordered by file, then by record."""
        numbered = LookupJoin(records, ["file"], self.listing).join(self.listing)
        row_id = F.shiftleft("file_no", self._record_bits) + F.col("record_no")
        return numbered.select(
            row_id.alias("row_id"), *records.drop("file", "record_no").columns
        )

    def file_no(self, row_id_col: str = "row_id") -> Column:
        """Extract the source file number from a row ID assigned by `pool`."""
        return F.shiftright(row_id_col, self._record_bits)

    @property
    def _record_bits(self) -> int:
        return 63 - self.nb_files.bit_length()


def read_csv_files(spark: SparkSession, paths: str | Sequence[str]) -> CsvFolder:
    """Read every file at one or more paths, which may be files, directories or glob patterns.

    Only marker files left by output committers and copy tools are skipped.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    proxy_dir = new_scratch_path(spark, "stand-ins")
    if any([create_proxy_files(spark, path, proxy_dir) for path in paths]):
        paths.append(proxy_dir)
    with opening_input():
        scan = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    is_small, lines = is_single_task_file(spark), None
    if not scan.where(~is_small).isEmpty():
        lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).where(
            ~is_small
        )
    file = resolve_original_path("_metadata.file_path").alias("file")
    small_files = scan.where(is_small).select(file, "content")

    # Scans skip zero-byte files, so only Spark's existing file index has the complete listing.
    input_files, num_files = list_input_files(scan)
    input_files = input_files.withColumn("file", resolve_original_path("file"))
    return CsvFolder(small_files, lines, paths=input_files, nb_files=num_files)


def is_single_task_file(spark: SparkSession) -> Column:
    """Check whether a scanned file is small enough to be read whole by a single task.

    Compressed files never qualify because their uncompressed size is unknown.
    """
    within_size_limit = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES.get(spark)
    return within_size_limit & ~F.col("_metadata.file_name").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )


def parse_csv_contents(contents: DataFrame) -> CsvFiles:
    """Parse CSV files stored in a table as `(file, content)` rows."""
    return CsvContents(contents)


def _join_file_headers(listing: DataFrame, headers: DataFrame) -> DataFrame:
    joined = listing.select("file").join(headers, "file", "left")
    return joined.withColumn("header", F.coalesce("header", F.array()))
