"""Extraction stage: read CSV files into raw rows."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.domain import CSV_HEADERS, EXPECTED_FIELDS, REQUIRED_FIELDS
from vitrine.sources.csv_files import read_csv_files
from vitrine.sources.csv_profiles import infer_types, profile_files
from vitrine.sources.csv_records import align_values_to_header
from vitrine.storage.scratch import materialize
from vitrine.transform.cleaning import MissingColumnsError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extraction:
    """Raw records and profiling results for a set of files.

    `records` has `(file, record_no, header, cells)`, with one cell per header field. `malformed`
    holds the records with too many fields. `profile` has one row per file. `columns` has one row
    per file and header field, with its inferred type and missing values.
    """

    records: DataFrame
    malformed: DataFrame
    profile: DataFrame
    columns: DataFrame


def extract(spark: SparkSession, paths: str | Sequence[str]) -> Extraction:
    """Read and profile CSV files. Missing columns log a warning; only a missing path raises."""
    files = read_csv_files(spark, paths)
    profile = materialize(profile_files(files))
    missing_df = (
        profile.select(F.explode("missing_columns").alias("name"))
        .groupBy("name")
        .count()
    )
    for name, num_files in sorted(missing_df.take(len(EXPECTED_FIELDS))):
        log.warning(
            "%d of %d files lack the column %s", num_files, files.nb_files, name
        )
    records = files.well_formed().select(
        "file", "record_no", "header", align_values_to_header().alias("cells")
    )
    return Extraction(records, files.malformed(), profile, infer_types(files))


def export_columns(
    headers: DataFrame, max_columns: int | None = None
) -> dict[str, str]:
    """Map an export's column names to CSV header names, given each file's `header`.

    Every non-empty file must have the required columns. Unexpected columns are kept as
    `extra_<name>`. If `max_columns` is set, an export with more columns raises `ValueError`.
    """
    in_all_files = _header_names(headers, max_columns)
    if missing := [
        name for name in REQUIRED_FIELDS if not in_all_files.get(CSV_HEADERS[name])
    ]:
        raise MissingColumnsError(missing)

    field_by_header = {name: field for field, name in CSV_HEADERS.items()}
    columns = {}
    for name in in_all_files:
        column = field_by_header.get(name) or "extra_" + re.sub(
            r"[^a-z0-9]+", "_", name.lower()
        )
        while column in columns:
            column += "_"
        columns[column] = name
    return columns


def _header_names(headers: DataFrame, max_columns: int | None) -> dict[str, bool]:
    """Map each header name to whether it appears in every header, ordered by earliest position."""
    stats_df = (
        headers.select(F.posexplode(F.array_distinct("header")).alias("place", "name"))
        .groupBy("name")
        .agg(
            F.min("place").alias("first_place"),
            F.count("*").alias("nb_files"),
            F.count_if(F.col("place") == 0).alias("nb_files_begun"),
        )
    )
    column_stats = stats_df.take(max_columns + 1) if max_columns else stats_df.collect()
    if max_columns and len(column_stats) > max_columns:
        raise ValueError(f"the headers name more than {max_columns} columns")
    column_stats.sort(key=lambda row: (row.first_place, row.name))
    num_headers = sum(row.nb_files_begun for row in column_stats)
    return {row.name: row.nb_files == num_headers for row in column_stats}
