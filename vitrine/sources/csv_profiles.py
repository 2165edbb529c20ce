"""Per-file CSV profiling: columns, inferred types, duplicate records and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.domain import CSV_HEADERS, EXPECTED_FIELDS
from vitrine.functions.numbers import is_number, parse_whole_number
from vitrine.functions.text import fingerprint
from vitrine.sources.csv_files import CsvFiles, CsvFolder
from vitrine.sources.csv_records import (
    align_values_to_header,
    is_data_record,
    is_malformed,
    missing_headers,
)


def locate_columns(
    files: CsvFiles, fields: Sequence[str] = EXPECTED_FIELDS
) -> DataFrame:
    """Report whether each file has each expected column, and its first position (1-based)."""
    expected_column = F.explode(F.lit([CSV_HEADERS[field] for field in fields]))
    position = F.array_position("header", F.col("column_name"))
    return files.headers.withColumn("column_name", expected_column).select(
        "file",
        "column_name",
        (position > 0).alias("present"),
        F.when(position > 0, position).alias("column_no"),
    )


def infer_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type and count the missing values for each column of each file.

    Integer columns that contain nulls are inferred as `double`, as are all-null columns.
    """
    cells = files.records.where(~is_malformed()).select(
        "file",
        "record_no",
        "header",
        F.posexplode(align_values_to_header()).alias("at", "cell"),
    )
    num_records = F.count_if(is_data_record())
    num_integers = F.count_if(is_data_record() & parse_whole_number("cell").isNotNull())
    num_non_numeric = F.count_if(is_data_record() & ~is_number("cell"))
    num_missing = F.count_if(is_data_record() & F.isnull("cell"))
    type_name = (
        F.when((num_records == 0) | (num_non_numeric > 0), "string")
        .when(num_integers == num_records, "bigint")
        .otherwise("double")
    )
    return cells.groupBy(
        "file",
        (F.col("at") + 1).cast("bigint").alias("column_no"),
        F.get("header", "at").alias("column_name"),
    ).agg(type_name.alias("type_name"), num_missing.alias("nb_manquants"))


def profile_files(folder: CsvFolder) -> DataFrame:
    """Report each file's missing expected columns and its row, column, duplicate and null counts.

    Duplicates are detected using all columns in the header, including unexpected ones.
    """
    stats = _compute_record_stats(folder.records.where(~is_malformed()))
    missing_columns = missing_headers(EXPECTED_FIELDS)
    return (
        folder.paths.join(stats, "file", "left")
        .fillna(0)
        .withColumn("header", F.coalesce("header", F.array()))
        .select(
            "file",
            (F.size(missing_columns) == 0).alias("schema_valide"),
            missing_columns.alias("missing_columns"),
            "nb_lignes",
            F.size("header").cast("bigint").alias("nb_colonnes"),
            "doublons",
            "valeurs_manquantes",
        )
    )


def _compute_record_stats(records: DataFrame) -> DataFrame:
    """Return each file's `header` and counts, shuffling only a fingerprint of each record."""
    # Values are never empty strings, so an empty string can represent null in the fingerprint.
    cells = F.transform(
        align_values_to_header(), lambda cell: F.coalesce(cell, F.lit(""))
    )
    rows = records.select(
        "file",
        F.when(~is_data_record(), F.col("header")).alias("header"),
        F.when(is_data_record(), cells).alias("cells"),
    )
    record_counts = rows.groupBy(
        "file", "header", fingerprint("cells").alias("record")
    ).agg(
        F.count("cells").alias("nb_lignes"),
        (F.count("*") - 1).alias("doublons"),
        F.sum(F.size("cells") - F.size(F.array_remove("cells", ""))).alias(
            "valeurs_manquantes"
        ),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("nb_lignes", "doublons", "valeurs_manquantes")
    ]
    # `max` on an array forces a sort-based aggregate, so reduce each file to two rows first.
    subtotals = record_counts.groupBy("file", "header").agg(*sum_exprs)
    return subtotals.groupBy("file").agg(F.max("header").alias("header"), *sum_exprs)
