"""Data cleaning rules and reports on the rows they reject.

Raw rows include `row_id`, their unique position in the export, which is not a record field.
Deduplication runs before trimming and parsing, so rows that differ only in surrounding whitespace
or number formatting are treated as distinct.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import MAX_RATING, MISSING_TEXT, REQUIRED_FIELDS, SKIN_FLAGS
from vitrine.functions.numbers import parse_number, parse_whole_number
from vitrine.functions.text import fingerprint, sql_name, strip
from vitrine.operators.joins import fits_broadcast, join_lookup
from vitrine.storage.scratch import materialize_result

DUPLICATE = "duplicate"


class MissingColumnsError(ValueError):
    """Raised when an export is missing columns required to build the warehouse."""

    def __init__(self, columns: list[str]):
        super().__init__(f"the export lacks required columns: {', '.join(columns)}")
        self.columns = columns


def require_fields(raw: DataFrame) -> None:
    """Raise `MissingColumnsError` if a required column is missing. Names must match exactly."""
    missing = [name for name in REQUIRED_FIELDS if name not in raw.columns]
    if missing:
        raise MissingColumnsError(missing)


def get_record_fields(raw: DataFrame) -> list[str]:
    """Return all column names except `row_id`, including unexpected columns."""
    return [name for name in raw.columns if name != "row_id"]


def build_validation_rules() -> dict[str, Column]:
    """Return the ordered conditions a raw row must satisfy, keyed by rejection reason."""
    return {
        "missing_key": F.expr("name IS NOT NULL AND brand IS NOT NULL"),
        "invalid_price": parse_number("price") > 0,
        "invalid_rank": parse_number("rank").between(0, MAX_RATING),
    }


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return F.coalesce(
        *(F.when(rule, None).otherwise(name) for name, rule in rules.items())
    )


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its lowest `row_id` and row count (`nb_copies`)."""
    fields = list(map(sql_name, get_record_fields(raw)))
    aggregations = F.min("row_id").alias("row_id"), F.count("*").alias("nb_copies")
    return raw.groupBy(fields).agg(*aggregations).select("row_id", *fields, "nb_copies")


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-null name and brand, a positive price and a rating within range."""
    return raw.where(reduce(and_, build_validation_rules().values()))


def strip_text(df: DataFrame) -> DataFrame:
    """Trim name, brand and label, and fill null labels with `MISSING_TEXT`."""
    trimmed_columns = {"name": strip("name"), "brand": strip("brand")}
    if "label" in df.columns:
        trimmed_columns["label"] = F.coalesce(strip("label"), F.lit(MISSING_TEXT))
    return df.withColumns(trimmed_columns)


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Parse price and rating as doubles, and string-typed skin flags as integers."""
    parsed_columns = {name: parse_number(name) for name in ("price", "rank")}
    for name, dtype in df.dtypes:
        if name in SKIN_FLAGS and dtype == "string":
            parsed_columns[name] = parse_whole_number(name)
    return df.withColumns(parsed_columns)


def clean_records(raw: DataFrame) -> DataFrame:
    """Apply all cleaning rules except deduplication. Needs no shuffle and supports streaming."""
    return cast_numeric_columns(strip_text(filter_valid_rows(raw)))


def clean(raw: DataFrame, *, screen: bool = False) -> DataFrame:
    """Return the first occurrence of each valid record, with text trimmed and numbers parsed.

    `screen` enables a hash prefilter that returns the same rows using less disk. It costs two
    extra scans of `raw`, which must be materialized.
    """
    require_fields(raw)
    return clean_records(
        _deduplicate_with_hash_prefilter(raw) if screen else _deduplicate(raw)
    )


def _deduplicate(raw: DataFrame) -> DataFrame:
    return deduplicate_with_counts(raw).drop("nb_copies")


def _deduplicate_with_hash_prefilter(raw: DataFrame) -> DataFrame:
    """Deduplicate by shuffling only rows that share a hash, as the rest cannot be duplicates."""
    hashed_df = raw.withColumn(
        "_hash", F.xxhash64(*map(sql_name, get_record_fields(raw)))
    )
    duplicate_hashes_df = materialize_result(
        raw.sparkSession,
        lambda: hashed_df.groupBy("_hash").count().where("count > 1").drop("count"),
    )
    if not fits_broadcast(duplicate_hashes_df):
        return _deduplicate(raw)
    candidates_df, unique_df = (
        hashed_df.join(F.broadcast(duplicate_hashes_df), "_hash", join_type).drop(
            "_hash"
        )
        for join_type in ("left_semi", "left_anti")
    )
    return _deduplicate(candidates_df).unionByName(unique_df)


def rejected(raw: DataFrame) -> DataFrame:
    """Return the full raw rows `clean` drops, with `reason` and, for duplicates, `duplicate_of`."""
    fingerprinted_df = raw.withColumn("_record", fingerprint(*get_record_fields(raw)))
    duplicates_df = (
        fingerprinted_df.groupBy("_record")
        .agg(F.min("row_id").alias("_first"), F.count("*").alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    is_duplicate = F.col("row_id") > F.col("_first")
    reason = F.when(is_duplicate, DUPLICATE).otherwise(
        first_failed_rule(build_validation_rules())
    )
    return (
        join_lookup(fingerprinted_df, duplicates_df, ["_record"], "left")
        .withColumns(
            {"reason": reason, "duplicate_of": F.when(is_duplicate, F.col("_first"))}
        )
        .where("reason IS NOT NULL")
        .drop("_record", "_first")
    )


def funnel(raw: DataFrame) -> DataFrame:
    """Count removed and remaining rows per rule. A row counts only toward its first failed rule."""
    rules = build_validation_rules()
    record_counts_df = raw.groupBy(
        fingerprint(*get_record_fields(raw)).alias("record"),
        first_failed_rule(rules).alias("fault"),
    ).agg(F.count("*").alias("nb_copies"))
    remaining_count = F.coalesce(F.sum("nb_copies"), F.lit(0))
    removed_by_step = {
        "raw": F.lit(0).cast("bigint"),
        DUPLICATE: remaining_count - F.count("*"),
    }
    removed_by_step |= {
        reason: F.count_if(F.col("fault") == reason) for reason in rules
    }
    steps = []
    for step_no, (step, removed_count) in enumerate(removed_by_step.items()):
        remaining_count -= removed_count
        steps.append(
            F.struct(
                F.lit(step_no).cast("bigint").alias("step_no"),
                F.lit(step).alias("step"),
                removed_count.alias("nb_removed"),
                remaining_count.alias("nb_left"),
            )
        )
    return record_counts_df.agg(F.array(*steps).alias("steps")).select(
        F.inline("steps")
    )
