"""Data profiling for raw exports. Only nulls count as missing; blank strings do not."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.numbers import is_number, parse_whole_number
from vitrine.functions.text import fingerprint, sql_name, text_array
from vitrine.session import create_small_dataframe
from vitrine.transform.cleaning import (
    DUPLICATE,
    first_failed_rule,
    get_record_fields,
    build_validation_rules,
)

_TYPE_NAMES = ("bigint", "double", "string")

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4%.
_SKETCH_BITS = 16

# Merge sketches in groups first so that no single task reads the sketches of every input split.
_SKETCH_GROUPS = 256


@dataclass(frozen=True)
class Profile:
    """An export's row count, duplicate count and per-field null counts."""

    spark: SparkSession
    nb_rows: int
    nb_repeats: int
    nb_nulls: dict[str, int]

    def details(self) -> DataFrame:
        """Return one row per field with its null count and the export-level totals."""
        totals = (
            self.nb_rows,
            len(self.nb_nulls),
            self.nb_repeats,
            sum(self.nb_nulls.values()),
        )
        return create_small_dataframe(
            self.spark,
            [
                (field, null_count, *totals)
                for field, null_count in self.nb_nulls.items()
            ],
            "column_name string, nb_manquants bigint, nb_lignes bigint, nb_colonnes bigint, "
            "doublons bigint, total_manquants bigint",
        )


@dataclass(frozen=True)
class LoadProfile(Profile):
    """A profile that adds each field's narrowest type and the number of rows dropped per rule."""

    type_names: dict[str, str]
    nb_removed: dict[str, int]

    def details(self) -> DataFrame:
        """Return the base profile details with each field's inferred `type_name`."""
        type_map = F.map_from_arrays(
            text_array(self.type_names), text_array(self.type_names.values())
        )
        return super().details().withColumn("type_name", type_map[F.col("column_name")])

    def account(self, headers: Mapping[str, str]) -> DataFrame:
        """Return row counts per cleaning step, and each field's inferred type and null count.

        Fields are labeled with their source names from `headers`, where available.
        """
        rows, remaining_count = [], self.nb_rows
        for index, (step, removed_count) in enumerate(
            {"raw": 0, **self.nb_removed}.items()
        ):
            remaining_count -= removed_count
            rows.append(
                ("cleaning", index, step, removed_count, remaining_count, None, None)
            )
        for index, (field, type_name) in enumerate(self.type_names.items(), start=1):
            header = headers.get(field, field)
            rows.append(
                ("column", index, header, None, None, type_name, self.nb_nulls[field])
            )
        return create_small_dataframe(
            self.spark,
            rows,
            "section string, item_no bigint, item string, nb_removed bigint, nb_left bigint, "
            "type_name string, nb_manquants bigint",
        )


def profile(raw_df: DataFrame) -> Profile:
    """Profile an export in one scan. Only a fingerprint and null flags per row are shuffled."""
    fields = get_record_fields(raw_df)
    null_flags = {
        f"null_{index}": F.isnull(sql_name(field)) for index, field in enumerate(fields)
    }
    deduplicated_df = (
        raw_df.withColumns(null_flags)
        .groupBy(fingerprint(*fields).alias("record"), *null_flags)
        .agg(F.count("*").alias("nb_copies"))
    )
    metrics = deduplicated_df.agg(*_profile_aggregates(null_flags)).first()
    return Profile(raw_df.sparkSession, *_profile_metrics(fields, metrics.asDict()))


def observe_profile(
    deduplicated_df: DataFrame,
) -> tuple[DataFrame, Callable[[], LoadProfile]]:
    """Profile the output of `deduplicate_with_counts` without an extra scan and shuffle.

    Returns the same rows with an observation attached, and a function that returns their profile
    once an action has consumed them.
    """
    fields = get_record_fields(deduplicated_df.drop("nb_copies"))
    rules = build_validation_rules()
    # Observed aggregates are interpreted row by row, so compute the expensive expressions in an
    # upstream projection, where codegen applies.
    type_cols = {
        f"_width_{index}": _narrowest_type_index(field)
        for index, field in enumerate(fields)
    }
    observation = Observation()
    observed_df = deduplicated_df.withColumns(
        {"_fault": first_failed_rule(rules), **type_cols}
    ).observe(
        observation,
        *_profile_aggregates(f"{sql_name(field)} IS NULL" for field in fields),
        *(F.expr(f"count_if(_fault = '{rule}') AS {rule}") for rule in rules),
        F.expr(
            f"array({', '.join(f'coalesce(max({column}), -1)' for column in type_cols)}) AS widths"
        ),
    )

    def get_profile() -> LoadProfile:
        metrics = observation.get
        row_count, duplicate_count, null_counts = _profile_metrics(fields, metrics)
        type_names = {
            field: _TYPE_NAMES[index] for field, index in zip(fields, metrics["widths"])
        }
        removed_counts = {DUPLICATE: duplicate_count} | {
            rule: metrics[rule] for rule in rules
        }
        return LoadProfile(
            deduplicated_df.sparkSession,
            row_count,
            duplicate_count,
            null_counts,
            type_names,
            removed_counts,
        )

    return observed_df.drop("_fault", *type_cols), get_profile


def _narrowest_type_index(field: str) -> Column:
    """Return the `_TYPE_NAMES` index of a value's narrowest type. Nulls never infer as bigint."""
    is_integer = parse_whole_number(field).isNotNull()
    return F.when(is_integer, 0).when(~is_number(field), 2).otherwise(1)


def _profile_aggregates(null_predicates: Iterable[str]) -> list[Column]:
    """Build aggregates over distinct rows with `nb_copies`, given a SQL predicate per field."""
    null_counts_sql = ", ".join(
        f"coalesce(sum(if({predicate}, nb_copies, 0)), 0)"
        for predicate in null_predicates
    )
    return [
        F.expr("coalesce(sum(nb_copies), 0) AS nb_rows"),
        F.expr("count(*) AS nb_distinct"),
        F.expr(f"array({null_counts_sql}) AS nb_nulls"),
    ]


def _profile_metrics(
    fields: Sequence[str], metrics: dict
) -> tuple[int, int, dict[str, int]]:
    null_counts = dict(zip(fields, metrics["nb_nulls"], strict=True))
    return metrics["nb_rows"], metrics["nb_rows"] - metrics["nb_distinct"], null_counts


def estimate_distinct(raw_df: DataFrame) -> DataFrame:
    """Compute each field's non-null count and approximate distinct count in one scan."""

    def build_metrics(field: str) -> dict[str, Column]:
        value = F.col(sql_name(field))
        # Hash values first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return {"nb_values": F.count(value), "sketch": sketch}

    estimates_df = (
        raw_df.groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(
            _column_metrics_array(get_record_fields(raw_df), build_metrics).alias(
                "figures"
            )
        )
        .select(F.inline("figures"))
        .groupBy("column_name")
        .agg(
            F.sum("nb_values").alias("nb_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    return _column_names(raw_df).join(estimates_df, "column_name", "left").fillna(0)


def measure_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two exports per field: null rates, distinct counts and number of unseen values."""
    fields = get_record_fields(new_df)
    value_counts_df = (
        _unpivot_cells(old_df, fields, is_new=False)
        .union(_unpivot_cells(new_df, fields, is_new=True))
        .groupBy("column_name", "value.high", "value.low")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .withColumn("is_null", F.isnull("high"))
    )
    metrics_df = value_counts_df.groupBy("column_name").agg(
        F.expr("try_divide(sum(if(is_null, old, 0)), sum(old))").alias(
            "old_null_share"
        ),
        F.expr("try_divide(sum(if(is_null, new, 0)), sum(new))").alias(
            "new_null_share"
        ),
        F.expr("count_if(NOT is_null AND old > 0)").alias("old_distinct"),
        F.expr("count_if(NOT is_null AND new > 0)").alias("new_distinct"),
        F.expr("count_if(NOT is_null AND old = 0)").alias("nb_unseen"),
    )
    count_cols = ["old_distinct", "new_distinct", "nb_unseen"]
    return (
        _column_names(new_df)
        .join(metrics_df, "column_name", "left")
        .fillna(0, count_cols)
    )


def _unpivot_cells(df: DataFrame, fields: Sequence[str], *, is_new: bool) -> DataFrame:
    """Unpivot to one row per cell: `column_name`, `value` (its text fingerprint) and `is_new`."""

    def hash_value(field: str) -> dict[str, Column]:
        return {"value": F.when(F.isnotnull(sql_name(field)), fingerprint(field))}

    string_df = df.select([F.col(sql_name(field)).cast("string") for field in fields])
    return string_df.select(
        F.inline(_column_metrics_array(fields, hash_value)),
        F.lit(is_new).alias("is_new"),
    )


def _column_names(raw_df: DataFrame) -> DataFrame:
    return create_small_dataframe(
        raw_df.sparkSession, zip(get_record_fields(raw_df)), "column_name string"
    )


def _column_metrics_array(
    fields: Sequence[str], build_metrics: Callable[[str], dict[str, Column]]
) -> Column:
    """Build an array with one struct per field, holding `column_name` and that field's metrics."""
    structs = []
    for field in fields:
        metric_cols = (
            metric.alias(name) for name, metric in build_metrics(field).items()
        )
        structs.append(F.struct(F.lit(field).alias("column_name"), *metric_cols))
    return F.array(structs)


def find_unparsable_numbers(
    raw_df: DataFrame, fields: Sequence[str] = ("price", "rank")
) -> DataFrame:
    """Return the non-numeric values in `fields` with their counts and first row IDs."""
    return (
        raw_df.unpivot("row_id", list(fields), "column_name", "raw_text")
        .where(~is_number("raw_text"))
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("nb_rows"), F.min("row_id").alias("first_row_id"))
    )
