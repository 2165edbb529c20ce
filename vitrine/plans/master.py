"""Consolidate exports into one master record per product, with a source row cross-reference."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import (
    MEASURES,
    MISSING_TEXT,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    SKIN_FLAGS,
)
from vitrine.functions.spelling import spelling_key
from vitrine.functions.text import fingerprint, strip
from vitrine.operators.joins import LookupJoin
from vitrine.storage.scratch import materialize, scratch_scope
from vitrine.storage.warehouse import Warehouse
from vitrine.transform.cleaning import (
    clean,
    clean_records,
    get_record_fields,
    require_fields,
)

PRODUCT_MASTER = "mart.product_master"
CROSS_REFERENCE = "mart.product_cross_reference"

_FIRST_ROW_COLUMNS = ("source", "row_id", *PRODUCT_KEY, *MEASURES)
_COALESCED_TEXT_COLUMNS = ("label", "ingredients")

# The two halves of the product fingerprint. A single struct join key would add a shuffle.
_PRODUCT_HASH_COLUMNS = ["high", "low"]


def consolidate_exports(
    exports: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Overwrite the master and cross-reference tables, and return the master table.

    `exports` maps names to raw exports, oldest first. Cleaned rows match as one product if their
    brands and names are non-empty and equal after normalizing case, whitespace and Unicode form. A
    product's rows are ranked by newest export, then lowest `row_id`. The top row supplies the
    master record's `source`, `row_id`, names and measures; every other field takes the first
    non-missing value in rank order.
    """
    with scratch_scope(warehouse.spark):
        rows = materialize(
            _union_cleaned_exports(exports, _clean_keys).select(
                *_PRODUCT_HASH_COLUMNS, "age", "row_id"
            )
        )
        counts_df = materialize(_aggregate_product_counts(rows))
        master_keys = counts_df.select(*_PRODUCT_HASH_COLUMNS, "master")
        xref_df = LookupJoin(rows, _PRODUCT_HASH_COLUMNS, master_keys).join(master_keys)
        source_names = F.lit(list(exports)[::-1])
        xref_df = xref_df.select(
            F.get(source_names, "age").alias("source"),
            "row_id",
            F.get(source_names, "master.age").alias("master_source"),
            F.col("master.row_id").alias("master_row_id"),
        )
        warehouse.store(CROSS_REFERENCE, xref_df)

        # A duplicate row never supplies the first non-missing value, so deduplication can be
        # skipped and the long text columns are shuffled only once.
        master_df = _build_master_records(
            _union_cleaned_exports(exports, clean_records)
        ).join(counts_df, _PRODUCT_HASH_COLUMNS)
        return warehouse.store(
            PRODUCT_MASTER, master_df.drop(*_PRODUCT_HASH_COLUMNS, "master")
        )


def _clean_keys(raw: DataFrame) -> DataFrame:
    """Clean the rows, using the `_record` fingerprint in place of the optional fields."""
    return clean(raw.select("row_id", *PRODUCT_KEY, *MEASURES, "_record"))


def _union_cleaned_exports(
    exports: Mapping[str, DataFrame], clean_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union the exports after `clean_fn`, adding `source`, `age` and `_PRODUCT_HASH_COLUMNS`."""
    cleaned_dfs = []
    for age, (source, raw) in enumerate(reversed(list(exports.items()))):
        require_fields(raw)
        df = clean_fn(raw.withColumn("_record", fingerprint(*get_record_fields(raw))))
        missing = (field for field in PRODUCT_FIELDS if field not in df.columns)
        null_columns = {
            field: F.lit(None).cast("int" if field in SKIN_FLAGS else "string")
            for field in missing
        }
        df = df.withColumns(
            {"source": F.lit(source), "age": F.lit(age), **null_columns}
        )
        cleaned_dfs.append(
            df.select("source", "age", "row_id", "_record", *PRODUCT_FIELDS)
        )
    keys = {f"{field}_key": spelling_key(field) for field in PRODUCT_KEY}
    keys["own_key"] = F.expr("if(brand = '' OR name = '', struct(age, _record), NULL)")
    keyed_df = reduce(DataFrame.union, cleaned_dfs).withColumns(keys)
    return keyed_df.withColumns(
        {name: fingerprint(*keys)[name] for name in _PRODUCT_HASH_COLUMNS}
    ).drop(*keys)


def _aggregate_product_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(_PRODUCT_HASH_COLUMNS).agg(
        F.min(F.struct("age", "row_id")).alias("master"),
        F.count("*").alias("nb_rows"),
        F.size(F.collect_set("age")).cast("bigint").alias("nb_sources"),
    )


def _build_master_records(df: DataFrame) -> DataFrame:
    def first_valid(value: Column | str, is_valid: Column) -> Column:
        return F.min_by(value, F.when(is_valid, F.struct("age", "row_id")))

    master_df = df.groupBy(_PRODUCT_HASH_COLUMNS).agg(
        first_valid(F.struct(*_FIRST_ROW_COLUMNS), F.lit(True)).alias("first"),
        *(
            first_valid(name, ~strip(name).isin("", MISSING_TEXT)).alias(name)
            for name in _COALESCED_TEXT_COLUMNS
        ),
        *(
            first_valid(flag, F.col(flag).isin(0, 1)).cast("int").alias(flag)
            for flag in SKIN_FLAGS
        ),
    )
    return master_df.select(
        *_PRODUCT_HASH_COLUMNS, "first.*", *_COALESCED_TEXT_COLUMNS, *SKIN_FLAGS
    )
