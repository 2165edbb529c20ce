"""Helpers for projecting, sampling and filtering document tables.

Operators resolve input columns by exact name and work on their own projection, so other columns
can never collide with intermediate or output columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import LookupJoin
from vitrine.storage.scratch import materialize

_COLUMN_TYPES = {
    "doc_id": "bigint",
    "page_id": "bigint",
    "length": "bigint",
    "toxic": "int",
}
_HASH_RANGE = 2**48

# Parquet writers and readers hold a row group in memory.
_TEXT_ROW_GROUP_BYTES = 16 << 20


def wrap_rows(df: DataFrame, *names: str) -> DataFrame:
    """Select and cast the first exact match for each name, plus the row as struct `original`."""
    positional = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    projection = (
        positional[df.columns.index(name)]
        .cast(_COLUMN_TYPES.get(name, "string"))
        .alias(name)
        for name in names
    )
    return positional.select(
        *projection, F.struct(*positional.columns).alias("original")
    )


def unwrap_rows(wrapped: DataFrame, source: DataFrame) -> DataFrame:
    """Expand the `original` struct from `wrap_rows` back into the columns of `source`."""
    return wrapped.select("original.*").toDF(*source.columns)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select and cast the first column that exactly matches each name."""
    return wrap_rows(df, *names).drop("original")


def identity() -> Column:
    """Build a document key that also works when ids are null or shared by different texts.

    The key sorts by id, nulls last. Rows share a key only if both id and text are duplicated.
    """
    return F.struct(
        F.isnull("doc_id").alias("is_anonymous"),
        F.col("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    ).alias("identity")


def materialize_texts(df: DataFrame) -> DataFrame:
    """Materialize a text-heavy DataFrame with small row groups and zstd compression."""
    return materialize(df, row_group_bytes=_TEXT_ROW_GROUP_BYTES, compression="zstd")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    # Pre-filter so the total that tasks send to the final limit stays on the order of `max_rows`.
    fraction = min(1.0, (2 * max_rows + 20) / max(df.count(), 1))
    return (
        df.where(row_hash < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `decisions`, deduplicated by id and text.

    `decisions` has one row per input row, with its `identity`. Only rejected or duplicated keys
    are joined onto the documents, so texts are not shuffled as long as those keys can be broadcast.
    """
    key_stats = decisions.groupBy("identity").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_keys = materialize(key_stats.where("NOT kept OR n > 1").drop("n"))
    wrapped = wrap_rows(docs, "doc_id", "text").select(identity(), "original")
    joined = LookupJoin(wrapped, ["identity"], flagged_keys).join(flagged_keys, "left")

    retained = joined.where("kept IS NULL")
    if not flagged_keys.where("kept").isEmpty():
        retained = retained.union(joined.where("kept").dropDuplicates(["identity"]))
    return unwrap_rows(retained, docs)
