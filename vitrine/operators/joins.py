"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from vitrine.functions.text import sql_name
from vitrine.session import BROADCAST_BYTES, ROWS_PER_TASK
from vitrine.storage.scratch import materialize

_FIELD_BYTES = 16

# Row counts per key are estimated from a sample, in which a key that fills one task has this many
# rows. The estimate only sets the number of salts: the join itself processes every row.
_SAMPLED_ROWS_PER_TASK = 100


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.{sql_name(f.name)}", f.dataType) for f in data_type
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return f"{_FIELD_BYTES}L + coalesce(octet_length(CAST({expr} AS STRING)), 0)"
    return f"{_FIELD_BYTES}L"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check whether its estimated uncompressed size is within the broadcast limit."""
    row_bytes = " + ".join(_bytes_sql(sql_name(f.name), f.dataType) for f in df.schema)
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return total_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can hash: those containing no map or variant types."""
    return [
        name
        for name, dtype in df.dtypes
        if not re.search(r"\b(map<|variant\b(?!:))", dtype)
    ]


def row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Assign each row a salt below `num_salts` that is deterministic across task retries."""
    row_hash = F.xxhash64(F.spark_partition_id(), *map(sql_name, hashable_columns(df)))
    return F.pmod(row_hash, F.coalesce(num_salts, F.lit(1)))


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row once for each salt below `num_salts`."""
    return F.explode(F.sequence(F.lit(0), F.coalesce(num_salts, F.lit(1)) - 1))


class LookupJoin:
    """Joins lookup tables with one row per key onto `df`, choosing the join strategy once.

    Lookups are broadcast if `size_reference`, a table of similar size, is given and small enough.
    Otherwise each hot key is salted, and its lookup row is replicated for every salt. Finding the
    hot keys takes an extra scan of `df`, so it should be materialized or cheap to compute.
    """

    def __init__(
        self, df: DataFrame, on: Sequence[str], size_reference: DataFrame | None = None
    ):
        self.rows = df
        self.on = list(on)
        can_broadcast = size_reference is not None and fits_broadcast(size_reference)
        self.hot_keys = None if can_broadcast else self._find_hot_keys()

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows with `lookup`. Supports inner, left, left_semi and left_anti joins."""
        if self.hot_keys is None:
            return self.rows.join(F.broadcast(lookup), self.on, how)
        # With too many hot keys to broadcast, use a shuffle join and rely on Spark's skew handling.
        hot_keys = (
            F.broadcast(self.hot_keys)
            if fits_broadcast(self.hot_keys)
            else self.hot_keys
        )
        salted_df = self._salted(
            self.rows, hot_keys, row_salt(self.rows, F.col("_nb_salts"))
        )
        replicated_lookup = self._salted(
            lookup, hot_keys, explode_salts(F.col("_nb_salts"))
        )
        return salted_df.join(replicated_lookup, [*self.on, "_salt"], how).drop("_salt")

    def _find_hot_keys(self) -> DataFrame:
        rows_per_task = ROWS_PER_TASK.get(self.rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
        sampled = self.rows.select(self.on).sample(fraction, seed=0)
        salt_counts = sampled.groupBy(F.xxhash64(*self.on).alias("_key")).agg(
            F.ceil(F.count("*") / (fraction * rows_per_task)).alias("_nb_salts")
        )
        return materialize(salt_counts.where("_nb_salts > 1"))

    def _salted(self, df: DataFrame, hot_keys: DataFrame, salt: Column) -> DataFrame:
        key_types = self.rows.select(self.on).dtypes
        key_hash = F.xxhash64(*(F.col(name).cast(dtype) for name, dtype in key_types))
        joined = df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.withColumn("_salt", salt).drop("_key", "_nb_salts")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup`, which has one row per key, and join it onto `df` with `LookupJoin`."""
    lookup = materialize(lookup)
    return LookupJoin(df, on, lookup).join(lookup, how)
