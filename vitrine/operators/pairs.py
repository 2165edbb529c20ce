"""Many-to-many joins that handle key skew on either or both sides.

Both sides are read more than once, so they should be materialized or cheap to compute.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import LookupJoin, explode_salts, row_salt
from vitrine.session import ROWS_PER_TASK, shuffle_partitions
from vitrine.storage.scratch import materialize


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join, salting skewed keys on both sides to split them into tiles across many tasks."""
    on = list(on)
    skewed_keys = _find_skewed_keys(left, right, on)
    if skewed_keys.isEmpty():
        return left.join(right, on)
    skewed_keys = materialize(skewed_keys)
    tile_keys = [*on, "_left_salt", "_right_salt"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            LookupJoin(df, on, skewed_keys)
            .join(skewed_keys, "left")
            .withColumn(f"_{side}_salt", row_salt(df, F.col(f"_nb_{side}_salts")))
            .withColumn(
                f"_{other_side}_salt", explode_salts(F.col(f"_nb_{other_side}_salts"))
            )
            .drop("_nb_left_salts", "_nb_right_salts")
            # Pin the partition count: AQE coalesces by input size, ignoring the join's fan-out.
            .repartition(shuffle_partitions(df.sparkSession), *tile_keys)
        )

    left_tiles = partition_by_tile(left, "left", "right")
    right_tiles = partition_by_tile(right, "right", "left")
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        "_left_salt", "_right_salt"
    )


def join_on_mismatch(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    column_pairs: Sequence[tuple[str, str]],
) -> DataFrame:
    """Join rows with equal `on` keys that differ in every `(left, right)` pair of `column_pairs`.

    Nulls always count as a mismatch. For skewed keys, the join key itself excludes pairs in which
    both rows have a compared column's most frequent value. Large groups of rows that share this
    value, and so produce no output, therefore take linear rather than quadratic time.
    """
    on = list(on)
    mismatch_sql = " AND ".join(
        f"coalesce({left_col} != {right_col}, true)"
        for left_col, right_col in column_pairs
    )
    skewed_keys = _find_skewed_keys(left, right, on).select(on)
    if skewed_keys.isEmpty():
        return left.join(right, on).where(mismatch_sql)

    left_cols, right_cols = zip(*column_pairs, strict=True)
    modes = _most_frequent_values(right, materialize(skewed_keys), right_cols)
    right_masked = _with_mode_mask(right, modes, on, right_cols).drop("_is_crowded")

    # Replicate each left row once per bitmask that is disjoint from its own.
    all_masks = f"sequence(0, if(_is_crowded, {2 ** len(column_pairs) - 1}, 0))"
    disjoint_masks = F.expr(f"filter({all_masks}, mask -> (mask & _mask) = 0)")
    left_masked = _with_mode_mask(left, modes, on, left_cols)
    left_masked = left_masked.withColumn("_mask", F.explode(disjoint_masks)).drop(
        "_is_crowded"
    )
    return (
        tiled_join(left_masked, right_masked, [*on, "_mask"])
        .where(mismatch_sql)
        .drop("_mask")
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the keys that produce too many pairs for one task, with each side's salt count."""
    rows_per_task = ROWS_PER_TASK.get(left.sparkSession)
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    # Unmatched rows are still shuffled, so an empty side counts as one row.
    key_counts = tagged_keys.groupBy(*on).agg(
        F.expr("greatest(count_if(_left), 1) AS _left"),
        F.expr("greatest(count_if(NOT _left), 1) AS _right"),
    )
    # Tiles are square, unless one side has so few rows that a tile can hold more of the other.
    tile_length = F.greatest(
        F.lit(math.sqrt(rows_per_task)), rows_per_task / F.least("_left", "_right")
    )
    return key_counts.where(
        F.col("_left").cast("double") * F.col("_right") > rows_per_task
    ).select(
        *on,
        F.ceil(F.col("_left") / tile_length).alias("_nb_left_salts"),
        F.ceil(F.col("_right") / tile_length).alias("_nb_right_salts"),
    )


def _most_frequent_values(
    df: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the mode of each of `columns` per key in `keys`, as `_usual_0`, `_usual_1`, etc."""
    on = keys.columns
    matched = LookupJoin(df, on, keys).join(keys)
    modes = keys.withColumn("_is_crowded", F.lit(True))
    for bit, column in enumerate(columns):
        counts = matched.where(F.isnotnull(column)).groupBy(*on, column).count()
        column_mode = counts.groupBy(on).agg(
            F.max_by(column, "count").alias(f"_usual_{bit}")
        )
        modes = modes.join(column_mode, on, "left")
    return materialize(modes)


def _with_mode_mask(
    df: DataFrame, modes: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `_mask`, with a bit set for each of `columns` that equals its mode for the row's key."""
    bit_exprs = (
        f"if({column} = _usual_{bit}, {1 << bit}, 0)"
        for bit, column in enumerate(columns)
    )
    joined = LookupJoin(df, on, modes).join(modes, "left")
    return joined.select(
        *df.columns, "_is_crowded", F.expr(" + ".join(bit_exprs)).alias("_mask")
    )
