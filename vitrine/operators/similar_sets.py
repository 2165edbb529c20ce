"""Exact set-similarity self-join using prefix filtering.

When members are sorted by ascending frequency, any two sufficiently similar sets share a member in
their prefixes. Members are partitioned into cells, each set is replicated to the cells of its
prefix, and sets are compared within each cell. Tasks emit only verified pairs. See
Vernica, Carey and Li, "Efficient Parallel Set-Similarity Joins Using MapReduce", 2010.

The replicas are many times larger than the input, so they are shuffled in multiple passes, and each
pass's shuffle files are removed when it finishes.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import explode_salts, fits_broadcast, join_lookup
from vitrine.operators.ordering import with_row_number
from vitrine.operators.set_tile import ROUNDING_TOLERANCE, SetTile
from vitrine.session import ROWS_PER_TASK, shuffle_partitions
from vitrine.storage.scratch import (
    materialize,
    materialize_compressed,
    materialize_result,
)

# Tuning constants: they affect how the work is partitioned, never the result.
_MIN_CELL_SIZE = 250
_CELLS_PER_TASK = 4
_SOFT_MAX_CELLS = 64
_REPLICAS_PER_PASS = 3


def similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the unique `(id, other)` pairs with a Jaccard index of at least `threshold`.

    `sets` should be materialized. It must have a unique bigint `id` and distinct `members`.
    """
    return materialize_result(
        sets.sparkSession, lambda: _search_similar_pairs(sets, threshold)
    )


def _search_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    spark = sets.sparkSession
    prefix_len = (
        F.size("members") - F.ceil(F.col("size") * threshold - ROUNDING_TOLERANCE) + 1
    )
    ranked_df = materialize_compressed(
        _rank_by_rarity(sets).withColumn("nb_leading", prefix_len)
    )
    ranked_df = ranked_df.where("nb_leading > 0")

    cell_size = max(ROWS_PER_TASK.get(spark), _MIN_CELL_SIZE)
    task_size = _CELLS_PER_TASK * cell_size
    num_members, estimated_load = ranked_df.selectExpr(
        "coalesce(sum(size(members)), 0)",
        f"coalesce(sum(least(nb_leading, {_SOFT_MAX_CELLS}) * size(members)), 0)",
    ).first()
    num_cells = max(math.ceil(estimated_load / cell_size), shuffle_partitions(spark))
    replicas, total_load = _split_into_tiles(
        _replicate_to_cells(ranked_df, num_cells), task_size
    )

    # Keep each pass large enough to give every core a task.
    min_pass_size = task_size * spark.sparkContext.defaultParallelism
    num_passes = max(
        math.ceil(total_load / max(_REPLICAS_PER_PASS * num_members, min_pass_size)), 1
    )
    num_tasks = max(total_load // (num_passes * task_size), shuffle_partitions(spark))

    def find_tile_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile = SetTile(pa.Table.from_batches(batches), threshold)
        yield from tile.similar_pairs(tile.members % num_cells == key[0].as_py())

    def run_pass(pass_index: int) -> DataFrame:
        tile_keys = ["cell", "low_part", "high_part"]
        pass_df = replicas.where(
            F.expr(" + ".join(tile_keys)) % num_passes == pass_index
        )
        tiles = pass_df.repartition(num_tasks, *tile_keys).groupBy(tile_keys)
        return materialize(
            tiles.applyInArrow(find_tile_pairs, "id bigint, other bigint")
        )

    return reduce(DataFrame.union, map(run_pass, range(num_passes))).distinct()


def _rank_by_rarity(sets: DataFrame) -> DataFrame:
    """Return each set's `size` and its shared `members` as sorted frequency ranks, rarest first."""
    members = sets.select(
        "id", F.size("members").alias("size"), F.explode("members").alias("item")
    )
    shared_items = members.groupBy("item").count().where("count > 1")
    ranks = with_row_number(shared_items, "rank", ["count", "item"]).drop("count")
    # Ranks dominate the shuffle size, so use the narrowest type that fits.
    rank_type = "smallint" if ranks.count() < 1 << 15 else "int"
    if fits_broadcast(ranks):
        return _rank_via_broadcast(sets, ranks, rank_type)
    ranks_by_set = join_lookup(members, ranks, ["item"]).groupBy("id", "size")
    return ranks_by_set.agg(
        F.expr(f"sort_array(collect_list({rank_type}(rank))) AS members")
    )


def _rank_via_broadcast(sets: DataFrame, ranks: DataFrame, rank_type: str) -> DataFrame:
    """Broadcast variant of `_rank_by_rarity` that avoids sorting one row per set member."""
    items_by_rank = ranks.toArrow().sort_by("rank")["item"].combine_chunks()
    items_bc = sets.sparkSession.sparkContext.broadcast(items_by_rank)
    dtype = np.int16 if rank_type == "smallint" else np.int32

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_idx = pc.index_in(
                batch["members"].flatten(), items_bc.value, skip_nulls=True
            )
            row_idx = (
                pc.list_parent_indices(batch["members"])
                .filter(item_idx.is_valid())
                .to_numpy()
            )
            packed_keys = np.sort(row_idx << 32 | (item_idx.drop_null().to_numpy() + 1))
            offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
            members = pa.ListArray.from_arrays(
                offsets, (packed_keys & 0xFFFFFFFF).astype(dtype)
            )
            yield batch.select(["id", "size"]).append_column("members", members)

    sized_df = sets.select("id", F.size("members").alias("size"), "members")
    ranked_df = sized_df.mapInArrow(
        rank_batches, f"id bigint, size int, members array<{rank_type}>"
    )
    return ranked_df.where("size(members) > 0")


def _replicate_to_cells(ranked_df: DataFrame, num_cells: int) -> DataFrame:
    """Replicate each set to every `cell` that its prefix maps to.

    Each replica's `members` is sliced to start just before its first member in that cell.
    """
    cells = F.expr(
        f"transform(slice(members, 1, int(nb_leading)), rank -> rank % {num_cells})"
    )
    start = "greatest(int(array_position(cells, cell)) - 1, 1)"
    return (
        ranked_df.withColumn("cells", cells)
        .withColumn("cell", F.explode(F.array_distinct("cells")))
        .selectExpr(
            "cell", "id", "size", f"slice(members, {start}, size(members)) AS members"
        )
    )


def _split_into_tiles(replicas: DataFrame, part_size: int) -> tuple[DataFrame, int]:
    """Split skewed cells into parts of about `part_size` members, with a tile per pair of parts.

    Returns the tiles and their total member count.
    """
    cells = replicas.groupBy("cell").agg(F.sum(F.size("members")).alias("load"))
    cells = materialize(
        cells.withColumn("nb_parts", F.ceil(F.col("load") / part_size).cast("int"))
    )
    skewed_cells = cells.where("nb_parts > 1").drop("load")
    tiles = (
        join_lookup(replicas, skewed_cells, ["cell"], "left")
        .withColumn("part", F.expr("int(pmod(xxhash64(id), coalesce(nb_parts, 1)))"))
        .withColumn("met", explode_salts(F.col("nb_parts")))
        .withColumns(
            {"low_part": F.least("part", "met"), "high_part": F.greatest("part", "met")}
        )
        .drop("nb_parts", "met")
    )
    return tiles, cells.selectExpr("coalesce(sum(load * nb_parts), 0)").first()[0]
