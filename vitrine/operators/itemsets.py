"""Level-wise frequent itemset mining over basket bitmaps.

This is Count Distribution (Agrawal and Shafer, "Parallel Mining of Association Rules", 1996). Each
task counts the candidate itemsets in its own baskets and Spark sums the counts, so baskets are
never shuffled and an item that occurs in every basket causes no skew. Spark's FP-growth would
instead hold all the baskets of a group of items in one task's memory.

Only frequent items are collected to the driver, and their number is at most the mean basket size
divided by the minimum support. Candidates stay in a DataFrame and are joined to the bitmaps in
fixed-size chunks.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import text_array
from vitrine.operators.joins import join_lookup
from vitrine.storage.scratch import materialize

CODES_PER_CHUNK = 1_000_000

# Target number of items times batches per bitmap matrix, about 5 MB with Arrow batches of 10,000
# baskets. Longer bitmaps mean fewer partial counts to aggregate.
_MATRIX_SIZE = 4000

# Limits the number of bitmap words that a task intersects at once.
_WORDS_PER_BATCH = 1 << 16


def frequent_itemsets(
    baskets: DataFrame, min_count: int, codes_per_portion: int = CODES_PER_CHUNK
) -> DataFrame:
    """Return the sorted `items` and `count` of every itemset in at least `min_count` baskets.

    `baskets` must have an `items` column holding arrays of distinct strings. It is read twice.
    """
    is_frequent = F.col("count") >= min_count
    item_counts = (
        baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    frequent_items = materialize(item_counts.where(is_frequent))
    levels = [frequent_items.select(F.array("item").alias("items"), "count")]

    # An item's code is its index in this list. Ordering rarest first reduces the candidate count.
    vocabulary = [
        item for _, item in sorted(frequent_items.select("count", "item").collect())
    ]
    if not vocabulary:
        return levels[0]
    bitmaps = materialize(_to_bitmaps(baskets, vocabulary))
    items = F.sort_array(
        F.transform("codes", lambda code: text_array(vocabulary)[code])
    )

    itemsets = baskets.sparkSession.range(len(vocabulary)).selectExpr(
        "array(int(id)) AS codes"
    )
    while num_candidates := (
        candidates := materialize(_generate_candidates(itemsets))
    ).count():
        size = len(levels) + 1
        num_chunks = math.ceil(num_candidates * size / codes_per_portion)
        itemsets = materialize(
            _count_support(bitmaps, candidates, size, num_chunks).where(is_frequent)
        )
        levels.append(itemsets.select(items, "count"))
    return reduce(DataFrame.union, levels)


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate next-level candidates from pairs of itemsets that differ only in their last item."""
    return (
        itemsets.groupBy(F.expr("slice(codes, 1, size(codes) - 1)").alias("stem"))
        .agg(F.sort_array(F.collect_list(F.element_at("codes", -1))).alias("endings"))
        .selectExpr("stem", "endings", "posexplode(endings) AS (at, one)")
        .selectExpr(
            "stem", "one", "explode(slice(endings, at + 2, size(endings))) AS other"
        )
        .selectExpr("stem || array(one, other) AS codes")
    )


def _to_bitmaps(baskets: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Encode each block of baskets as a `bits` matrix: `width` words per item, a bit per basket."""

    def encode_batch(item_lists: pa.ListArray) -> np.ndarray:
        codes = pc.index_in(item_lists.flatten(), pa.array(vocabulary))
        basket_indices = (
            item_lists.value_parent_indices()
            .filter(codes.is_valid())
            .to_numpy()
            .astype(np.uint64)
        )
        matrix = np.zeros((len(vocabulary), len(item_lists) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            matrix,
            (codes.drop_null().to_numpy(), basket_indices // 64),
            1 << basket_indices % 64,
        )
        return matrix

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (encode_batch(batch["items"]) for batch in batches)
        for matrices in batched(encoded, max(1, _MATRIX_SIZE // len(vocabulary))):
            matrix = np.hstack(matrices)
            yield pa.record_batch(
                {"bits": [matrix.tobytes()], "width": [matrix.shape[1]]}
            )

    return baskets.select("items").mapInArrow(
        encode_partition, "bits binary, width bigint"
    )


def _count_support(
    bitmaps: DataFrame, candidates: DataFrame, size: int, num_chunks: int
) -> DataFrame:
    """Return the `codes` and support `count` of each `size`-item candidate with nonzero support."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bits, width, chunk in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            matrix = np.frombuffer(bits.as_py(), np.uint64).reshape(-1, width.as_py())
            codes = chunk.values.to_numpy().reshape(-1, size)
            code_batches = np.array_split(
                codes, len(codes) * matrix.shape[1] // _WORDS_PER_BATCH + 1
            )
            intersections = (
                np.bitwise_and.reduce(matrix[code_batch.T])
                for code_batch in code_batches
            )
            counts = np.concatenate(
                [np.bitwise_count(bits).sum(1, np.int64) for bits in intersections]
            )
            itemsets = pa.FixedSizeListArray.from_arrays(
                codes[counts > 0].ravel(), size
            )
            yield pa.record_batch(
                {
                    "codes": itemsets.cast(pa.list_(pa.int32())),
                    "count": counts[counts > 0],
                }
            )

    chunks = candidates.groupBy(
        F.expr(f"int(pmod(xxhash64(codes), {num_chunks})) AS portion")
    )
    chunks = chunks.agg(F.flatten(F.collect_list("codes")).alias("codes"))
    replicated_bitmaps = bitmaps.selectExpr(
        "*", f"explode(sequence(0, {num_chunks - 1})) AS portion"
    )
    joined = join_lookup(replicated_bitmaps, chunks, ["portion"]).select(
        "bits", "width", "codes"
    )
    counts = joined.mapInArrow(count_partition, "codes array<int>, count bigint")
    return counts.groupBy("codes").agg(F.sum("count").alias("count"))
