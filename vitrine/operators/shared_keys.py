"""Find duplicate keys across rows that each hold many keys, most of them unique.

Keys are packed into arrays and shuffled once. Exploded into rows, they would be several times
larger and need two shuffles: one to count them and another to join the counts back.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.session import ROWS_PER_TASK, shuffle_partitions

_MIN_SHARD_SIZE = 1000


def find_duplicate_keys(df: DataFrame, num_keys: int) -> DataFrame:
    """Return the distinct `(id, key)` pairs whose key occurs more than once across all `keys`.

    Ids and keys must be non-null bigints. `num_keys` is the approximate total number of keys and
    is used to size the tasks.
    """
    spark = df.sparkSession
    shard_size = max(ROWS_PER_TASK.get(spark), _MIN_SHARD_SIZE)
    num_shards = max(math.ceil(num_keys / shard_size), shuffle_partitions(spark))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_shards(batch, num_shards) for batch in batches)

    packed_df = df.select("id", "keys").mapInArrow(
        pack_batches, "shard bigint, ids array<bigint>, keys array<bigint>"
    )
    shards = packed_df.repartition(num_shards, "shard").groupBy("shard")
    return (
        shards.applyInArrow(_keep_duplicate_keys, "id bigint, key bigint")
        .repartition("id")
        .distinct()
    )


def _pack_shards(batch: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    keys = batch["keys"].flatten().to_numpy()
    ids = np.repeat(batch["id"].to_numpy(), batch["keys"].value_lengths().to_numpy())
    _, first_idx, inverse_idx, counts = np.unique_all(keys)

    # To avoid skew, only a key's first occurrence in the batch is sharded by key. All occurrences
    # of a key repeated in the batch go to one arbitrary shard, where they still show as duplicates.
    first_idx = np.sort(first_idx)
    duplicate_idx = np.flatnonzero(counts[inverse_idx] > 1)
    shards = np.concatenate(
        [keys[first_idx], np.full(len(duplicate_idx), keys.sum() + ids.sum())]
    )
    shards %= num_shards
    output_idx = np.concatenate([first_idx, duplicate_idx])[
        np.argsort(shards, kind="stable")
    ]
    shards, sizes = np.unique(shards, return_counts=True)
    offsets = np.insert(np.cumsum(sizes), 0, 0).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[output_idx]) for values in (ids, keys)
    )
    return pa.record_batch([pa.array(shards), *list_arrays], ["shard", "ids", "keys"])


def _keep_duplicate_keys(shard: pa.Table) -> pa.Table:
    ids, keys = (
        shard[name].combine_chunks().flatten().to_numpy() for name in ("ids", "keys")
    )
    _, inverse_idx, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_duplicate = counts[inverse_idx] > 1
    return pa.table({"id": ids[is_duplicate], "key": keys[is_duplicate]})
