"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and each distinct chunk gets an id that is verified
against its bytes. A text is then represented by its recipe, the ordered list of its chunk ids,
which is about 1% of its size. Equal recipes imply equal texts, even if hashes collide. Chunks are
shuffled once, after map-side deduplication; later shuffles carry only recipes.

Texts are compared without normalization, and null is treated as empty. Very long texts simply have
longer recipes. Each duplicate group keeps its largest id, or a null id if it has no other. Rows
with the same id and text each count towards the group size and share a `kept` flag, but
`drop_exact_duplicates` keeps only one of them. Other columns are not read. Empty input returns
no rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.documents import identity, filter_documents, select_columns
from vitrine.llm.texts import (
    byte_strings,
    lists,
    map_texts,
    segment_positions,
    utf8_bytes,
)
from vitrine.operators.joins import LookupJoin, join_lookup
from vitrine.operators.ordering import with_row_number
from vitrine.storage.scratch import materialize

CHUNK_BYTES = 1024

_WINDOW_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_into_chunks(
    texts: pa.StringArray, chunk_bytes: int = CHUNK_BYTES
) -> pa.ListArray:
    """Split each text's UTF-8 bytes into chunks of about `chunk_bytes`, at most eight times that.

    A chunk ends where the hash of an eight-byte sliding window falls below a threshold, unless the
    previous candidate boundary is too close. An edit therefore changes only nearby chunks.
    """
    data, text_offsets = utf8_bytes(texts)
    nb_windows = max(len(data) - _WINDOW_BYTES + 1, 0)
    windows = np.ndarray(nb_windows, "<u8", data, strides=1)
    ends = (
        np.flatnonzero(windows * _GOLDEN_RATIO <= (2**64 - 1) // chunk_bytes)
        + _WINDOW_BYTES
    )
    is_in_one_text = (
        ends - text_offsets[np.searchsorted(text_offsets, ends) - 1] >= _WINDOW_BYTES
    )
    candidates = np.union1d(ends[is_in_one_text], text_offsets)
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= chunk_bytes // 8], text_offsets
    )

    max_chunk_bytes = 8 * chunk_bytes
    segment_ids, positions = segment_positions(
        -(-np.diff(boundaries) // max_chunk_bytes)
    )
    boundaries = np.append(
        boundaries[segment_ids] + positions * max_chunk_bytes, len(data)
    )
    return lists(
        np.searchsorted(boundaries, text_offsets), byte_strings(data, boundaries)
    )


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 63
) -> DataFrame:
    """Compute and materialize each row's `identity`, `text_sha256` and `recipe`.

    A chunk's id is its digest if no different chunk has the same digest. Colliding chunks get ids
    -1, -2 and so on, so `digest_bits` affects performance but not correctness.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - digest_bits)

    chunked = select_columns(docs, "doc_id", "text").select(
        identity(),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        map_texts(
            lambda texts: split_into_chunks(texts, chunk_bytes), "array<binary>"
        ).alias("chunks"),
    )
    recipes = materialize(
        chunked.withColumn("recipe", F.transform("chunks", hash_chunk)).drop("chunks")
    )

    chunks = chunked.select("identity", F.posexplode("chunks").alias("place", "chunk"))
    chunks = chunks.withColumn("digest", hash_chunk(F.col("chunk")))
    digest_counts = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions = materialize(digest_counts.where("count > 1").select("digest"))
    if collisions.isEmpty():
        return recipes
    colliding_chunks = LookupJoin(chunks, ["digest"], collisions).join(
        collisions, "left_semi"
    )
    return materialize(
        _resolve_hash_collisions(recipes, materialize(colliding_chunks.distinct()))
    )


def _resolve_hash_collisions(
    recipes: DataFrame, colliding_chunks: DataFrame
) -> DataFrame:
    """Assign a unique negative id to each distinct colliding chunk and update the recipes."""
    chunk_ids = with_row_number(
        colliding_chunks.select("chunk").distinct(), "serial", ["chunk"]
    )
    replacements = (
        join_lookup(colliding_chunks, chunk_ids, ["chunk"])
        .groupBy("identity")
        .agg(
            F.expr("map_from_entries(collect_list(struct(place, -serial))) AS serials")
        )
    )
    resolved_recipe = F.expr(
        "transform(recipe, (digest, place) -> coalesce(serials[place], digest))"
    )
    joined = join_lookup(recipes, replacements, ["identity"], "left")
    return joined.withColumn("recipe", resolved_recipe).drop("serials")


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, digest_bits: int = 63
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity` per row."""
    recipes = build_chunk_recipes(docs, chunk_bytes, digest_bits)
    recipes = recipes.withColumn("doc_id", F.col("identity.doc_id"))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("last"), F.count("*").alias("size")
    )
    keep_id = F.coalesce("last", "doc_id")
    return join_lookup(recipes, groups.where("size > 1"), ["recipe"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by exact text, preserving all columns."""
    return filter_documents(docs, find_exact_duplicates(docs))
