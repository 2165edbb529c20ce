"""Splits documents into overlapping passages so that identical word windows share a shard.

A window's anchor is the minimum hash of its word n-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003), so identical windows have the same anchor. Consecutive windows with the same
anchor form a passage, and every window belongs to exactly one passage. Hashes are only used for
partitioning: duplicates are detected within each shard by comparing the actual words.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.documents import materialize_texts
from vitrine.llm.texts import (
    WORD_PATTERN,
    Words,
    lists,
    map_texts,
    segment_positions,
    records,
    xxh64,
)
from vitrine.operators.joins import LookupJoin, join_lookup
from vitrine.storage.scratch import materialize

PASSAGES_PER_ANCHOR = 256

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_passages(
    texts: DataFrame, window: int, passages_per_anchor: int
) -> DataFrame:
    """Return the passages whose anchor occurs under at least two document ids.

    `texts` has `identity` and `text`; the result has `identity`, `start`, `anchor` and `text`.
    An anchor with more than `passages_per_anchor` distinct passages, such as a boilerplate phrase,
    is a hot key: each of its windows is re-anchored on the hash of the whole window.
    """
    passages = _cut(texts.withColumn("start", F.lit(0)), window, max(1, window // 3))
    counts = passages.groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("text")).alias("n")
    )
    hot_anchors = materialize(
        counts.where(F.col("n") > passages_per_anchor).select("anchor")
    )
    if hot_anchors.isEmpty():
        return passages
    by_anchor = LookupJoin(passages, ["anchor"], hot_anchors)
    windows = _cut(
        materialize_texts(by_anchor.join(hot_anchors, "left_semi")), window, window
    )
    return by_anchor.join(hot_anchors, "left_anti").unionByName(windows)


def _cut(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Split texts into passages, finding shared anchors first so only their text is extracted."""
    join_keys = ["identity", "start"]
    passages_col = map_texts(
        lambda chunk: locate_passages(chunk, window, anchor_words),
        "array<struct<anchor bigint, skip int, size int>>",
    )
    spans = materialize(
        texts.withColumn("found", passages_col).select(*join_keys, F.inline("found"))
    )
    is_shared = F.expr("min(identity.doc_id) < max(identity.doc_id) AS is_shared")
    shared_anchors = (
        spans.groupBy("anchor").agg(is_shared).where("is_shared").select("anchor")
    )
    shared_spans = LookupJoin(spans, ["anchor"]).join(shared_anchors, "left_semi")
    shared_spans = merge_ranges(
        shared_spans, join_keys, "skip", f"skip + size - {window - 1}"
    )

    # An anchor depends only on its window, so splitting an excerpt yields the same passages.
    ranges = f"zip_with(starts, ends, (a, b) -> struct(a AS skip, b - a + {window - 1} AS size))"
    excerpts = _extract_excerpts(
        join_lookup(texts.select(*join_keys, "text"), shared_spans, join_keys),
        F.expr(ranges),
    )
    return materialize_texts(_extract_excerpts(excerpts, passages_col))


def _extract_excerpts(texts: DataFrame, spans: Column) -> DataFrame:
    """Return one excerpt row per span, given its word offset `skip` and word count `size`."""
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    return (
        texts.select("identity", "start", words.alias("words"), spans.alias("parts"))
        .select("identity", "start", "words", F.inline("parts"))
        .withColumn("start", F.col("start") + F.col("skip"))
        .withColumn("text", F.expr("array_join(slice(words, skip + 1, size), ' ')"))
        .drop("words", "skip", "size")
    )


def merge_ranges(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge overlapping or adjacent ranges per key into sorted `starts` and `ends` arrays."""
    ranges = F.expr(f"collect_set(struct({start} AS start, {end} AS end)) AS ranges")
    grouped = df.groupBy(*keys).agg(ranges)
    bounds = grouped.withColumns(
        {"starts": F.sort_array("ranges.start"), "ends": F.sort_array("ranges.end")}
    )
    return bounds.selectExpr(
        *keys,
        "filter(starts, (at, i) -> coalesce(at > get(ends, i - 1), true)) AS starts",
        "filter(ends, (at, i) -> coalesce(at < get(starts, i + 1), true)) AS ends",
    )


def locate_passages(
    texts: pa.StringArray, window: int, anchor_words: int
) -> pa.ListArray:
    """Return each text's passages as `anchor`, word offset `skip` and word count `size`."""
    words = Words(texts)
    hashes = xxh64(words.distinct)[words.codes]
    anchors = hashes.copy()
    for step in range(1, anchor_words):
        anchors[:-step] *= _MULTIPLIER
        anchors[:-step] += hashes[step:]
    width = 1
    while step := min(width, window - anchor_words + 1 - width):
        anchors[:-step] = np.minimum(anchors[:-step], anchors[step:])
        width += step

    starts = words.window_starts(window)
    anchors = anchors[starts].view(np.int64)
    text_ids = words.owners[starts]
    splits = np.flatnonzero(
        (np.diff(anchors, prepend=0) != 0) | (np.diff(text_ids, prepend=-1) != 0)
    )
    # Periodic text has the same anchor throughout, so split it further to bound passage length.
    splits = np.flatnonzero(
        segment_positions(np.diff(splits, append=len(starts)))[1] % window == 0
    )
    passages = records(
        anchor=anchors[splits],
        skip=(starts[splits] - words.bounds[text_ids[splits]]).astype(np.int32),
        size=(np.diff(splits, append=len(starts)) + window - 1).astype(np.int32),
    )
    return lists(np.searchsorted(text_ids[splits], np.arange(len(texts) + 1)), passages)
