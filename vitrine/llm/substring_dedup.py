"""Substring deduplication: remove long word spans that also occur in a document with a smaller id.

Searching every shard for every document would be quadratic in corpus size. Instead, documents are
split into passages and partitioned by content, so each passage goes to the only shard that can
match it. Each shard builds an FM-index of its distinct passages, computes their matching statistics
against earlier documents, and emits the spans that meet the length threshold. Passages are
deduplicated before sharding, so all copies share one index entry and at most two searches.

Null texts have no words. Texts are never truncated, and repeats within a single text are kept.
Rows with the same id, including duplicate rows, are not deduplicated against each other. Null ids
are unordered, so their rows lose no words and cause no removals. Other columns are not read.
Empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import fingerprint
from vitrine.llm.documents import identity, select_columns
from vitrine.llm.fm_index import FMIndex
from vitrine.llm.passages import PASSAGES_PER_ANCHOR, merge_ranges, find_shared_passages
from vitrine.llm.texts import (
    Words,
    sizes_to_offsets,
    lists,
    segment_positions,
    iter_text_chunks,
    records,
)
from vitrine.operators.joins import LookupJoin, join_lookup
from vitrine.session import shuffle_cleanup
from vitrine.storage.scratch import materialize

WINDOW_WORDS = 50
SHARD_PASSAGES = 4000

_MATCH_SCHEMA = "anchor bigint, passage struct<high bigint, low bigint>"
_MATCH_SCHEMA += ", matches array<struct<reader bigint, skip int, size int>>"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def remove_duplicate_spans(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_passages: int = SHARD_PASSAGES,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove spans of at least `window_size` words that also occur in an earlier input document.

    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words joined by spaces) for
    each row. `shard_passages` and `passages_per_anchor` limit shard size and do not affect results.
    """
    texts = select_columns(docs, "doc_id", "text").select(identity(), "text")
    texts_with_id = texts.where("identity.doc_id IS NOT NULL")
    with shuffle_cleanup(docs.sparkSession):
        passages = find_shared_passages(texts_with_id, window_size, passages_per_anchor)
        spans = find_duplicate_spans(passages, window_size, shard_passages)
        joined = join_lookup(texts, spans, ["identity"], "left")
    return joined.select("identity.doc_id", "text", "starts", "ends").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def find_duplicate_spans(
    passages: DataFrame, window_size: int, shard_passages: int
) -> DataFrame:
    """Return the `starts` and exclusive `ends` of the duplicate word spans for each `identity`."""
    join_keys = ["anchor", "passage"]
    id_range = F.min("identity.doc_id").alias("owner"), F.max("identity.doc_id").alias(
        "last_holder"
    )
    distinct_passages = passages.groupBy("anchor", "text").agg(*id_range)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, window_size)
            for shard in _iter_shards(batches, shard_passages)
        )

    matches = (
        distinct_passages.repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("passage", fingerprint("text"))
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )
    occurrences = passages.select(
        "identity", "start", "anchor", fingerprint("text").alias("passage")
    )
    joined = LookupJoin(occurrences, join_keys).join(materialize(matches))
    spans = joined.select("identity", "start", F.inline("matches")).where(
        "identity.doc_id >= reader"
    )
    return merge_ranges(spans, ["identity"], "start + skip", "start + skip + size")


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted rows into shards of `shard_size`, extended so no anchor is split."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > shard_size:
            anchors = buffer["anchor"].to_numpy()
            end = np.searchsorted(anchors, anchors[shard_size - 1], side="right")
            if end == len(buffer):
                break
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _search_shard(shard: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Find each passage's matches of at least `window_size` words.

    A match applies to documents whose id is greater than or equal to its `reader` field.
    """
    words = Words(shard["text"].cast(pa.string()))
    symbols = words.codes + 1
    min_doc_ids = shard["owner"].to_numpy()
    index = FMIndex(symbols, words.bounds, min_doc_ids)

    # Query each passage once for its earliest document, and once more for all later ones combined.
    query_rows, id_offsets = segment_positions(
        1 + (shard["last_holder"].to_numpy() > min_doc_ids)
    )
    query_doc_ids = min_doc_ids[query_rows] + id_offsets
    query_indices, positions = segment_positions(words.counts[query_rows])
    match_lengths = index.matching_statistics(
        symbols[words.bounds[query_rows][query_indices] + positions],
        sizes_to_offsets(words.counts[query_rows]),
        query_doc_ids,
        window_size,
    )

    # Skip a match that is one word shorter than the previous one, since it is just a suffix of it.
    hits = np.flatnonzero(
        (match_lengths >= window_size) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    matched_rows, first_hits = np.unique(
        query_rows[query_indices[hits]], return_index=True
    )
    matches = records(
        reader=query_doc_ids[query_indices[hits]],
        skip=positions[hits].astype(np.int32),
        size=match_lengths[hits].astype(np.int32),
    )
    keys = shard.select(["anchor", "passage"]).take(matched_rows)
    return keys.append_column(
        "matches", lists(np.append(first_hits, len(hits)), matches)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for remaining in batches:
        for texts in iter_text_chunks(remaining["text"]):
            rows, remaining = remaining[: len(texts)], remaining[len(texts) :]
            words = Words(texts)
            offsets = np.repeat(
                words.bounds[:-1], rows["starts"].value_lengths().fill_null(0)
            )
            start_counts, end_counts = (
                np.bincount(
                    offsets + rows[column].flatten().to_numpy(),
                    minlength=len(words) + 1,
                )
                for column in ("starts", "ends")
            )
            is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
            kept_words = lists(
                sizes_to_offsets(is_kept)[words.bounds], words.all.filter(is_kept)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": words.counts,
                    "n_removed": words.sum_per_text(~is_kept),
                    "text": pc.binary_join(kept_words, " "),
                }
            )
