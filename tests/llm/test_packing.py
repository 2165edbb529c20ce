import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import edge_case_rows, read_rows
from tests.support import assert_same_rows, collect_rows
from vitrine.llm import queries
from vitrine.llm.packing import assemble_sequences, pack_pieces
from vitrine.llm.packing_plan import best_fit_decreasing, plan_patterns
from vitrine.llm.presets import TOKENIZER, pack_documents
from vitrine.llm.tokenizing import Encoder, ArrowCache, tokenize_pieces, tokenizer_path
from vitrine.session import create_small_dataframe

length_histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def reference_chunks(rows, capacity=2048):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def assert_is_packed(manifest_df, rows):
    """Assert that all chunks are packed without gaps, at most one sequence above the lower bound."""
    expected = [(*chunk, zlib.crc32(ids)) for *chunk, ids in reference_chunks(rows)]
    assert_same_rows(manifest_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(manifest_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= -(-sequence_lengths.total() // 2048) + 1


def test_query_packs_every_document(spark, data_dir):
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    assert_is_packed(queries.best_fit_packing(spark, data_dir), rows)


@settings(deadline=None, database=None)
@given(length_histograms)
def test_plan_packs_every_chunk_exactly_once(counts):
    packed_counts = Counter()
    for runs, num_sequences in plan_patterns(counts, 40):
        assert (
            num_sequences > 0
            and sum(length * num_chunks for length, num_chunks in runs) <= 40
        )
        for length, num_chunks in runs:
            packed_counts[length] += num_chunks * num_sequences
    assert packed_counts == counts


@settings(deadline=None, database=None)
@given(length_histograms)
def test_histogram_best_fit_matches_per_chunk_best_fit(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if not any(gap >= length for gap in gaps):
            gaps.append(40)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    actual_gaps = (
        [40 - sum(a * b for a, b in runs)] * n
        for runs, n in best_fit_decreasing(counts, 40)
    )
    assert sorted(sum(actual_gaps, [])) == sorted(gaps)


@pytest.mark.parametrize("lengths", [(44, 28, 28), (37, 21, 21, 21)])
def test_exact_fit_patterns_outperform_best_fit_at_scale(lengths):
    counts = {length: n * 10**12 for length, n in Counter(lengths).items()}
    assert sum(pattern.nb_sequences for pattern in plan_patterns(counts, 100)) == 10**12
    assert (
        sum(pattern.nb_sequences for pattern in best_fit_decreasing(counts, 100))
        > 1.1 * 10**12
    )


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, is_wordwise):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    assert encoder.is_wordwise == is_wordwise
    fragments = st.characters(max_codepoint=0x600) | st.sampled_from(
        [*" \n.,'sİΣ😀́", "<|endoftext|>"]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(fragments, max_size=30).map("".join), max_size=4))
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_encodings_match()


@pytest.mark.parametrize(
    ("max_bytes", "computed"), [(1000, "abcd"), (20, "abccd"), (0, "abcbacd")]
)
def test_cache_returns_same_results_for_any_size_limit(max_bytes, computed):
    calls = []
    cache = ArrowCache(
        lambda text: calls.append(text) or text.upper().encode(), max_bytes
    )
    for letters in ("aba", "", "cbc", "acd"):
        results = cache(pa.array(list(letters), pa.string()))
        assert b"".join(results.to_pylist()) == letters.upper().encode()
    assert "".join(calls) == computed


def test_chunks_round_trip_through_assembled_sequences(odd_docs):
    packed_df = pack_pieces(
        tokenize_pieces(odd_docs, tokenizer_path(TOKENIZER), 500, 0), 500
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    recovered = [
        (*chunk, length, sequences[sequence_id][4 * offset : 4 * (offset + length)])
        for *chunk, length, _, sequence_id, offset in collect_rows(packed_df)
    ]
    assert Counter(recovered) == Counter(reference_chunks(edge_case_rows(), 500))


def test_packing_of_edge_case_rows_is_independent_of_partitioning(
    odd_docs, as_if_large
):
    manifest_df = pack_documents(odd_docs)
    assert_is_packed(manifest_df, edge_case_rows())
    assert_same_rows(manifest_df, pack_documents(odd_docs.coalesce(1)))


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(
                spark, [(0,), (None,), (11,), (10,)], "length bigint"
            ),
            10,
        )


def test_empty_table(no_docs):
    assert pack_documents(no_docs).isEmpty()
