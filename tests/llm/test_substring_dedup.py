import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_matches_sql,
    make_numbered_documents,
    edge_case_rows,
    prose,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from vitrine.crosscheck import load_sql
from vitrine.llm import queries
from vitrine.llm.documents import identity
from vitrine.llm.fm_index import FMIndex
from vitrine.llm.passages import find_shared_passages
from vitrine.llm.substring_dedup import remove_duplicate_spans
from vitrine.llm.texts import sizes_to_offsets
from vitrine.llm.wavelet import WaveletTree


def reference_substring_dedup(rows, window=50):
    def build_ngrams(words):
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for ngram in build_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        keep_mask = np.ones(len(words), bool)
        for i, ngram in enumerate(build_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                keep_mask[i : i + window] = False
        yield doc_id, len(words), int((~keep_mask).sum()), " ".join(
            np.array(words, object)[keep_mask]
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(values):
    sequence = np.unique(values, return_inverse=True)[1]
    symbols = np.arange(sequence.max() + 1)
    positions = np.repeat(np.arange(len(sequence) + 1)[:, None], len(symbols), axis=1)
    expected = np.cumsum(np.append(-1, sequence)[:, None] == symbols, axis=0)
    assert (WaveletTree(sequence).rank(symbols, positions) == expected).all()


def test_wavelet_tree_size_is_near_entropy_bound():
    samples = np.random.default_rng(0).zipf(1.5, 200_000)
    _, sequence, counts = np.unique(samples, return_inverse=True, return_counts=True)
    entropy = -(counts * np.log2(counts / len(samples))).sum()
    rank_overhead_factor = 1.5
    assert 8 * WaveletTree(sequence).bits.nbytes <= rank_overhead_factor * (
        entropy + 2 * len(samples)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("aab c", min_size=1)),
        min_size=1,
        max_size=7,
    )
)
def test_matching_statistics_match_brute_force(passages):
    doc_ids, texts = map(np.array, zip(*passages))
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1] + 1
    offsets = sizes_to_offsets([len(text) for text in texts])
    expected = []
    for doc_id, text in passages:
        earlier_text = "|".join(
            other_text for other_id, other_text in passages if other_id < doc_id
        )
        for i in range(len(text)):
            expected.append(
                max(
                    n
                    for n in range(len(text) - i + 1)
                    if text[i : i + n] in earlier_text
                )
            )
    index = FMIndex(symbols, offsets, doc_ids)
    assert index.matching_statistics(symbols, offsets, doc_ids).tolist() == expected
    thresholded = index.matching_statistics(symbols, offsets, doc_ids, threshold=3)
    assert np.maximum(thresholded, 2).tolist() == np.maximum(expected, 2).tolist()


def test_query_matches_sql(spark, data_dir):
    actual_df = queries.substring_dedup(spark, data_dir)
    assert_matches_sql(actual_df, load_sql("llm/substring_dedup"), data_dir)


def test_removes_only_duplicate_spans_of_at_least_fifty_words(spark):
    span = prose(50, 0).split()
    texts = [span, ["a", *span[:49], "b"], ["c", *span, "d"], prose(60, 1).split() * 2]
    actual_df = remove_duplicate_spans(
        make_numbered_documents(spark, map("\n".join, texts))
    )
    assert sorted(collect_rows(actual_df.select("doc_id", "n_removed"))) == [
        (0, 0),
        (1, 0),
        (2, 50),
        (3, 0),
    ]


@pytest.mark.parametrize("window", [1, 9])
def test_small_shards_and_skewed_anchors_do_not_affect_results(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)]
    texts += [texts[7]] * 30
    actual_df = remove_duplicate_spans(
        make_numbered_documents(spark, texts),
        window,
        shard_passages=20,
        passages_per_anchor=8,
    )
    assert_same_rows(
        actual_df, reference_substring_dedup(list(enumerate(texts)), window)
    )


def test_boilerplate_in_many_contexts_does_not_skew_anchors(spark):
    texts = [
        f"{prose(40, seed)} {prose(70, -1000)} {prose(40, seed + 500)}"
        for seed in range(100)
    ]
    passages_df = find_shared_passages(
        make_numbered_documents(spark, texts).select(identity(), "text"), 50, 10
    )
    distinct_counts_df = (
        passages_df.select("anchor", "text").distinct().groupBy("anchor").count()
    )
    assert distinct_counts_df.where("count > 10").isEmpty()


def test_edge_case_rows(odd_docs, as_if_large):
    assert_same_rows(
        remove_duplicate_spans(odd_docs), reference_substring_dedup(edge_case_rows())
    )


def test_empty_table(no_docs):
    assert remove_duplicate_spans(no_docs).isEmpty()
