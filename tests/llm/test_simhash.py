import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    make_numbered_documents,
    edge_case_rows,
    prose,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from vitrine.llm import queries
from vitrine.llm.pivots import find_hamming_pairs
from vitrine.llm.simhash import find_near_duplicates
from vitrine.session import create_small_dataframe


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(rows):
    """Return each row's ID, fingerprint and minimum ID in its connected component, by brute force."""
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = (
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    )
    return [(row[0], *values) for row, *values in zip(rows, fingerprints, min_ids)]


def signed(value):
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_components(read_rows(data_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.simhash_dedup(spark, data_dir),
        [
            (doc_id, f"{bits:016x}", min_id, doc_id == min_id)
            for doc_id, bits, min_id in expected
        ],
    )


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 1000), (2, 12), (3, 40)])
def test_pivot_search_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, cell_size
):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        bits = [63, *rng.sample(range(63), 13)]
        fingerprints |= {
            centre ^ sum(1 << b for b in rng.sample(bits, n % 5)) for n in range(120)
        }
    df = create_small_dataframe(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    pairs_df = find_hamming_pairs(df, distance, cell_size=cell_size)
    expected = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert set(map(frozenset, collect_rows(pairs_df))) == {
        frozenset(map(signed, pair)) for pair in expected
    }
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(pairs_df))


def test_overlapping_texts_and_exact_duplicates_cluster_transitively(
    spark, as_if_large
):
    words = prose(1600, 0).split()
    texts = [" ".join(words[start : start + 1200]) for start in range(0, 120)] + [
        prose(60, 1)
    ] * 60
    expected = reference_components(list(enumerate(texts)))
    assert any(
        (bits ^ expected[min_id][1]).bit_count() > 2 for _, bits, min_id in expected
    )
    actual_df = find_near_duplicates(make_numbered_documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(actual_df, [(doc_id, min_id) for doc_id, _, min_id in expected])


def test_edge_case_rows(odd_docs):
    actual_df = find_near_duplicates(odd_docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    expected = reference_components(edge_case_rows())
    assert_same_rows(
        actual_df, [(doc_id, signed(bits), min_id) for doc_id, bits, min_id in expected]
    )


def test_empty_table(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
