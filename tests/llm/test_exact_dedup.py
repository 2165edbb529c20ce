import hashlib
from collections import defaultdict

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import assert_matches_sql, documents, edge_case_rows, prose
from tests.support import assert_same_rows
from vitrine.crosscheck import load_sql
from vitrine.llm import queries
from vitrine.llm.exact_dedup import split_into_chunks, find_exact_duplicates


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@settings(deadline=None, database=None)
@example(["aa", "éaébaé"])
@given(st.lists(st.text("abé ", max_size=300), max_size=5))
def test_chunking_is_lossless_and_independent_of_other_rows(texts):
    for text, chunks in zip(
        texts, split_into_chunks(pa.array(texts, pa.string()), 8).to_pylist()
    ):
        assert b"".join(chunks) == text.encode()
        assert all(0 < len(chunk) <= 64 for chunk in chunks)
        assert [chunks] == split_into_chunks(pa.array([text]), 8).to_pylist()


def test_insertion_changes_only_nearby_chunks():
    text = prose(20_000, 0)
    before, after = split_into_chunks(pa.array([text, "preface " + text])).to_pylist()
    assert len(before) > 50
    assert len(set(after) - set(before)) <= 2


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), load_sql("llm/exact_dedup"), data_dir
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs).drop("identity"),
        reference_duplicate_groups(edge_case_rows()),
    )


def test_handles_hash_collisions_and_skew(spark, as_if_large):
    texts = [prose(40, seed % 25 if seed % 3 else 0) for seed in range(90)]
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*texts, "a", "A", "a ", "b", "", None])
    ]
    rows += [rows[1], (None, texts[2], None), (1, "another text under a used id", None)]
    actual_df = find_exact_duplicates(
        documents(spark, rows), chunk_bytes=32, digest_bits=2
    )
    assert_same_rows(actual_df.drop("identity"), reference_duplicate_groups(rows))


def test_empty_table(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
