import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_matches_sql,
    make_numbered_documents,
    edge_case_rows,
    prose,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from vitrine.crosscheck import load_sql
from vitrine.llm import queries
from vitrine.llm.documents import bounded_sample, select_columns
from vitrine.llm.quality import (
    STANDARD_RULES,
    Rule,
    estimate_rules,
    evaluate_quality,
    plan_cascade,
)
from vitrine.llm.quality_signals import SIGNALS


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaB é#1 \n\n\t ", max_size=60), max_size=6))
def test_signals_match_python_reference(texts):
    for name, signal in SIGNALS.items():
        sliced = pa.array(["before", *texts])[1:]
        assert signal(sliced).tolist() == [
            reference_signals(text)[name] for text in texts
        ], name


def test_trigram_hash_collisions_are_not_counted_as_repeats(monkeypatch):
    # Force collisions: with a zero multiplier, a trigram's hash depends only on its last word.
    monkeypatch.setattr("vitrine.llm.quality_signals._MULTIPLIER", np.uint64(0))
    texts = ["a b z c d z", "a b z", "a b z c a b z"]
    assert SIGNALS["n_repeat_words"](pa.array(texts)).tolist() == [0, 0, 6]


def test_letter_word_count_detects_letters_anywhere_and_ignores_adjacent_ascii_codes():
    texts = ["@ [ ` { 12 €", "A Z a z", "(a) 1é жук"]
    assert SIGNALS["n_letter_words"](pa.array(texts)).tolist() == [0, 4, 3]


def test_query_matches_sql_and_quality_labels(spark, data_dir):
    quality_df = queries.quality_rules(spark, data_dir)
    assert_matches_sql(
        quality_df.drop("kept"), load_sql("llm/quality_counts"), data_dir
    )
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    for doc_id, base_failed, is_kept in collect_rows(
        quality_df.select("doc_id", "base_failed", "kept")
    ):
        assert is_kept == (not base_failed and bool(labels.get(doc_id, is_kept)))


def test_each_rule_rejects_its_target_defect(spark):
    words = prose(100, 0).split()
    text_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "repeated_lines": "".join(
            f"{a} {b} {c} {d}\nhome\nnext\n" for a, b, c, d in zip(*[iter(words)] * 4)
        ),
        "many_symbols": "### ".join(words),
        "short_words": " ".join(word[-2:] for word in words),
        "long_words": " ".join(word * 5 for word in words),
        "few_letters": " ".join(map(str, range(1000, 1100))),
        "mostly_capitals": " ".join(words).upper(),
    }
    quality_df = evaluate_quality(
        make_numbered_documents(spark, text_by_rule.values()), STANDARD_RULES
    )
    assert_same_rows(
        quality_df,
        [(doc_id, rule, rule is None) for doc_id, rule in enumerate(text_by_rule)],
    )
    assert "Exchange" not in get_physical_plan(quality_df)


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def slow_predicate(signals):
        sum(range(3_000_000))
        return signals["n_words"] < 60

    rules = [
        Rule("never", lambda s: s["n_words"] < 0),
        Rule("slow", slow_predicate),
        Rule("quick", lambda s: s["n_words"] < 50),
    ]
    docs = make_numbered_documents(spark, [prose(size, size) for size in range(100)])
    assert [estimate.rejection for estimate in estimate_rules(docs, rules)] == [
        0,
        0.6,
        0.5,
    ]
    assert [rule.name for rule in plan_cascade(docs, rules)] == [
        "quick",
        "slow",
        "never",
    ]


def test_cascade_short_circuits_on_rejected_rows(spark):
    def require_non_empty_text(signals):
        if "" in signals.texts.to_pylist():
            raise ValueError("an empty text got through")
        return np.zeros(len(signals.texts), bool)

    cascade = [
        Rule("empty", lambda s: s["n_words"] == 0),
        Rule("later", require_non_empty_text),
    ]
    quality_df = evaluate_quality(
        make_numbered_documents(spark, ["", "a", None, "b"] * 10), cascade
    )
    assert quality_df.where("kept").count() == 20


def test_edge_case_results_are_independent_of_rule_order(odd_docs):
    quality_df = evaluate_quality(
        odd_docs, plan_cascade(odd_docs), report=list(SIGNALS)
    )
    expected = [
        (doc_id, *reference_signals(text or "").values())
        for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(quality_df.drop("rejected_by", "kept"), expected)
    reversed_rules_df = evaluate_quality(odd_docs, STANDARD_RULES[::-1])
    assert_same_rows(
        quality_df.select("doc_id", "kept"), reversed_rules_df.select("doc_id", "kept")
    )


def test_empty_table(no_docs):
    assert plan_cascade(no_docs) == list(STANDARD_RULES)
    assert evaluate_quality(no_docs, STANDARD_RULES).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_df = bounded_sample(spark.range(5000, numPartitions=3), 40)
    assert sample_df.count() == 40
    assert_same_rows(sample_df, bounded_sample(spark.range(5000, numPartitions=7), 40))


def test_missing_column_error_includes_column_name(no_docs):
    with pytest.raises(ValueError, match="missing columns: html"):
        select_columns(no_docs, "doc_id", "html")
