from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents, edge_case_rows, read_rows, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from vitrine.llm import queries
from vitrine.llm.mixing import plan_mix


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sources if source not in capped
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source in targets
                if targets[source] > 3 * source_sizes[source]
            ]
        ):
            return capped | targets
        capped |= {source: 3 * source_sizes[source] for source in over_cap}


def assert_matches_reference_mix(allocation_df, rows):
    doc_sizes_by_source = defaultdict(Counter)
    for doc_id, text, source in rows:
        doc_sizes_by_source[source][doc_id, text] += len(split_words(text))
    source_sizes = {
        source: doc_sizes.total() for source, doc_sizes in doc_sizes_by_source.items()
    }
    targets = reference_targets(source_sizes)
    assert_same_rows(
        allocation_df.select("doc_id", "size", "source_size", "target"),
        [
            (doc_id, len(split_words(text)), source_sizes[s], float(targets[s]))
            for doc_id, text, s in rows
        ],
    )
    assert allocation_df.where(
        "copies NOT BETWEEN 0 AND 3 OR taken != copies * size"
    ).isEmpty()
    for source, sampled_size in collect_rows(
        allocation_df.groupBy("source").sum("taken")
    ):
        assert (
            abs(sampled_size - targets[source])
            <= max(doc_sizes_by_source[source].values()) / 2 + 1e-6
        )


def make_skewed_rows():
    """Build enough rows to trigger bucket refinement, with one dominant and one tiny source."""
    sources = ["hot"] * 6 + ["mid", None, "other"]
    rows = [(i, "w " * (1 + i % 7), sources[i % 9]) for i in range(12_000)]
    return [*rows, (-1, "a tiny source", "Tiny"), (-2, "", "wordless")]


def test_query_meets_source_targets(spark, data_dir):
    rows = read_rows(data_dir, "documents", "doc_id", "text", "source")
    assert_matches_reference_mix(queries.source_mixing(spark, data_dir), rows)


def test_refined_thresholds_are_accurate_to_one_document_regardless_of_partitioning(
    spark,
):
    docs = documents(spark, make_skewed_rows())
    mix = plan_mix(docs, (5, 2, 1))
    assert_matches_reference_mix(mix.ledger(), make_skewed_rows())
    assert_same_rows(mix.ledger(), plan_mix(docs.repartition(3), (5, 2, 1)).ledger())

    sampled_df = mix.take(docs)
    copy_counts_df = mix.ledger().where("copies > 0").select("doc_id", "copies")
    assert_same_rows(sampled_df.groupBy("doc_id").count(), copy_counts_df)
    assert "Sort" not in get_physical_plan(
        sampled_df
    ) and "hashpartitioning" not in get_physical_plan(sampled_df)


def test_larger_budget_samples_a_superset_of_smaller_budget(spark):
    docs = documents(spark, make_skewed_rows())
    small_sample, large_sample = (
        Counter(collect_rows(plan_mix(docs, {"hot": 1, None: 2}, fraction).take(docs)))
        for fraction in (0.1, 0.4)
    )
    assert small_sample < large_sample
    assert {source for *_, source in large_sample} == {"hot", None}


def test_edge_case_rows(odd_docs, as_if_large):
    assert_matches_reference_mix(
        plan_mix(odd_docs, (5, 2, 1)).ledger(), edge_case_rows()
    )


def test_empty_table(no_docs):
    assert plan_mix(no_docs, (5, 2, 1)).ledger().isEmpty()


def test_rejects_negative_weights(no_docs):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(no_docs, (1, -1))
