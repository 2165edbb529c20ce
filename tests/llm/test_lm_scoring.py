import math
import random
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpus import (
    make_numbered_documents,
    edge_case_rows,
    read_rows,
    split_words,
)
from tests.llm.gradients import assert_gradients_match_numerical, perturb_weights
from tests.support import (
    assert_same_rows,
    collect_with_shuffle_bytes,
    collect_rows,
    settings,
)
from vitrine.llm import queries, window_network
from vitrine.llm.lm_scoring import train_language_model

GRAMMAR = (
    ("the", "a"),
    ("red", "old", "small"),
    ("fox", "owl", "bee"),
    ("runs.", "sings."),
)


def generate_sentences(seed):
    rng = random.Random(seed)
    return [rng.choice(choices) for _ in range(100) for choices in GRAMMAR]


def score_texts(model, spark, texts, column="mean_log_likelihood"):
    scored_df = model.score(make_numbered_documents(spark, texts)).select(
        "doc_id", column
    )
    return [score for _, score in sorted(collect_rows(scored_df))]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_numbered_documents(
        spark, [" ".join(generate_sentences(seed)) for seed in range(800)]
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus, masked_share=0.5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = perturb_weights(window_network.initial_weights(9, 4, np.arange(5)))
    batch = rng.integers(9, size=(20, 4)), rng.integers(5, size=20)
    assert_gradients_match_numerical(
        window_network.gradients(weights, *batch),
        weights,
        lambda: -window_network.log_probabilities(weights, *batch).mean(),
    )


def test_held_out_text_scores_near_negative_entropy_and_above_shuffled_text(
    spark, model
):
    words = generate_sentences(-1000)
    shuffled_words = random.Random(0).sample(words, len(words))
    original_score, shuffled_score = score_texts(
        model, spark, map(" ".join, [words, shuffled_words])
    )
    assert original_score == pytest.approx(
        -mean(math.log(len(choices)) for choices in GRAMMAR), abs=0.1
    )
    assert shuffled_score < original_score - 2


def test_distinguishes_rare_context_words_with_same_prefix(spark):
    texts = ["stone fox", "storm fox", "stove owl", "story owl"]
    docs = make_numbered_documents(spark, texts * 10_000).coalesce(1)
    model = train_language_model(docs, turns=1, masked_share=1, common_words=2)
    seen_score, unseen_score = score_texts(model, spark, ["stone fox", "stove fox"])
    assert seen_score > unseen_score + 1


def test_probabilities_at_one_position_sum_to_one(spark, model):
    vocabulary = [word for choices in GRAMMAR for word in choices]
    assert np.exp(score_texts(model, spark, vocabulary)).sum() == pytest.approx(
        1, abs=0.01
    )


def test_training_is_deterministic(corpus, model):
    retrained = train_language_model(corpus, masked_share=0.5)
    assert all(
        (retrained.weights[name] == values).all()
        for name, values in model.weights.items()
    )


def test_untrained_model_matches_unigram_frequencies_with_small_broadcast_vocabulary(
    spark, corpus
):
    counts = Counter(word for seed in range(800) for word in generate_sentences(seed))
    untrained = train_language_model(corpus, turns=0, common_words=3)
    expected = [math.log(count / counts.total()) for count in counts.values()]
    assert score_texts(untrained, spark, counts) == pytest.approx(expected, abs=1e-3)


def test_query_scores_low_quality_text_below_high_quality_text(spark, data_dir):
    scores = dict(
        collect_rows(
            queries.lm_scoring(spark, data_dir).select("doc_id", "mean_log_likelihood")
        )
    )
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    assert scores.keys() == texts.keys()
    high_quality_scores = [
        scores[doc_id]
        for doc_id, quality in read_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    ]
    low_quality_scores = [
        scores[doc_id] for doc_id, text in texts.items() if text.count("###") > 5
    ]
    assert mean(a > b for a in high_quality_scores for b in low_quality_scores) > 0.9


def test_edge_case_rows(odd_docs, as_if_large):
    scored_df = train_language_model(odd_docs, common_words=50).score(odd_docs)
    word_counts = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(scored_df.select("doc_id", "n_words"), word_counts)
    for _, n_words, log_likelihood, mean_log_likelihood, perplexity in collect_rows(
        scored_df
    ):
        if n_words:
            assert -math.inf < log_likelihood < 0 and perplexity == pytest.approx(
                math.exp(-mean_log_likelihood)
            )
        else:
            assert (log_likelihood, mean_log_likelihood, perplexity) == (0, None, None)


def test_empty_table(spark, no_docs):
    model = train_language_model(no_docs)
    assert model.score(no_docs).isEmpty()
    assert math.isfinite(*score_texts(model, spark, ["never seen"]))


def test_rare_words_are_looked_up_once_per_document_and_scored_per_occurrence(
    spark, corpus
):
    counts = Counter(word for seed in range(800) for word in generate_sentences(seed))
    untrained = train_language_model(corpus, turns=0, common_words=3)
    words = random.Random(1).choices(list(counts), k=300_000)
    docs = make_numbered_documents(spark, [" ".join(words)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        (row,), shuffle_bytes = collect_with_shuffle_bytes(
            spark, lambda: untrained.score(docs)
        )
    expected = sum(math.log(counts[word] / counts.total()) for word in words)
    assert row[1:3] == (len(words), pytest.approx(expected, rel=1e-4))
    assert shuffle_bytes < 10_000
