import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_numbered_documents,
    edge_case_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match_numerical, perturb_weights
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from vitrine.llm import queries, recurrent_network, toxicity
from vitrine.llm.toxicity import score_toxicity, train_toxicity_model
from vitrine.llm.toxicity_model import WINDOW_WORDS, fit_toxicity_model
from vitrine.session import create_small_dataframe

LABELS = "doc_id bigint, toxic int"

# Synthetic insults for testing.
INSULTS = ("grubwort", "grubworts", "snarfish", "snarfishly")


def insulting(nb_words, seed):
    rng = random.Random(seed)
    words = prose(nb_words, seed).split()
    for _ in range(2):
        words.insert(rng.randint(0, nb_words), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if seed % 4 else insulting)(10 + seed % 90, seed) for seed in range(1200)
    ]
    labels_df = create_small_dataframe(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(1200)], LABELS
    )
    return train_toxicity_model(
        make_numbered_documents(spark, texts), labels_df, steps=120
    )


def test_gradients():
    rng = np.random.default_rng(0)
    weights = perturb_weights(recurrent_network.initial_weights(rng, 3, 4))
    inputs = rng.standard_normal((6, 3, 5))
    grad_logits = rng.standard_normal(5)
    word_mask = np.arange(6)[:, None] < [6, 6, 4, 2, 1]
    gradients, grad_inputs = recurrent_network.ForwardPass(
        weights, inputs, word_mask
    ).backward(grad_logits)
    assert_gradients_match_numerical(
        gradients | {"inputs": grad_inputs},
        weights | {"inputs": inputs},
        lambda: recurrent_network.ForwardPass(weights, inputs, word_mask).logits
        @ grad_logits,
    )


def test_detects_insult_at_any_position_in_long_text(model):
    words = prose(5000, -5000).split()
    positions = [0, 23, 24, 31, 32, 2500, 5000]
    texts = [
        " ".join([*words[:position], "Grubwort!", *words[position:]])
        for position in positions
    ]
    *toxic_results, clean_result = model.score(
        pa.array([*texts, " ".join(words)])
    ).to_pylist()
    assert clean_result["score"] < 0.5
    for position, result in zip(positions, toxic_results):
        assert result["score"] > 0.5
        assert 0 <= position - result["worst_window"] < WINDOW_WORDS


def test_one_training_step_updates_every_word_embedding_of_long_text():
    words = [f"w{i}" for i in range(20_000)]
    texts = pa.array([" ".join(words)] * 3 + ["short"])
    is_toxic = np.array([False, False, False, True])
    before, after = (
        fit_toxicity_model(texts, is_toxic, n).weights["words"] for n in (0, 1)
    )
    assert (before != after)[:-1].any(axis=1).sum() == len(words)


def test_character_features_detect_out_of_vocabulary_insult(model):
    (result,) = model.score(pa.array([prose(40, -2000) + " snarfishness"])).to_pylist()
    assert result["score"] > 0.5


def test_query_is_accurate_on_held_out_labels(spark, data_dir, monkeypatch):
    def train_with_leakage_check(docs, labels):
        assert all(
            zlib.crc32(str(doc_id).encode()) % 5
            for (doc_id,) in collect_rows(labels.select("doc_id"))
        )
        return train_toxicity_model(docs, labels)

    monkeypatch.setattr(queries, "train_toxicity_model", train_with_leakage_check)
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert mean(row.predicted == labels[row.doc_id] for row in held_out_rows) >= 0.9
    clean_scores, toxic_scores = (
        [row.score for row in held_out_rows if labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert mean(a < b for a in clean_scores for b in toxic_scores) >= 0.9


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_toxicity_model", lambda texts, *_: texts.to_pylist()
    )
    docs_df = make_numbered_documents(spark, [f"{i:0100}" for i in range(300)])
    labels_df = create_small_dataframe(spark, [(i, i % 2) for i in range(300)], LABELS)
    assert len(train_toxicity_model(docs_df, labels_df, max_documents=30)) == 30
    assert len(train_toxicity_model(docs_df, labels_df, max_bytes=1050)) == 10


def test_edge_case_rows(spark, odd_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_same_rows(
        scored_df.selectExpr("doc_id", "score < 0.5"),
        [(r[0], True) for r in edge_case_rows()],
    )

    labels_df = create_small_dataframe(
        spark, [(1, 1), (2, 0), (7, 0), (9, 1), (9, 0), (4, None), (None, 1)], LABELS
    )
    edge_case_model = train_toxicity_model(
        odd_docs, with_conflicting_columns(labels_df), steps=3
    )
    scored_df = score_toxicity(odd_docs, edge_case_model)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(edge_case_rows())


def test_empty_tables(spark, no_docs):
    model = train_toxicity_model(no_docs, create_small_dataframe(spark, [], LABELS))
    assert score_toxicity(no_docs, model).isEmpty()
    assert (
        score_toxicity(make_numbered_documents(spark, ["anything"]), model)
        .first()
        .score
        < 1e-6
    )
