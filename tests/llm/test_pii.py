"""Tests for PII detection and redaction. All addresses and numbers defined here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import make_numbered_documents, edge_case_rows, read_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from vitrine.llm import queries
from vitrine.llm.boosting import calibrate_threshold, fit_trees, predict, trees_sql
from vitrine.llm.pii import MAX_EXAMPLES, standard_detector
from vitrine.llm.pii_examples import synthetic_examples
from vitrine.session import create_small_dataframe


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


STANDARD_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STANDARD_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return standard_detector(spark)


def find(detector, spark, texts):
    return [
        row.spans
        for row in sorted(
            detector.find(make_numbered_documents(spark, texts)).collect()
        )
    ]


def test_query_detects_standard_formats_with_few_extra_spans(spark, data_dir):
    result_df = queries.personal_data(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    texts = dict(read_rows(data_dir, "documents", "doc_id", "text"))
    num_docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in collect_rows(result_df):
        expected = [
            ":".join(map(str, span)) for span in reference_spans(texts.pop(doc_id))
        ]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in STANDARD_FORMATS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
        num_docs_with_extra_spans += spans != ",".join(expected)
    assert not texts and num_docs_with_extra_spans <= 5


def test_certain_spans_match_reference_regexes_on_random_text(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"a@..-+ (😀\n",
        "1",
        "25",
        "256",
        "007",
        "x@y.z",
        "1.2.3",
        "+12345",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    for text, spans in zip(texts, find(detector, spark, texts)):
        certain_spans = [span[:3] for span in spans if span.is_certain]
        assert sorted(certain_spans) == sorted(reference_spans(text)), text


def test_redacts_based_on_format_and_context(spark, detector):
    cases = {
        "😀 write to ann@example.org.": "😀 write to [EMAIL].",
        "or ann [at] example [dot] org today": "or [EMAIL] today",
        "ring (202) 555-0143 after six": "ring [PHONE] after six",
        "Phone: 2025550143": "Phone: [PHONE]",
        "paid with 378282246310005 today": "paid with [CARD] today",
        "from 2001:db8::8a2e:7334 and 192.0.2.1": "from [IP] and [IP]",
        "both +1 (202) 555-0143 4111111111111111 here": "both [PHONE] [CARD] here",
        "192.0.2.1@example.org": "[EMAIL]",
    }
    non_pii_texts = [
        "Order: 2025550143",
        "on 2021-03-14 at 12:30:05",
        "as root@localhost",
        "1998-2004",
        None,
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    assert_same_rows(
        detector.redact(make_numbered_documents(spark, cases)),
        enumerate(cases.values()),
    )


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    held_out = synthetic_examples(spark, MAX_EXAMPLES + 1500).collect()[MAX_EXAMPLES:]
    predictions = find(detector, spark, [row.text for row in held_out])
    true_spans = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    certain_spans, model_spans = (
        {
            (i, *s[:3])
            for i, spans in enumerate(predictions)
            for s in spans
            if s.is_certain == is_certain
        }
        for is_certain in (True, False)
    )
    assert len(certain_spans & true_spans) < 0.5 * len(true_spans)
    assert len((certain_spans | model_spans) & true_spans) > 0.95 * len(true_spans)
    assert len(model_spans & true_spans) > 0.95 * len(model_spans)


def test_trees_learn_xor_and_match_generated_sql(spark):
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], bool)
    trees = fit_trees(
        features, np.array([0, 50, 30, 0]), np.array([40, 50, 30, 20]), 10, 2
    )
    margins = predict(trees, features)
    assert (margins > 0).tolist() == [False, True, True, False]
    features_df = create_small_dataframe(
        spark, zip(features.tolist()), "features array<boolean>"
    )
    assert_same_rows(
        features_df.selectExpr(trees_sql(trees, "features")), zip(margins.tolist())
    )


def test_threshold_calibration_corrects_positive_bias():
    margins = np.array([1.0, 2, 3, 4])
    positives = np.array([0, 1, 9, 10])
    assert calibrate_threshold(margins, positives, np.full(4, 10), miss_cost=1) == 2.5
    assert calibrate_threshold(margins, positives, np.full(4, 10), miss_cost=20) == 1.5


def test_handles_long_repetitive_text_and_many_spans(spark, detector):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a." * 100_000 + "@",
        "+1" + "(" * 200_000,
        "a@b.c " * 5000,
    ]
    *adversarial_results, email_spans = find(detector, spark, texts)
    assert not any(span.is_certain for spans in adversarial_results for span in spans)
    assert [span.start for span in email_spans] == list(range(0, 30_000, 6))


def test_edge_case_rows_and_empty_table(odd_docs, no_docs, detector):
    assert_same_rows(
        detector.find(odd_docs), [(doc_id, []) for doc_id, *_ in edge_case_rows()]
    )
    assert_same_rows(detector.redact(odd_docs), [row[:2] for row in edge_case_rows()])
    assert detector.find(no_docs).isEmpty()
