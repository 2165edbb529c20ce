"""Detects and redacts PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns generate overlapping candidate spans, and boosted trees score each on its format and
context. Candidates are selected by a per-kind threshold calibrated on held-out examples. A span in
a standard format that passes validation is kept regardless of its score. Detection and redaction
run as one SQL expression per row, with no shuffle and no Python on the executors.

Null text is treated as empty and has no spans, but stays null when redacted. Texts are scanned in
full, regardless of length. Each row is processed on its text alone, including duplicate rows and
rows with null ids. Other columns are not read. Empty input produces no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.array_sql import let, prefix_scan
from vitrine.llm.boosting import (
    Tree,
    calibrate_threshold,
    fit_trees,
    predict,
    trees_sql,
)
from vitrine.llm.documents import bounded_sample, select_columns
from vitrine.llm.pii_candidates import FEATURES, KINDS, candidates_sql
from vitrine.llm.pii_examples import synthetic_examples

MAX_EXAMPLES = 5000
MISS_COST = 1.5

_NB_TREES = 40
_TREE_DEPTH = 4
_NB_FOLDS = 4


@dataclass(frozen=True)
class PiiDetector:
    """Selects PII candidates using boosted `trees` and per-kind log-odds `thresholds`."""

    trees: Sequence[Tree]
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and detected `spans`, sorted by start position.

        A span has `kind`, `start`, `end`, `is_certain` and a model `score` between 0 and 1.
        Spans nested inside another span are dropped unless `is_certain` is true.
        """
        return select_columns(docs, "doc_id", "text").selectExpr(
            "doc_id", f"{self._spans_sql()} AS spans"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `text`, replacing spans with placeholders such as [EMAIL].

        Overlapping spans share the placeholder of the first span.
        """
        replace_sql = """array_join(transform(spans, (span, i) -> if(span.start < reached[i], '',
            substr(text, reached[i] + 1, span.start - reached[i]) || '[' || upper(span.kind) || ']'
        )), '') || substr(text, coalesce(array_max(spans.end), 0) + 1)"""
        redacted = let(
            "spans",
            self._spans_sql(),
            let("reached", _running_max_sql("spans.end"), replace_sql),
        )
        return select_columns(docs, "doc_id", "text").selectExpr(
            "doc_id", f"{redacted} AS text"
        )

    def _spans_sql(self) -> str:
        scored = f"""transform({candidates_sql("text")}, c -> struct(
            c.kind AS kind, c.start AS start, c.end AS end, c.is_certain AS is_certain,
            1 / (1 + exp(-{trees_sql(self.trees, "c.features")})) AS score))"""
        min_scores = ", ".join(
            f"'{k}', 1 / (1 + exp({-t}D))" for k, t in self.thresholds.items()
        )
        selected = f"filter({scored}, s -> s.is_certain OR s.score >= map({min_scores})[s.kind])"
        sort_key = "struct(s.start, -s.end, NOT s.is_certain, -s.score, s AS span)"
        ordered = f"sort_array(transform({selected}, s -> {sort_key})).span"
        outermost = "filter(chosen, (s, i) -> s.is_certain OR s.end > reached[i])"
        return let(
            "chosen", ordered, let("reached", _running_max_sql("chosen.end"), outermost)
        )


def _running_max_sql(ends: str) -> str:
    return prefix_scan(ends, "greatest(state.so_far, value)")


def train_detector(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES, miss_cost: float = MISS_COST
) -> PiiDetector:
    """Fit a detector on at most `max_examples` rows of `text` with ground-truth `spans`.

    A candidate is positive if its `kind`, `start` and `end` match a ground-truth span. A quarter of
    the rows are held out to calibrate the thresholds, with `miss_cost` as the cost of a false
    negative relative to a false positive.
    """
    is_positive = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    rows = sorted(
        bounded_sample(examples.select("text", "spans"), max_examples)
        .selectExpr("*", f"explode({candidates_sql('text')}) AS c")
        .groupBy(
            "c.features",
            "c.kind",
            F.expr(f"pmod(xxhash64(text), {_NB_FOLDS}) = 0 AS held_out"),
        )
        .agg(
            F.expr(f"count_if({is_positive}) AS positives"), F.count("*").alias("total")
        )
        .collect()
    )
    features = np.array([row.features for row in rows], bool).reshape(
        len(rows), len(FEATURES)
    )
    counts = np.array(
        [[row.positives for row in rows], [row.total for row in rows]], float
    )
    train_mask = np.array([not row.held_out for row in rows], bool)
    trees = fit_trees(
        features[train_mask], *counts[:, train_mask], _NB_TREES, _TREE_DEPTH
    )

    margins, thresholds = predict(trees, features), {}
    for kind in KINDS:
        val_mask = np.array([row.held_out and row.kind == kind for row in rows], bool)
        thresholds[kind] = calibrate_threshold(
            margins[val_mask], *counts[:, val_mask], miss_cost
        )
    return PiiDetector(trees, thresholds)


def standard_detector(spark: SparkSession) -> PiiDetector:
    """Train a detector on synthetic sentences, for corpora without annotations."""
    return train_detector(synthetic_examples(spark, MAX_EXAMPLES))
