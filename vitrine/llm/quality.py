"""Quality filtering rules, run as a short-circuit cascade.

Rules are profiled on a sample and ordered by documents rejected per second. Each rule only runs on
documents that passed the previous rules. The order affects the cost and which rule a rejection is
attributed to, but never whether a document is kept. Filtering requires no shuffle.

Null text is treated as empty and is therefore too short. Texts are evaluated in full, regardless
of length. Each row is evaluated on its text alone, including duplicate rows and rows with null ids.
Other columns are not read. Empty input produces no rows.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.documents import bounded_sample, wrap_rows, unwrap_rows, select_columns
from vitrine.llm.quality_signals import Signals
from vitrine.llm.texts import map_texts, iter_text_chunks, records

SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns a boolean mask of the texts to reject."""

    name: str
    rejects: Callable[[Signals], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's standalone rejection rate on a sample and its cost in CPU seconds per document."""

    rule: Rule
    rejection: float = 0.0
    cost: float = 0.0

    @property
    def rejection_per_cost(self) -> float:
        """The number of documents rejected per CPU second."""
        return self.rejection / max(self.cost, 1e-12)


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Rules for any space-delimited language, based on Rae et al., "Scaling Language Models:
# Methods, Analysis & Insights from Training Gopher", 2021, appendix A.
STANDARD_RULES = (
    Rule("too_short", lambda s: s["n_words"] < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda s: 100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"],
    ),
    Rule("repeated_lines", lambda s: 2 * s["n_dup_lines"] > s["n_lines"]),
    Rule("many_symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    Rule("short_words", lambda s: s["word_chars"] < 3 * s["n_words"]),
    Rule("long_words", lambda s: s["word_chars"] > 10 * s["n_words"]),
    Rule("few_letters", lambda s: 10 * s["n_letter_words"] < 8 * s["n_words"]),
    Rule("mostly_capitals", lambda s: 2 * s["n_capitals"] > s["word_chars"]),
)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> list[RuleEstimate]:
    """Profile each rule on the executors, using at most `sample_size` documents."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            for index, rule in enumerate(rules):
                start_time = time.thread_time()
                rejected = int(rule.rejects(Signals(texts)).sum())
                seconds = time.thread_time() - start_time
                row = {
                    "place": index,
                    "n": len(texts),
                    "rejected": rejected,
                    "seconds": seconds,
                }
                yield pa.RecordBatch.from_pylist([row])

    sample = bounded_sample(select_columns(docs, "doc_id", "text"), sample_size)
    metrics = sample.mapInArrow(
        profile_partition, "place bigint, n bigint, rejected bigint, seconds double"
    )
    rates = metrics.groupBy("place").agg(
        F.sum("rejected") / F.sum("n"), F.sum("seconds") / F.sum("n")
    )
    stats_by_rule = {index: stats for index, *stats in rates.collect()}
    return [
        RuleEstimate(rule, *stats_by_rule.get(index, ()))
        for index, rule in enumerate(rules)
    ]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> list[Rule]:
    """Sort rules by descending rejections per CPU second on a sample, breaking ties by lower cost."""
    estimates = estimate_rules(docs, rules, sample_size)
    return [
        e.rule for e in sorted(estimates, key=lambda e: (-e.rejection_per_cost, e.cost))
    ]


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `doc_id`, first failed rule (`rejected_by`) and `kept` flag.

    The signals named in `report` are computed for every row and returned as columns.
    """
    evaluated = select_columns(docs, "doc_id", "text").withColumn(
        "verdict", _cascade_result_column(cascade, report)
    )
    return evaluated.select("doc_id", "verdict.*").withColumn(
        "kept", F.isnull("rejected_by")
    )


def drop_low_quality(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    evaluated = wrap_rows(docs, "text").withColumn(
        "verdict", _cascade_result_column(cascade, ())
    )
    return unwrap_rows(evaluated.where("verdict.rejected_by IS NULL"), docs)


def _cascade_result_column(cascade: Sequence[Rule], report: Sequence[str]) -> Column:
    def run_cascade(texts: pa.StringArray) -> pa.StructArray:
        signals = Signals(texts)
        reported = {name: signals[name] for name in report}
        rejected_by = np.full(len(texts), None)
        remaining_indices = np.arange(len(texts))
        for rule in cascade:
            if len(remaining_indices) and (rejected := rule.rejects(signals)).any():
                rejected_by[remaining_indices[rejected]] = rule.name
                remaining_indices, signals = remaining_indices[
                    ~rejected
                ], signals.where(~rejected)
        return records(**reported, rejected_by=pa.array(rejected_by, pa.string()))

    fields = [*(f"{name} bigint" for name in report), "rejected_by string"]
    return map_texts(run_cascade, f"struct<{', '.join(fields)}>")
