"""Mixes sources to target weights using hash-based sampling with histogram-derived thresholds.

Each source is repeated in full as many times as fits in its target, and the remainder is filled by
sampling documents whose hash is below a threshold. The threshold is found by summing word counts
per hash bucket, then subdividing the bucket where the budget runs out until it holds one document.
Documents are never sorted or shuffled. Samples are nested: a larger budget selects a superset of a
smaller one. Documents are never split, so a source misses its target by at most half a document.

Null text counts as zero words, and a null source is treated as its own source. Texts are never
truncated. Rows with the same id and text, including null ids, are each counted but are sampled
together as one document. Other columns are not read. Empty input produces no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.documents import wrap_rows, unwrap_rows, select_columns
from vitrine.llm.texts import WORD_PATTERN
from vitrine.operators.joins import LookupJoin
from vitrine.operators.ordering import with_row_number
from vitrine.session import create_small_dataframe
from vitrine.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

MAX_REPEATS = 3

_RANDOM_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: materialized document `sizes` and per-source `quotas`."""

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def ledger(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken`, `copies`, `source`."""
        rows = self._with_copies(self.sizes).selectExpr(
            "*", "size * copies AS taken", "key.source"
        )
        return rows.select(
            "doc_id", "size", "source_size", "target", "taken", "copies", "source"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the documents it was built for, emitting each row `copies` times."""
        rows = wrap_rows(docs, "doc_id", "text", "source")
        with_copies = self._with_copies(
            rows.select(*_source_key_and_sample_hash(self.seed), "original")
        )
        return unwrap_rows(
            with_copies.select("original", F.expr("explode(array_repeat(0, copies))")),
            docs,
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined = LookupJoin(df, ["key"], self.quotas).join(self.quotas)
        return joined.withColumn("copies", F.expr("repeats + int(draw < threshold)"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose total word count is `share` times that of `docs`.

    `weights` maps sources to weights; unlisted sources are excluded. If it is a sequence, weights
    are assigned round-robin to sources in code point order, nulls last. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed to the others by weight.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    rows = select_columns(docs, "doc_id", "text", "source")
    sizes = materialize(
        rows.select(
            "doc_id", *_source_key_and_sample_hash(seed), word_count.alias("size")
        )
    )
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(sources, weights)), share, max_repeats
    )

    quotas = targets.withColumn(
        "repeats", F.expr("int(target / greatest(source_size, 1))")
    )
    budgets = quotas.selectExpr("key", "target - repeats * source_size AS budget")
    quotas = quotas.join(_sampling_thresholds(sizes, budgets), "key", "left").fillna(
        {"threshold": 0}
    )
    return MixPlan(sizes, materialize(quotas), seed)


def _source_key_and_sample_hash(seed: int) -> tuple[Column, Column]:
    """Return the source's null-safe join and sort `key` and the document's sample hash (`draw`)."""
    key = F.struct(F.isnull("source").alias("is_null"), "source")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    return key.alias("key"), sample_hash.alias("draw")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weights_df = create_small_dataframe(
            sources.sparkSession, zip(weights, values), "name string, weight double"
        )
        joined = sources.join(weights_df, F.expr("key.source <=> name"), "left")
        return joined.drop("name").fillna({"weight": 0.0})
    weight = F.lit(values)[((F.col("place") - 1) % len(values)).cast("int")]
    return (
        with_row_number(sources, "place", ["key"])
        .withColumn("weight", weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add `target` by water-filling: raise words per unit weight until the budget is allocated."""
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_below_cap = F.col("weight") * level < cap
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_below_cap, 0.0).otherwise(cap)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(is_below_cap, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _sampling_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each `key`, find the hash `threshold` whose sampled word count is closest to `budget`."""
    window = Window.partitionBy("key").orderBy("bucket")
    pending = budgets.where("budget > 0").withColumn("prefix", F.lit(0).cast("bigint"))
    resolved = []
    for remaining_bits in range(_RANDOM_BITS, 0, -_BUCKET_BITS):
        rows = sizes.withColumn("prefix", F.shiftright("draw", remaining_bits))
        candidates = LookupJoin(rows, ["key", "prefix"], pending).join(pending)
        bucket = F.shiftright("draw", remaining_bits - _BUCKET_BITS).alias("bucket")
        histogram = candidates.groupBy("key", "budget", bucket).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        preceding_words = F.sum("words").over(window) - F.col("words")
        remaining_budgets = histogram.withColumn(
            "budget", F.col("budget") - preceding_words
        )
        boundaries = materialize(
            remaining_budgets.where("budget > 0 AND budget <= words")
        )

        threshold = "low + int(2 * budget >= words) AS threshold"
        resolved.append(boundaries.where("low = high").selectExpr("key", threshold))
        pending = boundaries.where("low < high").selectExpr(
            "key", "budget", "bucket AS prefix"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
