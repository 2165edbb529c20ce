"""Predicts a product's category from its name and ingredients using naive Bayes.

The model is a table of the categories in which each token occurs. The most frequent tokens are
broadcast, up to the broadcast size limit. Each product is scored within one task against every
category it shares a token with, and the task emits only the top category. The remaining rare
tokens are joined only onto the products whose prediction they could change.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import MISSING_TEXT
from vitrine.functions.ingredients import ingredient_set
from vitrine.learning.examples import (
    Evaluation,
    Prediction,
    tokenize_name,
    split_examples,
)
from vitrine.operators.joins import LookupJoin, join_lookup
from vitrine.operators.ordering import with_row_number, with_running_total
from vitrine.session import BROADCAST_BYTES
from vitrine.storage.scratch import (
    materialize,
    materialize_compressed,
    materialize_result,
    temporary_table,
)

_SMOOTHING = 0.1

_TOKEN_BYTES = 16
_ENTRY_BYTES = 8
_SCORES_PER_BATCH = 1 << 17

_PASSTHROUGH_COLUMNS = ["row_id", "label", "held_out"]


class _NaiveBayesModel(NamedTuple):
    """Per-class log `prior` and `unseen`-token log-likelihood, plus the broadcast token weights.

    `tokens` is sorted, and `bounds` holds each token's offsets into `entries`, an array of
    (class, gain) pairs. Rows with no known tokens get the `fallback` class.
    """

    prior: np.ndarray
    unseen: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    entries: np.ndarray
    fallback: int


def suggest_categories(products: DataFrame) -> Prediction:
    """Return a `predicted_label` for every product, training on those with a non-blank label.

    Products with no known tokens get the most frequent label.
    """
    predictions = materialize_result(products.sparkSession, lambda: _predict(products))
    return Prediction(predictions, _evaluate(predictions.where("held_out")))


def _predict(products: DataFrame) -> DataFrame:
    spark = products.sparkSession
    columns = ["row_id", "label", "predicted_label", "held_out"]
    with temporary_table(spark, lambda: _build_examples(products)) as examples:
        training = examples.where("is_training")
        classes = _index_classes(training)
        majority_class = classes.orderBy(F.desc("nb_rows"), "label").first()
        if majority_class is None:
            return materialize(
                examples.withColumn("predicted_label", F.lit(MISSING_TEXT))[columns]
            )

        weights = materialize_result(
            spark, lambda: _compute_token_weights(training, classes)
        )
        weights = weights.select(
            "token", "classes", _fits_in_broadcast(weights).alias("is_broadcast")
        )
        rare_weights = weights.where("NOT is_broadcast").drop("is_broadcast")
        max_rare_gain = rare_weights.selectExpr("max(array_max(classes.gain))").first()[
            0
        ]
        # Broadcast a plain tuple so executors can unpickle it without this package.
        model = spark.sparkContext.broadcast(
            tuple(_collect_model(weights, classes, majority_class["class"]))
        )
        scored = materialize_compressed(_score(examples, model, max_rare_gain))

    if max_rare_gain is not None:
        to_rescore = _join_rare_token_weights(
            scored.where("size(others) > 0"), rare_weights
        )
        resolved = scored.where("size(others) = 0").select(
            *_PASSTHROUGH_COLUMNS, "class"
        )
        scored = resolved.unionByName(materialize(_rescore(to_rescore, model)))
    # Remove the broadcast's files, which Spark keeps on the driver and on every executor.
    model.destroy()
    labels = classes.selectExpr("class", "label AS predicted_label")
    return (
        LookupJoin(scored.select(*_PASSTHROUGH_COLUMNS, "class"), ["class"], labels)
        .join(labels)
        .select(columns)
    )


def _build_examples(products: DataFrame) -> DataFrame:
    is_labelled = ~F.col("label").isin(MISSING_TEXT, "")
    tokens = F.transform(
        F.array_union(tokenize_name(), ingredient_set()), lambda t: F.xxhash64(t)
    )
    return split_examples(
        products.withColumn("tokens", tokens), is_labelled, ["label", "tokens"]
    )


def _index_classes(training: DataFrame) -> DataFrame:
    label_stats = training.groupBy("label").agg(
        F.min("row_id").alias("first_row"),
        F.count("*").alias("nb_rows"),
        F.sum(F.size("tokens")).alias("nb_tokens"),
    )
    # Score ties go to the lowest class index, i.e. the label whose first occurrence is latest.
    classes = with_row_number(label_stats, "class", [F.desc("first_row"), "label"])
    return materialize(classes.withColumn("class", F.expr("int(class - 1)")))


def _score(
    examples: DataFrame, model: Broadcast, max_rare_gain: int | None
) -> DataFrame:
    """Predict each row's `class` using only the broadcast tokens.

    If rare tokens could change the prediction, the row keeps them in `others` and its broadcast
    tokens in `tokens`. Otherwise both arrays are empty.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions, needs_rescore, is_known = _predict_classes(
                batch, _NaiveBayesModel(*model.value), max_rare_gain
            )
            tokens = batch["tokens"]
            rescore_mask = np.repeat(needs_rescore, np.diff(_list_offsets(tokens)))
            yield (
                batch.select(_PASSTHROUGH_COLUMNS)
                .append_column("class", pa.array(predictions))
                .append_column(
                    "tokens", _filter_list_elements(tokens, rescore_mask & is_known)
                )
                .append_column(
                    "others", _filter_list_elements(tokens, rescore_mask & ~is_known)
                )
            )

    empty_weights = F.array().cast("array<array<struct<class: int, gain: int>>>")
    df = examples.select(*_PASSTHROUGH_COLUMNS, "tokens", empty_weights.alias("joined"))
    output_template = df.selectExpr(
        *_PASSTHROUGH_COLUMNS, "int(NULL) AS class", "tokens", "tokens AS others"
    )
    return df.mapInArrow(predict_batches, output_template.schema)


def _rescore(df: DataFrame, model: Broadcast) -> DataFrame:
    """Predict each row's `class` from its broadcast `tokens` and `joined` rare-token weights."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions, _, _ = _predict_classes(batch, _NaiveBayesModel(*model.value))
            yield batch.select(_PASSTHROUGH_COLUMNS).append_column(
                "class", pa.array(predictions)
            )

    return df.mapInArrow(
        predict_batches,
        df.selectExpr(*_PASSTHROUGH_COLUMNS, "int(NULL) AS class").schema,
    )


def _fixed_point_log_sql(value: str) -> str:
    """Build SQL for the natural log in integer millionths, so sums are order-independent."""
    return f"bigint(1E6D * ln({value}))"


def _compute_token_weights(training: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each token's (class, gain) pairs as `classes` and its frequency as `nb_uses`."""
    occurrences = training.selectExpr("label", "explode(tokens) AS token")
    counts = materialize(occurrences.groupBy("token", "label").count())
    entry_sql = f"struct(class, int({_fixed_point_log_sql(f'1 + count / {_SMOOTHING}D')}) AS gain)"
    class_counts = LookupJoin(counts, ["label"], classes).join(classes)
    return class_counts.groupBy("token").agg(
        F.expr(f"collect_list({entry_sql}) AS classes"), F.sum("count").alias("nb_uses")
    )


def _fits_in_broadcast(weights: DataFrame) -> Column:
    """Build a predicate for the most frequent tokens that together fit the broadcast limit."""
    # Split equally frequent tokens into 256 hash buckets. Tokens seen once share a single bucket,
    # since broadcasting them only pays off if they all fit.
    rank = F.expr("if(nb_uses > 1, shiftright(token, 56), 0) - 256 * nb_uses")
    size_bytes = F.sum(_TOKEN_BYTES + _ENTRY_BYTES * F.size("classes"))
    buckets = weights.groupBy(rank.alias("rank")).agg(size_bytes.alias("size"))
    running_totals = with_running_total(buckets, "bytes", F.col("size"), ["rank"])
    over_limit = running_totals.where(
        F.col("bytes") > BROADCAST_BYTES.get(weights.sparkSession)
    )
    cutoff_rank = over_limit.agg(F.min("rank")).first()[0]
    return F.lit(True) if cutoff_rank is None else rank < cutoff_rank


def _collect_model(
    weights: DataFrame, classes: DataFrame, fallback: int
) -> _NaiveBayesModel:
    smoothing_mass = _SMOOTHING * max(weights.count(), 1)
    unseen_sql = _fixed_point_log_sql(
        f"{_SMOOTHING}D / (coalesce(nb_tokens, 0) + {smoothing_mass}D)"
    )
    class_params = classes.selectExpr(
        "class",
        f"{_fixed_point_log_sql('nb_rows')} AS prior",
        f"{unseen_sql} AS unseen",
    )
    class_params = class_params.toArrow().sort_by("class")
    broadcast_weights = weights.where("is_broadcast").toArrow().sort_by("token")
    entry_lists = broadcast_weights["classes"].combine_chunks()
    return _NaiveBayesModel(
        class_params["prior"].to_numpy(),
        class_params["unseen"].to_numpy(),
        broadcast_weights["token"].to_numpy(),
        _list_offsets(entry_lists),
        _flatten_entries(entry_lists),
        fallback,
    )


def _join_rare_token_weights(df: DataFrame, rare_weights: DataFrame) -> DataFrame:
    """Replace `others` with `joined`, which holds the `classes` array of each known rare token."""
    occurrences = df.selectExpr("row_id", "explode(others) AS token")
    matches = (
        LookupJoin(occurrences, ["token"], rare_weights)
        .join(rare_weights)
        .groupBy("row_id")
    )
    row_weights = matches.agg(F.collect_list("classes").alias("joined"))
    return join_lookup(
        df.select(*_PASSTHROUGH_COLUMNS, "tokens"), row_weights, ["row_id"], "left"
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return np.insert(np.cumsum(lists.value_lengths().fill_null(0).to_numpy()), 0, 0)


def _flatten_entries(lists: pa.ListArray) -> np.ndarray:
    return np.stack([field.to_numpy() for field in lists.flatten().flatten()], axis=1)


def _filter_list_elements(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    offsets = np.insert(np.cumsum(mask), 0, 0)[_list_offsets(lists)]
    return pa.ListArray.from_arrays(offsets, lists.flatten().filter(mask), lists.type)


def _predict_classes(
    batch: pa.RecordBatch, model: _NaiveBayesModel, max_rare_gain: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predict each row's most likely class among those it shares a token with, or the fallback.

    Also returns two masks: the rows whose prediction could change if each token missing from
    `model` added up to `max_rare_gain`, and the flattened tokens that are present in `model`.
    """
    tokens = batch["tokens"].flatten().to_numpy()
    rare_weights = batch["joined"].flatten()
    starts, ends = (
        model.bounds[np.searchsorted(model.tokens, tokens, side)]
        for side in ("left", "right")
    )
    token_offsets = _list_offsets(batch["tokens"])
    joined_offsets = _list_offsets(batch["joined"])

    def sum_per_row(values: np.ndarray) -> np.ndarray:
        return np.diff(np.insert(np.cumsum(values), 0, 0)[token_offsets])

    nb_known = sum_per_row(starts < ends) + np.diff(joined_offsets)
    nb_missing = sum_per_row(starts == ends)
    rare_entries = _flatten_entries(rare_weights)
    rare_offsets = _list_offsets(rare_weights)[joined_offsets]
    nb_entries = np.stack([sum_per_row(ends - starts), np.diff(rare_offsets)])

    nb_classes = len(model.prior)
    predictions = np.empty(len(batch), np.int32)
    needs_rescore = np.zeros(len(batch), bool)
    chunk_ids = np.cumsum(nb_entries.sum(axis=0) + nb_classes) // _SCORES_PER_BATCH
    for lo, hi in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
    ):
        token_slice = slice(token_offsets[lo], token_offsets[hi])
        spans = zip(starts[token_slice].tolist(), ends[token_slice].tolist())
        broadcast_entries = (model.entries[start:end] for start, end in spans)
        classes, gains = np.concatenate(
            [*broadcast_entries, rare_entries[rare_offsets[lo] : rare_offsets[hi]]]
        ).T
        row_offsets = np.tile(np.arange(hi - lo) * nb_classes, 2)
        flat_indices = np.repeat(row_offsets, nb_entries[:, lo:hi].ravel()) + classes
        gains = np.bincount(flat_indices, gains, (hi - lo) * nb_classes).reshape(
            -1, nb_classes
        )
        scores = model.prior + nb_known[lo:hi, None] * model.unseen + gains
        top_classes = np.where(gains > 0, scores, -np.inf).argmax(axis=1)
        predictions[lo:hi] = np.where(nb_known[lo:hi] > 0, top_classes, model.fallback)
        if max_rare_gain is not None:
            # Worst case: every missing token is a known rare token that adds the maximum gain to
            # a competing class and none to the top class.
            max_deltas = np.maximum(
                model.unseen + max_rare_gain - model.unseen[top_classes, None], 0
            )
            upper_bounds = scores + nb_missing[lo:hi, None] * max_deltas
            is_candidate = upper_bounds >= np.take_along_axis(
                scores, top_classes[:, None], axis=1
            )
            needs_rescore[lo:hi] = (is_candidate.sum(axis=1) > 1) | (
                nb_known[lo:hi] == 0
            )
    return predictions, needs_rescore & (nb_missing > 0), starts < ends


def _evaluate(held_out: DataFrame) -> Evaluation:
    """Compute accuracy against a baseline that always predicts the held-out majority class."""
    per_label = held_out.groupBy("label").agg(
        F.count("*").alias("n"),
        F.expr("count_if(predicted_label = label)").alias("hits"),
    )
    metrics = per_label.selectExpr(
        "coalesce(sum(n), 0)", "sum(hits) / sum(n)", "max(n) / sum(n)"
    )
    return Evaluation("label", "accuracy", *metrics.first())
