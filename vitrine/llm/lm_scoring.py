"""Scores documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring").

Each word is predicted from its left and right context, and a document's score is the sum of the
log-probabilities. The vocabulary is open, so each probability has two factors: the probability of
the word's class, predicted by a window network, and the word's relative corpus frequency within
that class. The most frequent words each get their own class; the rest are classified by prefix.

As context, a frequent word has a dedicated embedding. Every other word has two: one for its prefix
and trailing punctuation, and one for a hash bucket of the whole word.

Words are identified by a 64-bit hash. Counts for a fixed number of common words are broadcast and
the remaining counts are joined, so no word is dropped and no common word is used as a join key.

Null or wordless text has a word count of zero, a sum of zero and a null mean. Texts are never
truncated. Every row is counted and scored, including duplicates and rows with null ids. Other
columns are not read. Empty input produces no rows, and a model with an empty vocabulary.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import window_network
from vitrine.llm.documents import select_columns
from vitrine.llm.neural import Adam, Weights, broadcast_model, run_averaging_round
from vitrine.llm.texts import (
    Words,
    sizes_to_offsets,
    lists,
    map_texts,
    iter_text_chunks,
    records,
    utf8_bytes,
    xxh64,
)
from vitrine.storage.scratch import materialize

MAX_COMMON_WORDS = 500_000
MASK_FRACTION = 0.15
TRAINING_ROUNDS = 3

_CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
_EMBEDDED_WORDS = 2048
_WORD_CLASSES = 16
_LOWER_CASE_CLASSES = 40
_CAPITALISED_CLASSES = 8
_NB_CLASSES = _WORD_CLASSES + _LOWER_CASE_CLASSES + _CAPITALISED_CLASSES
_TRAILING_PUNCTUATION = (b".!?", b",;:")
_PADDING_ID = _EMBEDDED_WORDS + _NB_CLASSES * (len(_TRAILING_PUNCTUATION) + 1)
_WORD_BUCKETS = 1 << 14

_BATCH = 512
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Lexicon:
    """The sorted `hashes` of the common words, with their `counts` and frequency `ranks`."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    class_counts: np.ndarray


class _EncodedTexts:
    """Texts encoded as network inputs. Except for `words`, arrays are indexed by distinct word."""

    def __init__(self, texts: pa.StringArray, lexicon: Lexicon):
        self.words = Words(texts)
        self.hashes = xxh64(self.words.distinct).view(np.int64)
        indices = np.searchsorted(lexicon.hashes, self.hashes)
        self.is_common = indices < len(lexicon.hashes)
        self.is_common[self.is_common] = (
            lexicon.hashes[indices[self.is_common]] == self.hashes[self.is_common]
        )
        self.counts = np.ones_like(indices)
        ranks = np.full_like(indices, _EMBEDDED_WORDS)
        self.counts[self.is_common] = lexicon.counts[indices[self.is_common]]
        ranks[self.is_common] = lexicon.ranks[indices[self.is_common]]

        self.classes = np.where(
            ranks < _WORD_CLASSES, ranks, _spelling_classes(self.words.distinct)
        )
        spelling_ids = (
            _EMBEDDED_WORDS
            + self.classes
            + _NB_CLASSES * _punctuation_classes(self.words.distinct)
        )
        inputs = np.where(ranks < _EMBEDDED_WORDS, ranks, spelling_ids)
        bucket_ids = _PADDING_ID + 1 + self.hashes % _WORD_BUCKETS
        inputs = np.stack(
            [inputs, np.where(ranks < _EMBEDDED_WORDS, _PADDING_ID, bucket_ids)], axis=1
        )
        pad_positions = self.words.bounds.repeat(_CONTEXT_OFFSETS.max())
        codes = np.insert(self.words.codes, pad_positions, len(inputs))
        self._padded = np.vstack([inputs, [_PADDING_ID, _PADDING_ID]]).take(
            codes, axis=0
        )

    def batches(self, positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of context ids and target classes for the words at `positions`."""
        for start in range(0, len(positions), _BATCH):
            masked = positions[start : start + _BATCH]
            centres = masked + _CONTEXT_OFFSETS.max() * (self.words.owners[masked] + 1)
            context_ids = self._padded.take(centres[:, None] + _CONTEXT_OFFSETS, axis=0)
            yield context_ids.reshape(len(masked), -1), self.classes[
                self.words.codes[masked]
            ]


def _spelling_classes(words: pa.StringArray) -> np.ndarray:
    """Classify words by their first two characters, a good indicator of language and case."""
    prefixes = pc.utf8_slice_codeunits(words, 0, 2).dictionary_encode()
    hashes = xxh64(prefixes.dictionary)
    is_lower = pc.equal(prefixes.dictionary, pc.utf8_lower(prefixes.dictionary))
    capitalised = _LOWER_CASE_CLASSES + hashes % _CAPITALISED_CLASSES
    classes = _WORD_CLASSES + np.where(
        is_lower, hashes % _LOWER_CASE_CLASSES, capitalised
    )
    return classes.astype(np.int64)[prefixes.indices.to_numpy()]


def _punctuation_classes(words: pa.StringArray) -> np.ndarray:
    data, offsets = utf8_bytes(words)
    last_bytes = data[offsets[1:] - 1]
    return sum(
        class_id * np.isin(last_bytes, list(marks))
        for class_id, marks in enumerate(_TRAILING_PUNCTUATION, 1)
    )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Materialized `counts` of all words, a `lexicon` of common words, and network `weights`."""

    counts: DataFrame
    lexicon: Callable[[], Lexicon]
    weights: Weights

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `log_likelihood`, its mean and `pseudo_perplexity` per row.

        Uses natural logarithms. Out-of-vocabulary words are scored as if their count were 1.
        """
        lexicon, weights = self.lexicon, self.weights
        score_col = map_texts(
            lambda texts: _score_texts(texts, lexicon(), weights),
            "struct<n_words bigint, so_far double, rare_words array<bigint>, uses array<int>>",
        )
        scores = select_columns(docs, "doc_id", "text").withColumn("scored", score_col)
        scores = materialize(
            scores.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "scored.*"
            )
        )

        # Rare words are distinct per text and `counts` has one row per word, so there is no fan-out.
        rare_words = scores.selectExpr(
            "row", "inline(arrays_zip(rare_words, uses)) AS (word, uses)"
        )
        rare_counts = rare_words.join(self.counts.where("count > 1"), "word", "left")
        # Sum as decimals so the result does not depend on aggregation order.
        correction = "uses * CAST(ln(coalesce(count, 1)) AS DECIMAL(8, 6))"
        corrections = rare_counts.groupBy("row").agg(
            F.expr(f"double(sum({correction})) AS rest")
        )
        total = "so_far + coalesce(rest, 0)"
        return (
            scores.drop("rare_words", "uses")
            .join(corrections, "row", "left")
            .selectExpr(
                "doc_id",
                "n_words",
                f"{total} AS log_likelihood",
                f"try_divide({total}, n_words) AS mean_log_likelihood",
                f"exp(-try_divide({total}, n_words)) AS pseudo_perplexity",
            )
        )


def _score_texts(
    texts: pa.StringArray, lexicon: Lexicon, weights: Weights
) -> pa.StructArray:
    """Compute a partial score for each text, assuming a corpus count of 1 for rare words.

    Also returns each text's `rare_words` and their occurrence counts (`uses`) for later correction.
    """
    encoded = _EncodedTexts(texts, lexicon)
    words = encoded.words
    class_log_probs = [
        window_network.log_probabilities(weights, *batch)
        for batch in encoded.batches(np.arange(len(words)))
    ]
    # Add 1 to each class count to reserve probability mass for unseen words.
    word_log_probs = np.log(
        encoded.counts / (lexicon.class_counts[encoded.classes] + 1)
    )
    is_rare = ~encoded.is_common[words.codes]
    nb_codes = max(len(words.distinct), 1)
    rare_keys = words.owners[is_rare].astype(np.int64) * nb_codes + words.codes[is_rare]
    rare_keys, occurrences = np.unique(rare_keys, return_counts=True)
    offsets = sizes_to_offsets(
        np.bincount(rare_keys // nb_codes, minlength=len(words.counts))
    )
    return records(
        n_words=words.counts,
        so_far=words.sum_per_text(
            np.concatenate([[], *class_log_probs]) + word_log_probs[words.codes]
        ),
        rare_words=lists(offsets, encoded.hashes[rare_keys % nb_codes]),
        uses=lists(offsets, occurrences.astype(np.int32)),
    )


def train_language_model(
    docs: DataFrame,
    turns: int = TRAINING_ROUNDS,
    masked_share: float = MASK_FRACTION,
    common_words: int = MAX_COMMON_WORDS,
) -> MaskedLanguageModel:
    """Count all words in `docs` and train the network on a `masked_share` fraction of each text.

    Documents are split by hash across `turns` training rounds, and weights are averaged across
    tasks after each round. Training is deterministic given the same files and partitioning.
    """
    texts = select_columns(docs, "text")
    partial_counts = texts.mapInArrow(
        _count_words, "word bigint, class bigint, count bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.min("class").alias("class"), F.sum("count").alias("count")
    )
    counts = materialize(counts)
    lexicon = broadcast_model(docs.sparkSession, _build_lexicon(counts, common_words))

    def train(
        weights: Weights, text_chunks: Iterator[pa.StringArray], rate: float
    ) -> int:
        optimiser = Adam(weights)
        rng = np.random.default_rng(0)
        nb_examples = 0
        for encoded in (_EncodedTexts(chunk, lexicon()) for chunk in text_chunks):
            masked = np.flatnonzero(rng.random(len(encoded.words)) < masked_share)
            for batch in encoded.batches(rng.permutation(masked)):
                optimiser.step(window_network.gradients(weights, *batch), rate)
            nb_examples += len(masked)
        return nb_examples

    weights = window_network.initial_weights(
        _PADDING_ID + 1 + _WORD_BUCKETS,
        2 * len(_CONTEXT_OFFSETS),
        lexicon().class_counts,
    )
    # Zero the hash bucket embeddings so buckets not seen in training have no effect.
    weights["embedding"][-_WORD_BUCKETS:] = 0
    for round_idx in range(turns):
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == round_idx)
        weights = run_averaging_round(
            shard, weights, partial(train, rate=_LEARNING_RATE / (round_idx + 1))
        )
    return MaskedLanguageModel(counts, lexicon, weights)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in (
        Words(texts) for batch in batches for texts in iter_text_chunks(batch["text"])
    ):
        yield pa.record_batch(
            {
                "word": xxh64(words.distinct).view(np.int64),
                "class": _spelling_classes(words.distinct),
                "count": np.bincount(words.codes),
            }
        )


def _build_lexicon(counts: DataFrame, max_words: int) -> Lexicon:
    """Build a lexicon using the lowest count cutoff that keeps at most `max_words` words."""
    # N words have fewer than sqrt(2N) distinct counts, and at most `max_words` of those are needed.
    histogram = counts.groupBy("count").agg(F.count("*").alias("n"))
    histogram = histogram.orderBy(F.desc("count")).limit(max_words + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["n"].to_numpy()) > max_words
    ]
    common = (
        counts.where(F.col("count") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .sort_by("word")
    )
    hashes, classes, common_counts = (
        common[name].to_numpy() for name in ("word", "class", "count")
    )
    by_frequency = np.argsort(-common_counts, kind="stable")

    class_counts = np.zeros(_NB_CLASSES, np.int64)
    for spelling_class, count in counts.groupBy("class").sum("count").collect():
        class_counts[spelling_class] = count
    for word_class, word_idx in enumerate(by_frequency[:_WORD_CLASSES]):
        class_counts[word_class] = common_counts[word_idx]
        class_counts[classes[word_idx]] -= common_counts[word_idx]
    return Lexicon(hashes, common_counts, np.argsort(by_frequency), class_counts)
