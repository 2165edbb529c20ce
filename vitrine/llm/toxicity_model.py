"""Text featurization for the toxicity network, and training from document-level labels.

Each word has two embeddings: a word embedding, if it is frequent enough in the training data, and
a sum of character n-gram embeddings, which generalizes to unseen spellings. A label only says that
some part of a document is toxic, so training uses multiple-instance learning: each document is a
bag of windows whose score is dominated by the highest logits.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm import recurrent_network
from vitrine.llm.neural import Adam, Weights, sigmoid, softmax, scatter_add_rows
from vitrine.llm.texts import (
    Words,
    sizes_to_offsets,
    segment_positions,
    iter_text_chunks,
    records,
    utf8_bytes,
    xxh64,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 24

_EMBEDDING_DIM = 4
_HIDDEN_DIM = 8
_NGRAM_HASH_BITS = 16
_NGRAM_BYTES = (4, 6)
_NGRAM_WEIGHT = 0.5
_WINDOWS_PER_PASS = 512

_MIN_DOCUMENTS = 3
_BAGS_PER_STEP = 24
_LEARNING_RATE = 0.03
_PRIOR = 0.15

# A bag's odds are the mean of its window odds, with the divisor capped at this value so that clean
# windows do not dilute a toxic one in a long document.
_AVERAGED_WINDOWS = 8

# A large epsilon stops Adam from amplifying the small gradients of rare words and overfitting.
_EPSILON = 1e-3


class _WindowedTexts:
    """Overlapping token windows over `forms`: distinct lowercased words without outer punctuation.

    Every text has at least one window, and its last window ends with its last word.
    """

    def __init__(self, texts: pa.StringArray):
        words = Words(texts)
        forms = pc.ascii_trim(
            pc.utf8_lower(words.distinct), string.punctuation
        ).dictionary_encode()
        self.forms: pa.StringArray = forms.dictionary
        self.hashes = xxh64(self.forms)
        self.owners = words.owners
        self.tokens = forms.indices.to_numpy()[words.codes]

        last_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.nb_windows = -(-last_starts // STRIDE_WORDS) + 1
        self.first_windows = sizes_to_offsets(self.nb_windows)[:-1]
        text_ids, window_indices = segment_positions(self.nb_windows)
        self.starts = np.minimum(window_indices * STRIDE_WORDS, last_starts[text_ids])
        positions = (
            words.bounds[text_ids] + self.starts + np.arange(WINDOW_WORDS)[:, None]
        )
        self.is_word = positions < words.bounds[text_ids + 1]
        # Pad short texts with an extra token whose embeddings are zero.
        self.windows = np.append(self.tokens, len(self.forms))[
            np.where(self.is_word, positions, -1)
        ]

    def passes(self) -> list[slice]:
        """Return slices that split the windows into batches, one per forward pass."""
        batch_starts = range(0, len(self.starts), _WINDOWS_PER_PASS)
        return [slice(start, start + _WINDOWS_PER_PASS) for start in batch_starts]

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket and form index of every byte n-gram in `forms`."""
        data, offsets = utf8_bytes(pc.binary_join_element_wise("", self.forms, "", " "))
        form_ids, positions = segment_positions(np.diff(offsets) - 2)
        positions += offsets[form_ids]
        next_bytes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)[
            positions
        ]
        sizes = np.minimum(
            np.array(_NGRAM_BYTES)[:, None], offsets[form_ids + 1] - positions
        )
        ngrams = next_bytes & ((1 << 8 * sizes) - 1).view(np.uint64)
        buckets = ngrams * np.uint64(0x9E3779B97F4A7C15) >> (64 - _NGRAM_HASH_BITS)
        return buckets.view(np.int64).ravel(), np.tile(form_ids, len(_NGRAM_BYTES))


@dataclass(frozen=True)
class ToxicityModel:
    """Model `weights` and a `vocabulary` of sorted hashes, ending with the unknown-word entry."""

    vocabulary: np.ndarray
    weights: Weights

    def score(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's highest window `score` and the word offset of that window."""
        windowed = _WindowedTexts(texts)
        embeddings = self._embed(self._word_rows(windowed), *windowed.grams())
        logits = self._logits(windowed, embeddings)
        top_windows = np.lexsort((-logits, segment_positions(windowed.nb_windows)[0]))[
            windowed.first_windows
        ]
        return records(
            score=sigmoid(logits[top_windows]),
            worst_window=windowed.starts[top_windows],
        )

    def gradients(self, texts: pa.StringArray, labels: np.ndarray) -> Weights:
        """Compute the gradient of the log loss, pooling over all windows of each text."""
        windowed = _WindowedTexts(texts)
        vocab_ids, (buckets, form_ids) = self._word_rows(windowed), windowed.grams()
        embeddings = self._embed(vocab_ids, buckets, form_ids)

        logits = self._logits(windowed, embeddings)
        bag_ids = segment_positions(windowed.nb_windows)[0]
        pooled = np.logaddexp.reduceat(logits, windowed.first_windows)
        divisors = np.minimum(windowed.nb_windows, _AVERAGED_WINDOWS)
        errors = sigmoid(pooled - np.log(divisors)) - labels
        grad_logits = (
            np.exp(logits - pooled[bag_ids]) * errors[bag_ids] / len(texts)
        ).astype(embeddings.dtype)

        gradients, grad_embeddings = {}, np.zeros_like(embeddings[:-1])
        for batch_slice in windowed.passes():
            batch_grads, grad_inputs = self._pass(
                windowed, embeddings, batch_slice
            ).backward(grad_logits[batch_slice])
            gradients = {
                name: gradients.get(name, 0) + batch_grads[name] for name in batch_grads
            }
            tokens = windowed.windows[:, batch_slice].ravel()
            grad_embeddings += scatter_add_rows(
                grad_inputs.mT.reshape(len(tokens), -1), tokens, len(embeddings)
            )[:-1]
        return gradients | {
            "words": scatter_add_rows(
                grad_embeddings[:, :_EMBEDDING_DIM], vocab_ids, len(self.vocabulary)
            ),
            "grams": scatter_add_rows(
                grad_embeddings[form_ids, _EMBEDDING_DIM:] * _NGRAM_WEIGHT,
                buckets,
                1 << _NGRAM_HASH_BITS,
            ),
        }

    def _word_rows(self, windowed: _WindowedTexts) -> np.ndarray:
        vocab_ids = np.searchsorted(self.vocabulary, windowed.hashes)
        return np.where(
            self.vocabulary[vocab_ids] == windowed.hashes,
            vocab_ids,
            len(self.vocabulary) - 1,
        )

    def _embed(
        self, vocab_ids: np.ndarray, buckets: np.ndarray, form_ids: np.ndarray
    ) -> np.ndarray:
        ngram_sums = scatter_add_rows(
            self.weights["grams"].take(buckets, axis=0), form_ids, len(vocab_ids)
        )
        embeddings = np.hstack(
            [self.weights["words"][vocab_ids], ngram_sums * _NGRAM_WEIGHT]
        )
        return np.pad(embeddings, ((0, 1), (0, 0)))

    def _logits(self, windowed: _WindowedTexts, embeddings: np.ndarray) -> np.ndarray:
        batch_logits = [
            self._pass(windowed, embeddings, batch_slice).logits
            for batch_slice in windowed.passes()
        ]
        return np.concatenate([[], *batch_logits])

    def _pass(
        self, windowed: _WindowedTexts, embeddings: np.ndarray, batch_slice: slice
    ) -> recurrent_network.ForwardPass:
        inputs = embeddings.take(windowed.windows[:, batch_slice], axis=0).mT
        return recurrent_network.ForwardPass(
            self.weights, inputs, windowed.is_word[:, batch_slice]
        )


def fit_toxicity_model(
    texts: pa.StringArray, is_toxic: np.ndarray, num_steps: int
) -> ToxicityModel:
    """Train on a sample. With only one class, always predict that class; with no data, predict 0."""
    rng = np.random.default_rng(0)
    vocabulary, log_ratios = _build_vocabulary(texts, is_toxic)
    weights = recurrent_network.initial_weights(
        rng, 2 * _EMBEDDING_DIM, _HIDDEN_DIM
    ) | {
        "words": np.zeros((len(vocabulary), _EMBEDDING_DIM), np.float32),
        "grams": np.zeros((1 << _NGRAM_HASH_BITS, _EMBEDDING_DIM), np.float32),
    }
    weights["words"][:-1, 0] = log_ratios * _PRIOR
    model = ToxicityModel(vocabulary, weights)
    if is_toxic.all() or not is_toxic.any():
        weights["output"][:] = 0
        weights["output_bias"][:] = 20 if is_toxic.any() else -20
        return model

    optimiser = Adam(weights, _EPSILON)
    # Rebalance the classes so that a third of the sampled bags are toxic, however rare the label.
    sampling_probs = np.where(is_toxic, 1 / is_toxic.sum(), 2 / (~is_toxic).sum()) / 3
    for step in range(num_steps):
        batch_indices = rng.choice(len(texts), _BAGS_PER_STEP, p=sampling_probs)
        gradients = model.gradients(texts.take(batch_indices), is_toxic[batch_indices])
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / num_steps))
    return model


def _build_vocabulary(
    texts: pa.StringArray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of frequent forms and their conservative toxic-to-clean log-count ratios.

    The ratios initialize the word embeddings (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    clean_hashes, toxic_hashes = (
        _distinct_forms_per_text(texts.filter(is_toxic == label)) for label in (0, 1)
    )
    hashes, counts = np.unique(
        np.concatenate([clean_hashes, toxic_hashes]), return_counts=True
    )
    hashes = hashes[counts >= _MIN_DOCUMENTS]
    clean_counts, toxic_counts = (
        np.searchsorted(class_hashes, hashes, "right")
        - np.searchsorted(class_hashes, hashes)
        for class_hashes in (clean_hashes, toxic_hashes)
    )
    expected = (clean_counts + 1) * (len(toxic_hashes) + 1) / (len(clean_hashes) + 1)
    lower_bound = np.maximum(toxic_counts - 2 * np.sqrt(toxic_counts), 0)
    return np.append(hashes, np.uint64(2**64 - 1)), np.log(
        np.maximum(lower_bound / expected / 2, 1)
    )


def _distinct_forms_per_text(texts: pa.StringArray) -> np.ndarray:
    hash_chunks = []
    for windowed in map(_WindowedTexts, iter_text_chunks(texts)):
        pairs = np.unique(windowed.owners << 32 | windowed.tokens)
        hash_chunks.append(windowed.hashes[pairs & 0xFFFFFFFF])
    return np.sort(np.concatenate(hash_chunks))
