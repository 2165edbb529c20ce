"""A feed-forward network that predicts a masked word's class from its left and right context."""

import numpy as np

from vitrine.llm.neural import Weights, random_weights, softmax, scatter_add_rows

_EMBEDDING_DIM = 12
_HIDDEN_DIM = 32


def initial_weights(
    vocab_size: int, context_size: int, class_counts: np.ndarray
) -> Weights:
    """Initialize weights that predict the smoothed class frequencies regardless of context."""
    rng = np.random.default_rng(0)
    input_dim = context_size * _EMBEDDING_DIM
    return {
        "embedding": random_weights(rng, 0.1, vocab_size, _EMBEDDING_DIM),
        "hidden": random_weights(rng, input_dim**-0.5, _HIDDEN_DIM, input_dim),
        "hidden_bias": np.full((_HIDDEN_DIM, 1), 0.1, np.float32),
        "output": np.zeros((len(class_counts), _HIDDEN_DIM), np.float32),
        "output_bias": np.log1p(class_counts)[:, None].astype(np.float32),
    }


def _forward(weights: Weights, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
    inputs = weights["embedding"].take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.maximum(weights["hidden"] @ inputs.T + weights["hidden_bias"], 0)
    logits = weights["output"] @ hidden
    logits += weights["output_bias"]
    return inputs, hidden, logits


def log_probabilities(
    weights: Weights, contexts: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the log-probability of each of `classes`, given its row of `contexts`."""
    logits = _forward(weights, contexts)[2]
    logits -= logits.max(axis=0)
    return logits[classes, np.arange(len(classes))] - np.log(np.exp(logits).sum(axis=0))


def gradients(weights: Weights, contexts: np.ndarray, classes: np.ndarray) -> Weights:
    """Compute the gradient of the mean negative log-likelihood."""
    inputs, hidden, logits = _forward(weights, contexts)
    grad_logits = softmax(logits)
    grad_logits[classes, np.arange(len(classes))] -= 1
    grad_logits /= len(classes)
    grad_hidden = (weights["output"].T @ grad_logits) * (hidden > 0)
    grad_inputs = (grad_hidden.T @ weights["hidden"]).reshape(contexts.size, -1)
    return {
        "embedding": scatter_add_rows(
            grad_inputs, contexts.ravel(), len(weights["embedding"])
        ),
        "hidden": grad_hidden @ inputs,
        "hidden_bias": grad_hidden.sum(axis=1, keepdims=True),
        "output": grad_logits @ hidden.T,
        "output_bias": grad_logits.sum(axis=1, keepdims=True),
    }
