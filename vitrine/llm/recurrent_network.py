"""A bidirectional GRU with attention pooling that outputs one logit per window.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder", 2014, and Yang et al.,
"Hierarchical Attention Networks for Document Classification", 2016. Arrays have shape (step,
direction, feature, window), so one matrix multiplication advances all windows in both directions.
"""

import numpy as np

from vitrine.llm.neural import Weights, random_weights, sigmoid, softmax


def initial_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Initialize weights for `hidden_size` units per direction.

    Gate rows are ordered as reset, update, candidate.
    """
    return {
        "input": random_weights(rng, input_size**-0.5, 2, 3 * hidden_size, input_size),
        "state": random_weights(
            rng, 0.3 * hidden_size**-0.5, 2, 3 * hidden_size, hidden_size
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_weights(rng, 0.3, 2 * hidden_size),
        "output": random_weights(rng, 0.3, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over `inputs` of shape (step, feature, window), with masked attention."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
    ):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        num_steps, _, num_windows = inputs.shape
        hidden_size = weights["state"].shape[2]

        self._states = np.zeros(
            (num_steps + 1, 2, hidden_size, num_windows), inputs.dtype
        )
        self._gates = []
        for step, prev_state in enumerate(self._states[:-1]):
            x_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            h_proj = weights["state"] @ prev_state
            gates = sigmoid(x_proj[:, :-hidden_size] + h_proj[:, :-hidden_size])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            h_proj = h_proj[:, -hidden_size:]
            candidate = np.tanh(x_proj[:, -hidden_size:] + reset * h_proj)
            self._states[step + 1] = candidate + update * (prev_state - candidate)
            self._gates.append((reset, update, h_proj, candidate))

        self._read = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        self.attention = softmax(
            np.where(attention_mask, weights["attention"] @ self._read, -1e9)
        )
        self._values = weights["output"] @ self._read
        self._pooled = (self.attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient `d_logits` and return the weight and input gradients."""
        weights = self._weights
        d_values = (self.attention * d_logits)[:, None]
        d_scores = d_values * (self._values - self._pooled)[:, None]
        d_hidden = (
            d_values * weights["output"][:, None]
            + d_scores * weights["attention"][:, None]
        )
        d_forward, d_backward = np.split(d_hidden, 2, axis=1)
        d_x_proj, d_h_proj = self._through_time(
            np.stack([d_forward, d_backward[::-1]], axis=1)
        )

        gradients = {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "state": (d_h_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": (d_scores * self._read).sum(axis=(0, 2)),
            "output": (d_values * self._read).sum(axis=(0, 2)),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].mT @ d_x_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _through_time(self, d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_x_proj, d_h_proj, d_recurrent = [], [], 0
        for step, (reset, update, h_proj, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            d_state = d_outputs[step] + d_recurrent
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_recurrent = d_state * update + self._weights["state"].mT @ d_h_proj[-1]
        return np.stack(d_x_proj[::-1]), np.stack(d_h_proj[::-1])
