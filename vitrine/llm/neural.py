"""Shared utilities for the small NumPy networks: weights, optimiser and distributed training."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.texts import sizes_to_offsets, iter_text_chunks

Weights = dict[str, np.ndarray]
Model = TypeVar("Model")

# Weight deltas are summed in fixed point, so the result does not depend on task order.
_FIXED_POINT_UNIT = 2.0**-20


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Return normally distributed float32 weights."""
    return (scale * rng.standard_normal(shape)).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the first axis."""
    probs = np.exp(logits - logits.max(axis=0))
    probs /= probs.sum(axis=0)
    return probs


def scatter_add_rows(
    rows: np.ndarray, targets: np.ndarray, nb_targets: int
) -> np.ndarray:
    """Sum `rows` into a new matrix at the row indices given by `targets`."""
    sums = [np.bincount(targets, column, nb_targets) for column in rows.T]
    return np.stack(sums, axis=1).astype(rows.dtype)


class Adam:
    """Updates weights in place (Kingma and Ba, "Adam: A Method for Stochastic Optimization")."""

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, rate: float) -> None:
        """Apply one optimisation step with learning rate `rate`."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, mean_square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient * gradient - mean_square)
            self._weights[name] -= rate * mean / (np.sqrt(mean_square) + self._epsilon)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays and return a function that rebuilds it in a task.

    Only the fields are broadcast, because executors cannot import the class.
    """
    model_cls, fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**fields.value)


def run_averaging_round(
    texts: DataFrame,
    weights: Weights,
    train: Callable[[Weights, Iterator[pa.StringArray]], int],
) -> Weights:
    """Run one round of parameter averaging over the `text` column.

    In each task, `train` updates a local copy of the weights on the partition's text chunks and
    returns its example count. Spark averages the copies, weighted by that count. Task retries
    produce the same result, and only one set of weights is collected to the driver.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = {name: values.copy() for name, values in weights.items()}
        if nb_examples := train(
            trained,
            (chunk for batch in batches for chunk in iter_text_chunks(batch["text"])),
        ):
            delta = np.concatenate(
                [(trained[name] - weights[name]).ravel() for name in weights]
            )
            yield pa.record_batch(
                {
                    "place": np.arange(len(delta)),
                    "change": np.rint(delta / _FIXED_POINT_UNIT).astype(np.int64),
                    "seen": np.full(len(delta), nb_examples),
                }
            )

    deltas = texts.select("text").mapInArrow(
        train_partition, "place bigint, change bigint, seen bigint"
    )
    weighted_mean = F.expr(
        "double(sum(CAST(change AS DECIMAL(18)) * seen)) / sum(seen) AS change"
    )
    mean_deltas = deltas.groupBy("place").agg(weighted_mean).toArrow()

    offsets = sizes_to_offsets([values.size for values in weights.values()])
    delta = np.zeros(offsets[-1], np.float32)
    delta[mean_deltas["place"].to_numpy()] = (
        mean_deltas["change"].to_numpy() * _FIXED_POINT_UNIT
    )
    updates = zip(weights.items(), np.split(delta, offsets[1:-1]), strict=True)
    return {
        name: values + update.reshape(values.shape)
        for (name, values), update in updates
    }
