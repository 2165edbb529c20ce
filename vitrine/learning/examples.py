"""Shared utilities for the prediction jobs: feature hashing, the held-out split and evaluation."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import PRODUCT_KEY
from vitrine.storage.scratch import materialize_compressed

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NB_FEATURES = 1 << 15

HELD_OUT_SHARE = 0.2
MAX_HELD_OUT_SHARE = 0.25
_SPLIT_BUCKETS = 1000

# Distributed floating-point sums vary slightly between runs. Rounding keeps predictions stable.
PREDICTION_PLACES = 4


class Evaluation(NamedTuple):
    """A model's metric on the held-out rows, and that of a baseline that ignores the features."""

    target: str
    metric: str
    nb_held_out: int
    model: float | None
    baseline: float | None


EVALUATION_SCHEMA = (
    "target string, metric string, nb_held_out bigint, model double, baseline double"
)


@dataclass(frozen=True)
class Prediction:
    """Per-product predictions and the model's held-out evaluation."""

    rows: DataFrame
    evaluation: Evaluation

    def __post_init__(self) -> None:
        log.info(
            "%s: %s on %d held-out rows is %s, against a baseline of %s",
            *self.evaluation,
        )


def tokenize_name() -> Column:
    """Split the product name into lowercase word tokens."""
    return F.regexp_extract_all(F.lower("name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def choose_held_out_buckets(bucket_sizes: Mapping[int, int]) -> list[int]:
    """Greedily select, in order, the buckets that move the held-out fraction closer to its target.

    A plain hash threshold would miss the target when rows are heavily skewed towards one product.
    """
    total = sum(bucket_sizes.values())
    selected, nb_held_out = [], 0
    for bucket, size in sorted(bucket_sizes.items()):
        if (
            nb_held_out + size / 2 < HELD_OUT_SHARE * total
            and nb_held_out + size <= MAX_HELD_OUT_SHARE * total
        ):
            selected.append(bucket)
            nb_held_out += size
    return selected


def make_examples(
    products: DataFrame, tokens: Column, is_labelled: Column, columns: Sequence[str]
) -> DataFrame:
    """Hash `tokens` into a `features` vector, then apply `split_examples`."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NB_FEATURES, binary=True
    )
    featurized = hashing_tf.transform(products.withColumn("tokens", tokens))
    return split_examples(featurized, is_labelled, [*columns, "features"])


def split_examples(
    products: DataFrame, is_labelled: Column, columns: Sequence[str]
) -> DataFrame:
    """Materialize `row_id` and `columns`, and add the `held_out` and `is_training` flags.

    Labelled rows are assigned to one split by a hash of brand and name. Other rows are in neither.
    """
    bucket = F.when(
        is_labelled, F.pmod(F.xxhash64(*PRODUCT_KEY), F.lit(_SPLIT_BUCKETS))
    )
    examples = materialize_compressed(
        products.select("row_id", *columns, bucket.alias("slot"))
    )

    sizes = examples.where("slot IS NOT NULL").groupBy("slot").count()
    buckets_sql = ", ".join(
        map(str, [-1, *choose_held_out_buckets(dict(sizes.take(_SPLIT_BUCKETS)))])
    )
    is_held_out = F.expr(f"slot IS NOT NULL AND slot IN ({buckets_sql})")
    is_training = F.isnotnull("slot") & ~is_held_out
    return examples.withColumns(
        {"held_out": is_held_out, "is_training": is_training}
    ).drop("slot")
