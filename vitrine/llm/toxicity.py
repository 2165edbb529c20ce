"""Score documents for toxicity by running a recurrent network over overlapping windows.

The network is trained on a bounded sample of labelled documents, then applied to every text in one
pass without a shuffle. A document's score is the maximum over its windows, so a toxic passage
counts regardless of its position or the document's length. Scores depend only on the text.

A null or empty text is scored as one empty window. Every row is scored, including duplicate rows
and rows with null ids. Training ignores null ids and null labels, uses the lexicographically
smallest text for each id, and deduplicates texts, treating a text as toxic if any of its sampled
labels is toxic. Other columns are not read. Empty input produces empty output, and without toxic
training examples all scores are close to zero.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.documents import bounded_sample, select_columns, materialize_texts
from vitrine.llm.neural import broadcast_model
from vitrine.llm.texts import map_texts
from vitrine.llm.toxicity_model import ToxicityModel, fit_toxicity_model
from vitrine.session import create_small_dataframe

MAX_DOCUMENTS = 6000
MAX_BYTES = 24 << 20
TRAINING_STEPS = 400


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    steps: int = TRAINING_STEPS,
) -> ToxicityModel:
    """Train the network on a sample of `docs` joined to `labels` (`toxic` = 1 or 0) on `doc_id`.

    The sample is limited to `max_documents` untruncated texts and `max_bytes` in total. One third
    of the document limit is reserved for toxic examples.
    """
    valid_labels = select_columns(labels, "doc_id", "toxic").dropna()
    toxic = bounded_sample(valid_labels.where("toxic = 1"), max_documents // 3)
    non_toxic = bounded_sample(
        valid_labels.where("toxic = 0"), max_documents - max_documents // 3
    )
    labelled = select_columns(docs, "doc_id", "text").join(
        F.broadcast(toxic.union(non_toxic)), "doc_id"
    )
    label = F.max("toxic").alias("toxic")
    by_id = (
        labelled.fillna({"text": ""})
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), label)
    )
    examples = materialize_texts(
        by_id.groupBy("text").agg(label).withColumn("draw", F.xxhash64("text"))
    )

    excluded_hashes, remaining_bytes = [], max_bytes
    for text_hash, num_bytes in sorted(
        examples.select("draw", F.octet_length("text")).collect()
    ):
        if num_bytes <= remaining_bytes:
            remaining_bytes -= num_bytes
        else:
            excluded_hashes.append((text_hash,))
    excluded = create_small_dataframe(docs.sparkSession, excluded_hashes, "draw bigint")
    sample = (
        examples.join(F.broadcast(excluded), "draw", "left_anti")
        .toArrow()
        .sort_by("draw")
    )
    texts = sample["text"].cast(pa.string()).combine_chunks()
    return fit_toxicity_model(texts, sample["toxic"].to_numpy() == 1, steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1, and `worst_window` for each row.

    `worst_window` is the word offset at which the highest-scoring window starts.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    score_col = map_texts(
        lambda texts: get_model().score(texts),
        "struct<score double, worst_window bigint>",
    )
    return (
        select_columns(docs, "doc_id", "text")
        .withColumn("scored", score_col)
        .select("doc_id", "scored.*")
    )
