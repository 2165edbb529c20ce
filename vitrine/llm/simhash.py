"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques", 2002).

Documents are linked when their fingerprints are within a small Hamming distance, and each connected
component forms a cluster. Fingerprints are deduplicated before the search, so exact duplicates add
no candidate pairs.

Null or blank texts have fingerprint zero and are linked like any other. Long texts are not
truncated: every shingle contributes. The smallest id in each cluster is kept, with nulls ordered
last. Duplicate rows get the same `kept` flag, but `drop_near_duplicates` keeps only one of them.
Other columns are not read. Empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.documents import identity, filter_documents, select_columns
from vitrine.llm.pivots import find_hamming_pairs
from vitrine.llm.texts import Words, lists, map_texts, xxh64
from vitrine.operators.components import connected_components
from vitrine.operators.joins import join_lookup
from vitrine.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def simhash(texts: pa.StringArray, shingle_words: int = SHINGLE_WORDS) -> pa.Int64Array:
    """Compute each text's fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` forms a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    starts = words.window_starts(shingle_words)
    columns = (words.all.take(starts + offset) for offset in range(shingle_words))
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    short_shingles = pc.binary_join(
        lists(words.bounds, words.all).take(short_indices), " "
    )
    hashes = xxh64(
        pa.concat_arrays([pc.binary_join_element_wise(*columns, " "), short_shingles])
    )
    text_indices = np.concatenate([words.owners[starts], short_indices])

    # Per-text byte histograms take 8 passes, whereas counting each bit would take 64.
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    is_set = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents and flag the ones to keep.

    Returns `doc_id`, `fingerprint` (bigint), `component_id`, `kept` and `identity` for each row.
    """
    fingerprint = map_texts(lambda texts: simhash(texts, shingle_words), "bigint")
    hashed = select_columns(docs, "doc_id", "text").select(
        identity(), fingerprint.alias("fingerprint")
    )
    hashed = materialize(hashed)
    fingerprint_groups = hashed.groupBy("fingerprint").agg(
        F.min("identity").alias("first"), F.count("*").alias("n")
    )
    fingerprint_groups = materialize(fingerprint_groups)

    edges = find_hamming_pairs(fingerprint_groups.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "component")
    clustered = materialize(
        fingerprint_groups.join(components, "fingerprint", "left")
        .where("component IS NOT NULL OR n > 1")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_docs = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    lookup = join_lookup(clustered, canonical_docs, ["component"]).select(
        "fingerprint", "leader"
    )

    canonical_identity = F.coalesce("leader", "identity")
    return join_lookup(hashed, lookup, ["fingerprint"], "left").select(
        "identity.doc_id",
        "fingerprint",
        canonical_identity["doc_id"].alias("component_id"),
        (canonical_identity == F.col("identity")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
