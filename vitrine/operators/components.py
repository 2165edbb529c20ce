"""Connected components by iterative graph contraction.

In each iteration, every task runs union-find on its local edges, every node is mapped to its
top-ranked root across tasks, and the edges are rewritten between those roots. Roots are ranked in
a new pseudo-random order each time, so even a long path shrinks by a constant factor per iteration
(Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
No task needs all the edges of a node, and each iteration is materialized before the next starts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import LookupJoin
from vitrine.session import ROWS_PER_TASK
from vitrine.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another by `edges` (two bigint columns).

    A component's ID is one of its nodes. Which one may depend on the partitioning, so derive any
    stable ID from the component's members.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        local_roots = materialize(_find_local_roots(edges, seed=len(mappings)))
        best_roots = local_roots.groupBy("node").agg(
            F.min_by("root", "priority").alias("component")
        )
        mappings.append(materialize(best_roots))
        root_edges = local_roots.select("node", "root")
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(root_edges, "node", mappings[-1]),
                    "root",
                    mappings[-1],
                )
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.toDF("a", "b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    return ordered.where("a != b").distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `mapping`, if it has one."""
    lookup = mapping.toDF(column, "_moved")
    joined = LookupJoin(df, [column], lookup).join(lookup, "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).select(df.columns)


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node`, its `root` within a bounded batch of edges, and the root's `priority`."""
    batch_size = ROWS_PER_TASK.get(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])]
            )
            while buffer.shape[1] >= batch_size:
                yield _find_batch_roots(buffer[:, :batch_size], seed)
                buffer = buffer[:, batch_size:]
        yield _find_batch_roots(buffer, seed)

    return edges.mapInArrow(
        contract_partition, "node bigint, root bigint, priority bigint"
    )


def _find_batch_roots(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    # Odd multipliers and xorshifts are invertible, so distinct nodes get distinct priorities.
    hashes = edges.ravel().astype(np.uint64)
    for multiplier in (
        np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64) | 1
    ):
        hashes = (hashes ^ (hashes >> 32)) * multiplier
    priorities, first_indices, endpoints = np.unique(
        hashes.view(np.int64), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(edges.shape)

    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
    )
