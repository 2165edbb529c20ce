"""Finds all pairs of 64-bit fingerprints within a Hamming distance, using pivot distance tables.

Each fingerprint stores its distances to a fixed set of reference fingerprints, the pivots. By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower
bound on their distance (Mico, Oncina and Vidal, "A new version of the nearest-neighbour
approximating and eliminating search algorithm", 1994). Pairs are pruned by that bound, and the
remaining candidates are verified.

A single table of all fingerprints would still take quadratic time, so it is partitioned into cells
of bounded size. Matching fingerprints always share a cell: when their bits are split into
`distance + 1` blocks, at least one block must be equal. Oversized cells are split recursively on
the bits that are not yet fixed.
"""

import random
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.joins import LookupJoin
from vitrine.storage.scratch import materialize

NB_PIVOTS = 16
CELL_SIZE = 256


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int,
    nb_pivots: int = NB_PIVOTS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the pairs `a`, `b` that differ in at most `distance` bits, possibly with duplicates.

    `fingerprints` must have unique values in its bigint `fingerprint` column. It is scanned
    multiple times.
    """
    rng = random.Random(0)
    pivots = [rng.getrandbits(64) - 2**63 for _ in range(nb_pivots)]
    distances = _assign_cells(fingerprints, distance, cell_size).selectExpr(
        "cell",
        "fingerprint",
        *(
            f"tinyint(bit_count(fingerprint ^ {p}L)) AS to_{i}"
            for i, p in enumerate(pivots)
        ),
    )
    distances = materialize(distances)

    # The first pivot distance is part of the join key, so the pairs it prunes are never generated.
    left = distances.withColumn(
        "ring", F.expr(f"explode(sequence(int(to_0), to_0 + {distance}))")
    )
    right = distances.withColumn("ring", F.expr("int(to_0)"))
    lower_bounds = ", ".join(f"abs(a.to_{i} - b.to_{i})" for i in range(nb_pivots))
    return (
        left.alias("a")
        .join(right.alias("b"), ["cell", "ring"])
        .where("a.to_0 < b.to_0 OR a.fingerprint < b.fingerprint")
        .where(f"greatest(0, {lower_bounds}) <= {distance}")
        .where(f"bit_count(a.fingerprint ^ b.fingerprint) <= {distance}")
        .selectExpr("a.fingerprint AS a", "b.fingerprint AS b")
    )


def _assign_cells(fingerprints: DataFrame, distance: int, cell_size: int) -> DataFrame:
    """Return one row per `fingerprint` and `cell` it belongs to, excluding singleton cells.

    A cell is identified by the mask of its `fixed` bits and the values of those bits.
    """
    to_split, masks = fingerprints.selectExpr("fingerprint", "0L AS fixed"), [0]
    # With at most `distance` free bits, all members match and the cell cannot be split further.
    needs_split = f"count(*) > {cell_size} AND 64 - bit_count(cell.fixed) > {distance} AS is_crowded"
    assignments = []
    while masks:
        map_entries = (
            f"{m}L, array({', '.join(_refined_masks_sql(m, distance + 1))})"
            for m in masks
        )
        members = to_split.selectExpr(
            "fingerprint", f"explode(map({', '.join(map_entries)})[fixed]) AS fixed"
        )
        members = members.selectExpr(
            "struct(fixed, fingerprint & fixed AS bits) AS cell", "fingerprint"
        )
        sizes = members.groupBy("cell").agg(
            F.count("*").alias("n"), F.expr(needs_split)
        )
        cells = materialize(sizes.where("n > 1").drop("n"))
        members = LookupJoin(members, ["cell"], cells).join(cells)
        assignments.append(members.where("NOT is_crowded").drop("is_crowded"))

        # The collect is bounded: one mask per sequence of chosen blocks, regardless of data size.
        oversized_masks = cells.where("is_crowded").select("cell.fixed").distinct()
        if masks := [mask for (mask,) in oversized_masks.collect()]:
            to_split = materialize(
                members.where("is_crowded").select("fingerprint", "cell.fixed")
            )
    return reduce(DataFrame.union, assignments)


def _refined_masks_sql(mask: int, nb_blocks: int) -> Iterator[str]:
    """Yield SQL literals for `mask` plus each of `nb_blocks` interleaved blocks of free bits."""
    free_bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -(2**63)]
        if not mask & bit
    ]
    return (f"{mask + sum(free_bits[block::nb_blocks])}L" for block in range(nb_blocks))
