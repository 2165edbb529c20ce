"""Bin-packs document pieces into fixed-length sequences without splitting any piece.

Spark counts pieces by length, and exact-complement hashing turns that histogram into one packing
plan for the whole corpus. The plan has a slot for every piece: the n-th piece of a given length is
assigned to the n-th slot of that length. Row numbers are computed in slices, so that no single task
handles an entire length, and without the token ids, which are shuffled only once.

Each row is a separate piece, including duplicate rows. Pieces of equal length are ordered by a hash
of their columns, so the result is deterministic. Other columns pass through unchanged, including
nulls, except that `sequence_id` and `offset` are overwritten. Empty input produces no rows.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.documents import wrap_rows, materialize_texts
from vitrine.llm.packing_plan import Pattern, plan_patterns
from vitrine.operators.joins import hashable_columns
from vitrine.operators.ordering import with_running_total
from vitrine.session import create_small_dataframe

_SLOT_SCHEMA = "length bigint, first bigint, last bigint, each bigint, sequence bigint, offset bigint"


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Each `length` must be between 1 and `capacity`, as in the output of `tokenize_pieces`.
    """
    pieces = pieces.drop("sequence_id", "offset")
    wrapped = wrap_rows(pieces, "length")
    row_hash = F.xxhash64(
        *(f"original.{c}" for c in hashable_columns(wrapped.select("original.*")))
    )
    rows = materialize_texts(
        wrapped.withColumns(
            {"draw": row_hash, "serial": F.monotonically_increasing_id()}
        )
    )
    # Group all invalid lengths under 0, so that at most `capacity + 1` rows are collected.
    length_key = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = dict(rows.groupBy(length_key).count().collect())
    if 0 in counts:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    slots = create_small_dataframe(
        pieces.sparkSession,
        _generate_slots(plan_patterns(counts, capacity)),
        _SLOT_SCHEMA,
    )

    keys = rows.drop("original")
    numbered = with_running_total(
        keys, "number", F.lit(1), ["draw", "serial"], within=["length"]
    )
    with_slots = numbered.join(F.broadcast(slots), "length").where(
        "number BETWEEN first AND last"
    )
    assignments = with_slots.selectExpr(
        "serial",
        "sequence + (number - first) DIV each AS sequence_id",
        "offset + (number - first) % each * length AS offset",
    )
    packed = rows.join(assignments, "serial").select(
        "original.*", "sequence_id", "offset"
    )
    return packed.toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the total `length`, concatenated `ids` and piece `offsets` for each `sequence_id`."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern run, with its range of piece numbers and its starting position."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for runs, nb_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            first = assigned_counts[length] + 1
            assigned_counts[length] += per_sequence * nb_sequences
            yield length, first, assigned_counts[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += nb_sequences
