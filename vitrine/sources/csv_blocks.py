"""Parallel splitting of large CSV files into chunks of complete records.

A quoted field may span lines, so a task that starts in the middle of a file cannot know whether it
is inside quotes. Each task scans its block under both assumptions, and a second pass over the
blocks in file order resolves the actual parse state. Ge et al. call this the two-pass approach
("Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019).

Spark sizes input splits based on the cores available at the time, so a second scan might produce
different block boundaries. The text is therefore scanned once and materialized as segments along
with their parse states.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vitrine.operators.joins import join_lookup
from vitrine.sources.csv_text import parse_first_record
from vitrine.sources.overlooked import resolve_original_path
from vitrine.storage.scratch import materialize

_BLOCK_KEY = ["file", "block"]
_LINES_PER_SEGMENT = 500
_BODY_SQL = "substring(text, body_start + 1, body_end - body_start)"

# Keep row groups small: segments are large, and Spark loads a whole row group into memory at once.
_ROW_GROUP_BYTES = 8 << 20

# Match lines that end inside quotes, having started either outside quotes (`_OPEN_QUOTE_PATTERN`)
# or inside them (`_CONTINUED_QUOTE_PATTERN`).
_QUOTED_TEXT = '(?:[^"]|"")*'
_PLAIN_TEXT = '(?:[^",][^,]*)?'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_QUOTED_TEXT}")?{_PLAIN_TEXT},)*"{_QUOTED_TEXT}'
_CONTINUED_QUOTE_PATTERN = f'{_QUOTED_TEXT}(?:"{_PLAIN_TEXT},{_OPEN_QUOTE_PATTERN})?'


class _Lines(NamedTuple):
    """A segment's `size` in bytes and the per-line metadata shared by both speculative scans."""

    size: int
    starts: np.ndarray
    is_empty: np.ndarray
    opens: list[bool]
    stays_open: list[bool]

    @classmethod
    def of(cls, raw_lines: pa.Array) -> "_Lines":
        sizes = pc.binary_length(raw_lines).to_numpy() + 1
        is_empty, opens, stays_open = (
            np.asarray(pc.match_substring_regex(raw_lines, f"^{pattern}$"))
            for pattern in ("\r?", _OPEN_QUOTE_PATTERN, _CONTINUED_QUOTE_PATTERN)
        )
        starts = np.cumsum(sizes) - sizes
        return cls(
            int(sizes.sum()), starts, is_empty, opens.tolist(), stays_open.tolist()
        )


class _ParseState(NamedTuple):
    """The parse state of a segment, given an assumed quote state at the start of its block.

    `records_before` and `records_so_far` count the block's records that start before the segment
    and before its end, respectively. The bytes from `body_start` to `body_end` are complete
    records. Bytes outside that range belong to records that span segments.
    """

    ends_in_quotes: bool
    records_before: int = 0
    records_so_far: int = 0
    body_start: int = 0
    body_end: int = 0


_PARSE_STATE_TYPE = pa.struct(
    dict.fromkeys(_ParseState._fields, pa.int64()) | {"ends_in_quotes": pa.bool_()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "block": pa.int64(),
        "piece_no": pa.int64(),
        "text": pa.binary(),
        "if_outside": _PARSE_STATE_TYPE,
        "if_inside": _PARSE_STATE_TYPE,
    }
)


def split_at_record_boundaries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an LF-delimited text scan into file headers and chunks of complete records.

    Returns `(file, header)` and `(file, first_record_no, header, text)`.
    """
    segments = _resolve_segments(lines)
    boundary_chunks = materialize(_assemble_boundary_chunks(segments))
    first_chunks = boundary_chunks.where("first_record_no = 0")
    headers = first_chunks.select("file", parse_first_record("text").alias("header"))
    headers = materialize(headers).where("size(header) > 0")
    body_chunks = segments.where(
        "body_end > body_start AND records_before > 0"
    ).selectExpr("file", "records_before AS first_record_no", f"{_BODY_SQL} AS text")
    return headers, join_lookup(
        body_chunks.unionByName(boundary_chunks), headers, ["file"]
    )


def _resolve_segments(lines: DataFrame) -> DataFrame:
    """Return each segment with its resolved parse state and file-relative record counts."""
    block_lines = lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "binary(value) AS text",
    )
    segments = block_lines.mapInArrow(
        _split_blocks_into_segments, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    segments = segments.withColumn("file", resolve_original_path("file"))
    segments = materialize(segments, row_group_bytes=_ROW_GROUP_BYTES)
    return (
        join_lookup(segments, _compute_block_start_states(segments), _BLOCK_KEY)
        .withColumn("reading", _select_parse_state())
        .selectExpr(
            *_BLOCK_KEY,
            "piece_no",
            "text",
            "records_before_block + reading.records_before AS records_before",
            "records_before_block + reading.records_so_far AS records_so_far",
            "reading.body_start",
            "reading.body_end",
        )
    )


def _select_parse_state() -> Column:
    return F.expr("if(begins_in_quotes, if_inside, if_outside)")


def _compute_block_start_states(segments: DataFrame) -> DataFrame:
    """Compute `begins_in_quotes` and `records_before_block` for each block.

    A block that ends in the same quote state under both assumptions resets the state to a known
    value. Any other block either preserves or flips it. The windows process only one small row per
    block, or about 8,000 rows for a 1 TB file.
    """
    blocks = segments.groupBy(_BLOCK_KEY).agg(
        *(
            F.max_by(state_col, "piece_no").alias(state_col)
            for state_col in ("if_outside", "if_inside")
        )
    )
    preceding = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens = F.col("if_outside.ends_in_quotes")
    stays_open = F.col("if_inside.ends_in_quotes")
    known_state = F.when(
        opens == stays_open, F.struct(opens.alias("in_quotes"), "flips")
    )
    is_flipped = F.expr("(flips - coalesce(last_fixed.flips, 0)) % 2 = 1")
    begins_in_quotes = F.expr("coalesce(last_fixed.in_quotes, false)") != is_flipped
    records_before = F.sum(_select_parse_state()["records_so_far"]).over(preceding)
    return (
        blocks.withColumn("flips", F.count_if(opens & ~stays_open).over(preceding))
        .withColumn("last_fixed", F.last(known_state, ignorenulls=True).over(preceding))
        .withColumn("begins_in_quotes", begins_in_quotes)
        .withColumn("records_before_block", F.coalesce(records_before, F.lit(0)))
        .select(*_BLOCK_KEY, "begins_in_quotes", "records_before_block")
    )


def _assemble_boundary_chunks(segments: DataFrame) -> DataFrame:
    """Assemble the first chunk of each file and the records that span segments.

    Both are extracted in a single pass, and no other text is shuffled.
    """
    leading_sql = "records_before - 1, substring(text, 1, body_start)"
    first_body_sql = f"0L, if(records_before = 0, {_BODY_SQL}, NULL)"
    trailing_sql = "records_so_far - 1, substring(text, body_end + 1)"
    fragments = segments.selectExpr(
        *_BLOCK_KEY,
        "piece_no",
        f"stack(3, {leading_sql}, {first_body_sql}, {trailing_sql}) AS (first_record_no, part)",
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "piece_no", "part"))
    )["part"]
    text = (
        F.array_join(sorted_fragments.cast("array<string>"), "")
        .cast("binary")
        .alias("text")
    )
    return (
        fragments.where("length(part) > 0").groupBy("file", "first_record_no").agg(text)
    )


def _split_blocks_into_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group each block's lines into segments. Relies on the scan returning lines in order."""
    for (file, block), line_groups in groupby(
        _group_lines_by_block(batches), key=itemgetter(0)
    ):
        states = [_ParseState(ends_in_quotes=False), _ParseState(ends_in_quotes=True)]
        for segment_no, (_, raw_lines) in enumerate(line_groups):
            lines = _Lines.of(raw_lines)
            states = [_scan_segment(lines, prev_state) for prev_state in states]
            text = b"\n".join(raw_lines.to_numpy(zero_copy_only=False)) + b"\n"
            row = (file, block, segment_no, text, *states)
            yield pa.record_batch([[value] for value in row], schema=_SEGMENT_SCHEMA)


def _group_lines_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield `((file, block), lines)` with up to `_LINES_PER_SEGMENT` consecutive lines each."""
    for batch in batches:
        files, blocks, raw_lines = batch.columns
        key_changed = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        starts = {
            *range(0, len(batch), _LINES_PER_SEGMENT),
            *(np.flatnonzero(key_changed) + 1),
        }
        for start, end in pairwise([*sorted(starts), len(batch)]):
            yield (files[start].as_py(), blocks[start].as_py()), raw_lines[start:end]


def _scan_segment(lines: _Lines, prev_state: _ParseState) -> _ParseState:
    in_quotes = [prev_state.ends_in_quotes]
    for opens, stays_open in zip(lines.opens, lines.stays_open):
        in_quotes.append(stays_open if in_quotes[-1] else opens)
    ends_in_quotes = in_quotes.pop()
    record_starts = lines.starts[~(lines.is_empty | in_quotes)].tolist()
    return _ParseState(
        ends_in_quotes=ends_in_quotes,
        records_before=prev_state.records_so_far,
        records_so_far=prev_state.records_so_far + len(record_starts),
        body_start=record_starts[0] if record_starts else lines.size,
        body_end=record_starts[-1] if record_starts and ends_in_quotes else lines.size,
    )
