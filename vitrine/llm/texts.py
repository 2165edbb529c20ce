"""Byte- and word-level text utilities for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace only.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
_CHUNK_BYTES = 2 << 20

# The default batch limit is 64 MiB, and a task holds several copies of each batch off-heap.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES * 7 // 8)
}


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The setting must persist after this call because Spark reads it at execution time.
    """
    for key, value in SMALL_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield consecutive chunks of about 2 MiB, never splitting a text. Nulls become empty texts."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end].cast(pa.string()).fill_null("")


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply `func` to chunks of `text_col` in an Arrow UDF, producing a `return_type` column."""

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch))

    # Mark as nondeterministic so the optimizer does not inline the UDF into filters and rerun it.
    return map_batches.asNondeterministic()(text_col)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment id and position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def utf8_bytes(texts: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets delimiting each text."""
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting `data` at byte `offsets`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def xxh64(texts: pa.StringArray, seed: int = 42) -> np.ndarray:
    """Return the unsigned XXH64 of each text's UTF-8 bytes. The default seed matches Spark's."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(texts)
    )


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode `values` as consecutive integer codes starting at 0."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


class Words:
    """The words of a batch of texts, flattened into `all` with per-text offsets in `bounds`."""

    def __init__(self, texts: pa.StringArray):
        split_texts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(split_texts.values).to_numpy() > 0
        self.all: pa.StringArray = split_texts.values.filter(is_word)
        self.bounds = sizes_to_offsets(is_word)[split_texts.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.all)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.all.dictionary_encode()

    @property
    def distinct(self) -> pa.StringArray:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start indices in `all` of the `length`-word windows that fit in one text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.bounds[1:][self.owners]
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` for each text."""
        return segment_sums(values, self.bounds)
