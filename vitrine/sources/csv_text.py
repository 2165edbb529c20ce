"""Parsing of CSV text in Spark tasks.

Spark's CSV source applies one schema to all files and cannot distinguish an absent field from an
empty one. Each supplier file has its own header, and records are validated by field count, so this
module parses regular input with Arrow's CSV reader and falls back to Python's `csv` module.

CSV dialect: text is UTF-8 and lines end in LF or CRLF. A leading byte-order mark (BOM) and empty
lines are ignored. A field that starts with a quote may contain commas, newlines and doubled quotes.
Backslashes, and quotes inside an unquoted field, are treated as literal characters.
"""

import csv
import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.domain import CSV_HEADERS, REQUIRED_FIELDS
from vitrine.sources.csv_records import MISSING_MARKERS

_FIELDS = pa.list_(pa.string())
_RECORDS_PER_PART = 500
_PARTS_PER_BATCH = 16

# Below this size, the startup overhead of Arrow's reader outweighs its speedup.
_ARROW_MIN_BYTES = 32 << 10

# Both readers treat a lone carriage return as a record terminator. For the `csv` module, it is
# temporarily replaced with a surrogate code point, which never appears in decoded text.
_LONE_CR = r"\r(?!\n|\Z)"
_CR_PLACEHOLDER = "\ud800"


class _ParsedRecords(NamedTuple):
    """Records parsed from several chunks. `origins` holds each record's index into `headers`."""

    numbers: np.ndarray
    fields: pa.ListArray
    origins: np.ndarray
    headers: list[list[str]]


def normalize_file_content(content_sql: str) -> Column:
    """Strip a file's leading BOM and ensure a trailing newline, to match text scan output."""
    body_sql = f"if(startswith({content_sql}, X'{BOM_UTF8.hex()}'), substr({content_sql}, 4), {content_sql})"
    return F.expr(
        f"if(endswith({content_sql}, X'0A'), {body_sql}, {body_sql} || X'0A')"
    )


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse `(file, first_record_no, header, text)` into `(file, record_no, header, fields)`.

    `text` holds the bytes of complete records. `header` may be null for the first chunk of a file.
    """

    def build_columns(records: _ParsedRecords) -> dict[str, pa.Array]:
        headers = pa.array(records.headers, _FIELDS)
        return {"header": headers.take(records.origins), "fields": records.fields}

    return _parse(chunks, build_columns, "header array<string>, fields array<string>")


def parse_products(chunks: DataFrame) -> DataFrame:
    """Parse like `parse_chunks`, with a column per product field and missing markers as nulls.

    `is_sound` flags data records with no more fields than their header. `is_complete` flags records
    whose file has all required columns. `header` and `fields` are null when the product columns
    fully represent the record.
    """
    base_ddl = "is_sound boolean, is_complete boolean, header array<string>, fields array<string>"
    return _parse(
        chunks, _flatten, ", ".join([base_ddl, *(f"{f} string" for f in CSV_HEADERS)])
    )


def parse_first_record(text: Column | str) -> Column:
    """Return the fields of the first record in a file's leading text, or an empty array if none."""

    @F.arrow_udf("array<string>")
    def read_headers(texts: pa.Array) -> pa.Array:
        return pa.array([_read_header(text.as_buffer()) for text in texts], _FIELDS)

    return read_headers(text)


def read_records(
    text: bytes, expected_num_fields: int | None
) -> Iterable[pa.ListArray]:
    """Parse `text` into batches of records, trying Arrow first if a field count is given."""
    # Arrow would strip a leading BOM, which is data anywhere but at the start of a file.
    if (
        expected_num_fields
        and not text.startswith(BOM_UTF8)
        and not re.search(_LONE_CR.encode(), text)
    ):
        with suppress(pa.ArrowInvalid):
            records = _parse_with_arrow(text, expected_num_fields)
            starts = range(0, len(records), _RECORDS_PER_PART)
            return [records.slice(start, _RECORDS_PER_PART) for start in starts]
    return (
        pa.array(records, _FIELDS)
        for records in batched(_parse_with_csv_reader(text), _RECORDS_PER_PART)
    )


def _parse(
    chunks: DataFrame,
    build_columns: Callable[[_ParsedRecords], dict[str, pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            headers = [row["header"] or _read_header(row["text"]) for row in rows]
            for parts in batched(_iter_numbered_parts(rows, headers), _PARTS_PER_BATCH):
                chunk_indices, record_nos, fields = zip(*parts, strict=True)
                part_indices = np.repeat(np.arange(len(parts)), list(map(len, fields)))
                part_headers = [headers[chunk_index] for chunk_index in chunk_indices]
                records = _ParsedRecords(
                    np.concatenate(record_nos),
                    pa.concat_arrays(fields),
                    part_indices,
                    part_headers,
                )
                files = batch["file"].take(np.take(chunk_indices, part_indices))
                yield pa.record_batch(
                    {"file": files, "record_no": records.numbers}
                    | build_columns(records)
                )

    file_type = chunks.schema["file"].dataType.simpleString()
    return chunks.mapInArrow(
        parse_batches, f"file {file_type}, record_no bigint, {columns_ddl}"
    )


def _flatten(records: _ParsedRecords) -> dict[str, pa.Array]:
    def map_record_headers(header_fn: Callable[[list[str]], int]) -> np.ndarray:
        return np.array(list(map(header_fn, records.headers)))[records.origins]

    offsets = records.fields.offsets.to_numpy()
    starts = offsets[:-1]
    field_counts = np.diff(offsets)
    is_well_formed = (records.numbers > 0) & (field_counts <= map_record_headers(len))
    is_fully_mapped = is_well_formed & map_record_headers(
        set(CSV_HEADERS.values()).issuperset
    )
    columns = {
        "is_sound": is_well_formed,
        "is_complete": map_record_headers(
            {CSV_HEADERS[field] for field in REQUIRED_FIELDS}.issubset
        ),
        "header": pa.array(records.headers, _FIELDS).take(
            pa.array(records.origins, mask=is_fully_mapped)
        ),
        "fields": records.fields.take(
            pa.array(np.arange(len(field_counts)), mask=is_fully_mapped)
        ),
    }
    cells = records.fields.values
    is_missing = np.asarray(pc.is_in(cells, pa.array(MISSING_MARKERS)))
    for field, name in CSV_HEADERS.items():
        positions = map_record_headers(
            lambda header, name=name: header.index(name) if name in header else -1
        )
        is_absent = (positions < 0) | (positions >= field_counts)
        cell_indices = np.where(is_absent, 0, starts + positions)
        columns[field] = cells.take(
            pa.array(cell_indices, mask=is_absent | is_missing[cell_indices])
        )
    return columns


def _iter_numbered_parts(
    chunks: list[dict], headers: list[list[str]]
) -> Iterator[tuple[int, np.ndarray, pa.ListArray]]:
    """Yield the chunk index, file-relative record numbers and fields of each parsed part."""
    for chunk_index, chunk in enumerate(chunks):
        record_no = chunk["first_record_no"]
        text = chunk["text"] or b""
        num_fields = (
            len(headers[chunk_index]) if len(text) >= _ARROW_MIN_BYTES else None
        )
        for fields in read_records(text, num_fields):
            yield chunk_index, np.arange(record_no, record_no + len(fields)), fields
            record_no += len(fields)


def _read_header(text: bytes | pa.Buffer | None) -> list[str]:
    """Return the first record without parsing the rest of the text."""
    return next(_parse_line_by_line(_decode_lines(text or b"")), [])


def _parse_with_arrow(text: bytes, num_fields: int) -> pa.ListArray:
    """Parse `text` with Arrow's CSV reader.

    Raises `ArrowInvalid` unless the text is valid UTF-8 and every record has `num_fields` fields.
    """
    types = {str(index): pa.string() for index in range(num_fields)}
    single_block_size = len(text) + 1
    table = arrow_csv.read_csv(
        pa.BufferReader(text),
        arrow_csv.ReadOptions(
            column_names=list(types), block_size=single_block_size, use_threads=False
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types=types),
    )
    cells = pa.concat_arrays([column.combine_chunks() for column in table.columns])
    row_major_indices = np.arange(len(cells)).reshape(num_fields, len(table)).T.ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(table) + 1) * num_fields, cells.take(row_major_indices)
    )


def _parse_with_csv_reader(text: bytes) -> Iterator[list[str]]:
    if re.search(_LONE_CR.encode(), text):
        return _parse_line_by_line(_decode_lines(text))
    return filter(None, csv.reader(_decode_lines(text)))


def _parse_line_by_line(lines: Iterable[str]) -> Iterator[list[str]]:
    records = csv.reader(re.sub(_LONE_CR, _CR_PLACEHOLDER, line) for line in lines)
    return (
        [field.replace(_CR_PLACEHOLDER, "\r") for field in fields]
        for fields in records
        if fields
    )


def _decode_lines(text: bytes | pa.Buffer) -> Iterable[str]:
    csv.field_size_limit(sys.maxsize)
    return io.TextIOWrapper(
        pa.BufferReader(text), "utf-8", errors="replace", newline="\n"
    )
