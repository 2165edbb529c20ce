"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vitrine.llm.documents import select_columns
from vitrine.llm.texts import (
    Words,
    sizes_to_offsets,
    byte_strings,
    segment_positions,
    iter_text_chunks,
    utf8_bytes,
)

TOKEN = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Maximum size of each cache. Frequent words appear early, so entries are never evicted.
_CACHE_BYTES = 24 << 20
_TRAILING_PUNCTUATION = ".,;:!?"

# Detects tokenizers that are whitespace-sensitive or handle letters differently by context.
_PROBE_TEXT = (
    " It's of the  Two,\tthree...\n\n4 56\r\n\v\f. . ÉtÉ! Straße?! camelCase; ΟΔΟΣ: Ёж."
)


def tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the TOKENIZER_DIR directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, seq_len: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split into pieces of at most `seq_len` tokens.

    Each piece has `doc_id`, its index `piece`, its `start` offset in the document, its `length`,
    and its `ids` as little-endian uint32 values. Only the last piece may be shorter than `seq_len`.
    A null or empty text yields just `eos_id`. Every row produces its own pieces, including
    duplicate rows and rows with null ids. Other columns are not read.

    `tokenizer_file` uses the `tokenizers` library format and is read only on the driver.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_bc.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_chunks(batch["text"]):
                token_ids, offsets = encoder.encode(texts)
                token_counts = np.diff(offsets) + 1
                text_indices, piece_indices = segment_positions(
                    -(-token_counts // seq_len)
                )
                lengths = np.minimum(
                    token_counts[text_indices] - piece_indices * seq_len, seq_len
                )
                with_eos = np.insert(token_ids, offsets[1:], eos_id)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(text_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * seq_len,
                        "length": lengths,
                        "ids": byte_strings(
                            with_eos, sizes_to_offsets(lengths) * TOKEN.itemsize
                        ),
                    }
                )
                doc_ids = doc_ids[len(texts) :]
                # Arrow's allocator would otherwise retain the buffers freed as the caches grow.
                pa.default_memory_pool().release_unused()

    return select_columns(docs, "doc_id", "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )


class Encoder:
    """Tokenizes without adding special tokens, caching per word if that gives identical output."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = _WordEncoder(self._tokenizer)
        probe = " ".join(
            [
                _PROBE_TEXT,
                *map(str, self._tokenizer.get_added_tokens_decoder().values()),
            ]
        )
        wordwise_ids = b"".join(self._word_ids(pa.array(probe.split())).to_pylist())
        self.is_wordwise = wordwise_ids == _encode(self._tokenizer, probe)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text."""
        if not self.is_wordwise:
            encoded = [_encode(self._tokenizer, text) for text in texts.to_pylist()]
            data, offsets = utf8_bytes(pa.array(encoded, pa.binary()))
            return data.view(TOKEN), offsets // TOKEN.itemsize
        words = Words(texts)
        data, offsets = utf8_bytes(self._word_ids(words.distinct).take(words.codes))
        return data.view(TOKEN), offsets[words.bounds] // TOKEN.itemsize


class _WordEncoder:
    """Encodes individual words as token ids.

    Normalization and pre-tokenization take two thirds of tokenization time. A sequence of letters
    forms one pre-token and can be normalized by character lookup, so it skips both steps and is
    passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenize = tokenizer.model.tokenize
        char_map = dict(_letter_spellings(tokenizer))
        self._letters = "".join(map(chr, char_map))
        self._is_caseless = ascii_uppercase.translate(
            char_map
        ) == ascii_lowercase.translate(char_map)
        self._of_runs = ArrowCache(
            lambda word: _to_bytes([t.id for t in tokenize(word.translate(char_map))])
        )
        self._of_others = ArrowCache(partial(_encode, tokenizer))

    def __call__(self, words: pa.StringArray) -> pa.BinaryArray:
        suffixes = pc.utf8_ltrim(words, self._letters)
        use_fast_path = pc.equal(pc.ascii_ltrim(suffixes, _TRAILING_PUNCTUATION), "")
        alpha_words = pc.if_else(
            use_fast_path, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), ""
        )
        return pc.binary_join_element_wise(
            self._of_runs(
                pc.ascii_lower(alpha_words) if self._is_caseless else alpha_words
            ),
            self._of_others(pc.if_else(use_fast_path, suffixes, words)),
            b"",
        )


class ArrowCache:
    """Applies `func` to each text and memoizes the results, up to `max_bytes`.

    Entries are stored in Arrow arrays, which use a fraction of the memory of a dict.
    """

    def __init__(self, func: Callable[[str], bytes], max_bytes: int = _CACHE_BYTES):
        self._function = func
        self._max_bytes = max_bytes
        self._texts = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    def __call__(self, texts: pa.StringArray) -> pa.BinaryArray:
        encoded = texts.dictionary_encode()
        hits = pc.index_in(self._texts, encoded.dictionary)
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        is_miss = result_indices < 0
        misses = encoded.dictionary.filter(is_miss)
        result_indices[is_miss] = len(self._texts) + np.arange(len(misses))
        computed = pa.array(
            map(self._function, misses.to_numpy(zero_copy_only=False)), pa.binary()
        )
        results = pa.concat_arrays([self._results, computed])
        if self._texts.nbytes + misses.nbytes + results.nbytes <= self._max_bytes:
            self._texts, self._results = (
                pa.concat_arrays([self._texts, misses]),
                results,
            )
        return results.take(result_indices[encoded.indices.to_numpy()])


def _letter_spellings(tokenizer: Tokenizer) -> Iterator[tuple[int, str]]:
    """Yield (code point, normalized form) pairs for Latin, Greek and Cyrillic letters.

    Letters that cause the pre-tokenizer to split a word are skipped.
    """
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return
    for letter in filter(str.isalpha, map(chr, range(0x530))):
        normalized = tokenizer.normalizer.normalize_str(f"x{letter}x")
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if len(pre_tokens) == 1:
            yield ord(letter), pre_tokens[0][0][1:-1]


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _to_bytes(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
