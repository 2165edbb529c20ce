"""Per-text counts used by the quality rules. Each signal is computed lazily."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.texts import Words, dense_codes, segment_sums, utf8_bytes

# Characters that are rare in prose but common in markup, tables and spam.
SYMBOLS = b"#*$%&|<>"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def count_words(texts: pa.StringArray) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    is_space = _is_space(data)
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return segment_sums(is_boundary[:-1] & ~is_space, offsets)


def count_word_chars(texts: pa.StringArray) -> np.ndarray:
    """Count the code points in each text, excluding ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    return pc.utf8_length(texts).to_numpy() - segment_sums(_is_space(data), offsets)


def count_symbols(texts: pa.StringArray) -> np.ndarray:
    """Count the `SYMBOLS` characters in each text."""
    data, offsets = utf8_bytes(texts)
    return segment_sums(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
    )


def count_capitals(texts: pa.StringArray) -> np.ndarray:
    """Count the uppercase ASCII letters in each text."""
    data, offsets = utf8_bytes(texts)
    return segment_sums((data >= ord("A")) & (data <= ord("Z")), offsets)


def count_letter_words(texts: pa.StringArray) -> np.ndarray:
    """Count the words in each text that contain at least one Unicode letter."""
    words = Words(texts)
    data, offsets = utf8_bytes(words.all)
    # Fast path: most words start with an ASCII letter and can skip the regex.
    first_bytes = data[offsets[:-1]] | 0x20
    has_letter = (first_bytes >= ord("a")) & (first_bytes <= ord("z"))
    regex_matches = pc.match_substring_regex(words.all.filter(~has_letter), r"\pL")
    has_letter[~has_letter] = regex_matches.to_numpy(zero_copy_only=False)
    return words.sum_per_text(has_letter)


def _lines_with_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "")
    return (
        lines.values.filter(has_word),
        lines.value_parent_indices().filter(has_word).to_numpy(),
    )


def count_lines(texts: pa.StringArray) -> np.ndarray:
    """Count the non-blank lines in each text."""
    return np.bincount(_lines_with_words(texts)[1], minlength=len(texts))


def count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines, text_indices = _lines_with_words(texts)
    keys = np.sort(dense_codes(lines) * len(texts) + text_indices)
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] % len(texts), minlength=len(texts)
    )


def _find_repeat_candidates(words: Words, ngram_size: int) -> np.ndarray:
    """Return the start indices of n-grams whose hash repeats within a text.

    Every repeated n-gram is included, but hash collisions may add false positives.
    """
    starts = words.window_starts(ngram_size)
    hashes = words.owners[starts].astype(np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * _MULTIPLIER + words.codes[starts + offset].view(np.uint64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    return starts[pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)]


def count_repeat_words(texts: pa.StringArray) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text, including first occurrences."""
    words = Words(texts)
    starts = _find_repeat_candidates(words, 3)
    trigram_ids = words.owners[starts]
    for offset in range(3):
        trigram_ids = dense_codes(
            trigram_ids * len(words.distinct) + words.codes[starts + offset]
        )
    is_covered = np.zeros(len(words), bool)
    is_covered[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return words.sum_per_text(is_covered)


SIGNALS: dict[str, Callable[[pa.StringArray], np.ndarray]] = {
    "n_words": count_words,
    "word_chars": count_word_chars,
    "n_symbols": count_symbols,
    "n_capitals": count_capitals,
    "n_letter_words": count_letter_words,
    "n_lines": count_lines,
    "n_dup_lines": count_duplicate_lines,
    "n_repeat_words": count_repeat_words,
}


class Signals:
    """Lazily computed, cached `SIGNALS` for a batch of `texts`, looked up by name."""

    def __init__(
        self, texts: pa.StringArray, cache: dict[str, np.ndarray] | None = None
    ):
        self.texts = texts
        self._known = cache or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = SIGNALS[name](self.texts)
        return self._known[name]

    def where(self, mask: np.ndarray) -> "Signals":
        """Return the signals for the texts selected by `mask`, preserving cached values."""
        cache = {name: values[mask] for name, values in self._known.items()}
        return Signals(self.texts.filter(mask), cache)
