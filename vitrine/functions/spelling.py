"""Normalised join keys and blocking keys for fuzzy string matching.

Spark has neither Unicode normalisation nor rolling hashes, so these use pandas UDFs.
"""

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Compiled, since pandas may pass string patterns to Arrow, whose character classes are ASCII-only.
_SPACES = re.compile(r"\s+")
_NON_LETTERS = re.compile(r"[\W_]+")


def spelling_key(text: Column | str) -> Column:
    """Normalise `text` to lowercase NFC and collapse each run of whitespace to one space."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return (
            texts.str.normalize("NFC").str.lower().str.replace(_SPACES, " ", regex=True)
        )

    return normalize(text)


def alphanumeric_key(text: Column | str) -> Column:
    """Case-fold `text` and remove accents and non-alphanumeric characters."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return (
            texts.str.normalize("NFKD")
            .str.casefold()
            .str.replace(_NON_LETTERS, "", regex=True)
        )

    return normalize(text)


def deletion_hashes(text: Column | str) -> Column:
    """Hash a non-null `text` and each of its single-character deletions.

    Two strings share a hash if they differ by one insertion, deletion, substitution or adjacent
    transposition. They also do if a character moved further, so verify candidate matches with
    `is_within_one_edit`. Each hash is a sum over (position, character) pairs, so prefix sums
    give all of them in linear time.
    """

    @F.pandas_udf("array<bigint>")
    def compute_hashes(texts: pd.Series) -> pd.Series:
        lengths = texts.str.len().to_numpy()
        ends = np.cumsum(lengths)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        idx = np.arange(len(code_points))
        start = np.repeat(ends - lengths, lengths)
        end = np.repeat(ends, lengths)

        def hash_prefixes(positions: np.ndarray) -> np.ndarray:
            return np.insert(
                np.cumsum(pd.util.hash_array(positions << 21 | code_points)), 0, 0
            )

        prefix = hash_prefixes(idx - start)
        shifted_prefix = hash_prefixes(idx - start - 1)
        deletions = (
            prefix[idx] - prefix[start] + shifted_prefix[end] - shifted_prefix[idx + 1]
        )
        hashes = np.insert(deletions, ends, prefix[ends] - prefix[ends - lengths]).view(
            np.int64
        )
        return pd.Series(np.split(hashes, ends[:-1] + np.arange(1, len(ends))))

    return F.array_distinct(compute_hashes(text))


def is_within_one_edit(left: Column, right: Column) -> Column:
    """Check for at most one insertion, deletion, substitution or adjacent transposition."""
    mismatches = F.zip_with(F.split(left, ""), F.split(right, ""), lambda x, y: x != y)
    mismatch_pos = F.greatest(F.array_position(mismatches, True), F.lit(1)).cast("int")
    transposed = F.overlay(
        left, F.reverse(F.substr(left, mismatch_pos, F.lit(2))), mismatch_pos
    )
    return (F.levenshtein(left, right, 1) >= 0) | (transposed == right)
