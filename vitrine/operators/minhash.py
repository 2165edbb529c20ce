"""Locality-sensitive hashing (LSH) that buckets similar sets by banded MinHash signatures.

See Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_HASHES_PER_BAND = 3
_MIN_BANDS = 16


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets share a bucket when all hashes in any one band match."""

    bands: int
    hashes_per_band: int

    @classmethod
    def choose(
        cls, num_sets: int, threshold: float, miss_rate: float = 0.005
    ) -> "Banding":
        """Choose a banding whose false negative rate at similarity `threshold` is <= `miss_rate`.

        Each extra hash per band makes random collisions about five times rarer. Band size grows
        with the number of sets, keeping false positives per set roughly constant at any scale.
        """
        band_size = max(
            _MIN_HASHES_PER_BAND, math.ceil(math.log(max(num_sets, 1), 5)) - 2
        )
        band_miss_rate = 1 - threshold**band_size
        num_bands = (
            math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate > 0 else 1
        )
        return cls(max(_MIN_BANDS, num_bands), band_size)

    def buckets(self, members: Column | str) -> Column:
        """Return one bucket key per band, given a non-empty array of 64-bit set member hashes."""
        shape = (self.bands, self.hashes_per_band)
        multipliers = (
            np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
        )

        @F.arrow_udf("array<bigint>")
        def band_keys(sets: pa.Array) -> pa.Array:
            hashes = sets.flatten().to_numpy().view(np.uint64)
            sizes = sets.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            keys = np.zeros((shape[0], len(sets)), np.uint64)
            for key, band in zip(keys, multipliers):
                for multiplier in band:
                    key += np.minimum.reduceat(hashes * multiplier, starts)
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * shape[0]
            return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

        return band_keys(members)
