"""FM-index over one shard of passages, used to compute matching statistics for query texts.

The index stores the Burrows-Wheeler transform in a wavelet tree; it retains neither the text nor
its suffix array. Matching statistics are computed by backward search, falling back to the enclosing
longest common prefix (LCP) interval when a match cannot be extended (Ohlebusch, Gog and Kuegel,
"Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes", 2010).
The search is vectorized across query texts.
"""

import numpy as np

from vitrine.llm.wavelet import WaveletTree


class FMIndex:
    """FM-index over concatenated passages.

    `symbols` holds dense ids starting at 1, `offsets` holds the passage boundaries, and `owner_ids`
    identifies the owner of each passage.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray):
        text = np.insert(symbols, offsets[1:], 0).astype(np.int32)
        suffix_array, lcp = _build_suffix_array(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._all_rows = np.array([[0], [len(text)]])
        self._common = lcp.astype(np.min_scalar_type(lcp.max()))
        self._enclosing = _enclosing_intervals(self._common)
        self._owners, owner_ranks = np.unique(owner_ids, return_inverse=True)
        self._seniority = _RangeMinimum(
            np.repeat(owner_ranks, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        query_ids: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier passage from each query position.

        A passage is earlier if its owner id is less than the query id. Each query is scanned
        backwards until a match of length `threshold` is no longer possible; the remaining positions
        are left at 0.
        """
        statistics = np.zeros(len(symbols), np.int64)
        limits = np.searchsorted(self._owners, query_ids)
        starts, cursors = offsets[:-1], offsets[1:]
        lengths = np.zeros(len(query_ids), np.int64)
        intervals = np.repeat(self._all_rows, len(query_ids), axis=1)
        while (
            active := (cursors > starts) & (cursors - starts + lengths >= threshold)
        ).any():
            starts, cursors, lengths, limits = (
                a[active] for a in (starts, cursors, lengths, limits)
            )
            intervals = intervals.compress(active, axis=1)

            symbol = symbols[cursors - 1]
            extended = self.transform.smaller[symbol] + self.transform.rank(
                symbol, intervals
            )
            can_extend = self._seniority.has_below(extended, limits)
            must_shorten = ~can_extend & (lengths > 0)
            intervals = np.where(can_extend, extended, intervals)
            lengths += can_extend
            intervals[:, must_shorten], lengths[must_shorten] = self._widen(
                intervals[:, must_shorten]
            )
            cursors -= ~must_shorten
            statistics[cursors[can_extend]] = lengths[can_extend]
        return statistics

    def _widen(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each match, and its prefix length.

        The parent represents the longest prefix that occurs more often than the match itself.
        """
        boundary = np.where(
            self._common[intervals[0]] >= self._common[intervals[1]], *intervals
        )
        lengths = self._common[boundary]
        return (
            np.where(lengths > 0, self._enclosing[:, boundary], self._all_rows),
            lengths,
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP at each row boundary.

    Each 0 terminates a passage and sorts as a unique symbol, so comparisons never cross passages.
    """
    terminator_counts = np.cumsum(text == 0)
    ranks = np.where(text == 0, terminator_counts, terminator_counts[-1] + text)
    suffixes = np.argsort(ranks)
    levels = []
    while ranks[suffixes[-1]] < len(text):
        keys = (ranks * (len(text) + 1) + np.roll(ranks, -(1 << len(levels))))[suffixes]
        levels.append(ranks.astype(np.int32))
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        ranks[suffixes] = np.cumsum(np.diff(keys[order], prepend=0) > 0)

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        lcp += (ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, np.pad(lcp, 1)


def _enclosing_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the indices of the previous and next smaller values for each nonzero LCP entry."""
    next_smaller = len(lcp) - 1 - _previous_smaller(lcp[::-1])[::-1]
    return np.stack([_previous_smaller(lcp), next_smaller]).astype(np.int32)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    previous = np.arange(len(values)) - 1
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class _RangeMinimum:
    """Range minimum query structure that stores the minima of aligned power-of-two blocks."""

    def __init__(self, values: np.ndarray):
        self._levels = [values.astype(np.min_scalar_type(values.max()))]
        while len(level := self._levels[-1]) > 1:
            self._levels.append(np.minimum(level[:-1:2], level[1::2]))

    def has_below(self, ranges: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return whether each range contains a value below its limit."""
        found = np.zeros(len(limits), bool)
        pending, (low, high) = np.arange(len(limits)), ranges
        for level in self._levels:
            if not len(active := np.flatnonzero((low < high) & ~found[pending])):
                break
            pending = pending[active]
            low = low[active]
            high = high[active]
            found[pending] = np.minimum(level[low], level[high - 1]) < limits[pending]
            low, high = (low + 1) // 2, high // 2
        return found
