"""A wavelet tree for rank queries: counting a symbol in any prefix of a compressed sequence."""

import numpy as np

from vitrine.llm.texts import sizes_to_offsets


class BitVector:
    """A packed bit vector with a precomputed rank at the start of each 64-bit block."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._blocks)).astype(
            np.uint32
        )
        self.nbytes = self._blocks.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_indices = positions >> 6
        low_masks = ((1 << (positions & 63)) - 1).view(np.uint64)
        ranks = self._ones_before.take(block_indices) + np.bitwise_count(
            self._blocks.take(block_indices) & low_masks
        )
        return ranks.astype(np.int64)


class WaveletTree:
    """A wavelet tree in which each node splits its symbol range at the frequency-weighted median.

    Frequent symbols therefore get short paths, and the tree needs at most two bits per symbol more
    than the entropy of the sequence. The sequence must contain every symbol from 0 to its maximum.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(sequence, minlength=2))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits, splits, sizes, children = [], [], [], []
        while len(low):
            median = np.searchsorted(
                self.smaller, (self.smaller[low] + self.smaller[high]) // 2
            )
            splits.append(np.clip(median, low + 1, high - 1))
            sizes.append(self.smaller[high] - self.smaller[low])
            bits.append(sequence >= np.repeat(splits[-1], sizes[-1]))

            # The next level lists all left children, then all right children, excluding leaves.
            sequence = np.concatenate(
                [sequence.compress(~bits[-1]), sequence.compress(bits[-1])]
            )
            low = np.append(low, splits[-1])
            high = np.append(splits[-1], high)
            is_internal = high - low > 1
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            node_ids = sum(map(len, splits)) + np.cumsum(is_internal) - 1
            children.append(np.where(is_internal, node_ids, 0).reshape(2, -1).T)
            low, high = low[is_internal], high[is_internal]

        self.bits = BitVector(np.concatenate(bits))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children).ravel()
        self._starts = sizes_to_offsets(np.concatenate(sizes))
        self._ones_before = self.bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each position in its column of `positions`."""
        ranks = np.empty_like(positions)
        pending = np.arange(len(symbols))
        nodes = np.zeros_like(pending)
        while len(pending):
            goes_right = symbols >= self._splits.take(nodes)
            num_ones = self.bits.rank(
                positions + self._starts.take(nodes)
            ) - self._ones_before.take(nodes)
            positions = np.where(goes_right, num_ones, positions - num_ones)
            nodes = self._children.take(2 * nodes + goes_right)
            if not nodes.all():
                finished = np.flatnonzero(nodes == 0)
                active = np.flatnonzero(nodes)
                ranks[:, pending[finished]] = positions.take(finished, axis=1)
                pending = pending[active]
                symbols = symbols[active]
                nodes = nodes[active]
                positions = positions.take(active, axis=1)
        return ranks
