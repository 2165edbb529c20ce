"""A task-local Jaccard similarity join that processes candidate pairs in bounded batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bounds are relaxed by this amount so that rounding errors cannot prune a matching pair.
ROUNDING_TOLERANCE = 1e-6

_BATCH = 1 << 17
_BITMAP_WORDS = 16

# Indexing a set under one more member costs about as much as checking this many candidate pairs.
_PAIRS_PER_ENTRY = 4


class _PrefixGroups(NamedTuple):
    """Index entries for sets, in `groups` with a common prefix whose last member is at `places`.

    An entry's candidates are the next `nb_partners` entries. `passed` is its last skipped member.
    """

    owners: np.ndarray
    places: np.ndarray
    passed: np.ndarray
    parents: np.ndarray
    groups: np.ndarray
    nb_partners: np.ndarray


class SetTile:
    """A tile of sets, each with an `id`, a full `size` and the `members` it may share with others.

    `members` must be sorted and positive. If the tile contains two values of `part`, only sets from
    different parts are paired.
    """

    def __init__(self, sets: pa.Table, threshold: float):
        sets = sets.sort_by([("size", "ascending"), ("id", "ascending")])
        member_lists = sets["members"].combine_chunks()
        self.threshold = threshold
        self.ids, self.sizes, parts = (
            sets[name].to_numpy() for name in ("id", "size", "part")
        )
        self.sides = parts if parts.min() < parts.max() else self.ids
        self.members = member_lists.flatten().to_numpy().astype(np.int32)
        self.lengths = member_lists.value_lengths().to_numpy()
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.fewest_shared = np.ceil(
            self.sizes * threshold - ROUNDING_TOLERANCE
        ).astype(np.int64)

        set_indices = np.repeat(np.arange(len(sets)), self.lengths)
        self.holdings = set_indices << 32 | self.members
        self.bitmaps = np.zeros((len(sets), _BITMAP_WORDS), np.uint64)
        word_indices = set_indices * _BITMAP_WORDS + (self.members >> 6) % _BITMAP_WORDS
        np.bitwise_xor.at(
            self.bitmaps.ravel(),
            word_indices,
            1 << (self.members & 63).astype(np.uint64),
        )
        self.short_bitmaps = np.bitwise_xor.reduce(self.bitmaps, axis=1, keepdims=True)

    def similar_pairs(self, can_start_prefix: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of similar (`id`, `other`) pairs.

        Includes at least all similar pairs whose first common member is set in `can_start_prefix`.
        """
        positions = np.flatnonzero(can_start_prefix)
        set_indices = self.holdings[positions] >> 32
        in_prefix = (
            self.ends[set_indices] - positions >= self.fewest_shared[set_indices]
        )
        set_indices = set_indices[in_prefix]
        positions = positions[in_prefix]
        last_skipped = np.where(
            positions > self.starts[set_indices],
            self.members[positions - 1],
            -set_indices,
        )
        prefix_groups = self._line_up(
            set_indices, positions, last_skipped, np.zeros_like(set_indices), 0
        )
        for left, right in self._meetings(prefix_groups, 0):
            left, right = self._verify(left, right)
            if len(left):
                yield pa.record_batch({"id": self.ids[left], "other": self.ids[right]})

    def _line_up(
        self,
        set_indices: np.ndarray,
        positions: np.ndarray,
        last_skipped: np.ndarray,
        parents: np.ndarray,
        depth: int,
    ) -> _PrefixGroups:
        """Split each parent group by the member at `positions`, grouping exhausted sets together."""
        members = np.where(
            positions < self.ends[set_indices],
            self.members.take(positions, mode="clip"),
            0,
        )
        keys = parents << 32 | members
        order = np.argsort(keys, kind="stable")
        set_indices = set_indices[order]
        positions = positions[order]
        groups = np.cumsum(np.diff(keys[order], prepend=-1) != 0) - 1

        max_overlap = depth + self.ends[set_indices] - positions
        max_size = (
            max_overlap
            + max_overlap / self.threshold
            - self.sizes[set_indices]
            + ROUNDING_TOLERANCE
        )
        first_oversized = np.searchsorted(self.sizes, max_size, "right")
        stops = np.searchsorted(
            groups << 32 | set_indices, groups << 32 | first_oversized
        )
        num_candidates = np.maximum(stops - np.arange(len(stops)) - 1, 0)
        return _PrefixGroups(
            set_indices,
            positions,
            last_skipped[order],
            parents[order],
            groups,
            num_candidates,
        )

    def _meetings(
        self, prefix_groups: _PrefixGroups, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each group's candidate pairs, extending its prefix if that prunes over half."""
        set_indices, positions, last_skipped, _, groups, num_candidates = prefix_groups
        num_pairs = np.bincount(groups, num_candidates)
        overlap_needed = np.maximum(self.fewest_shared[set_indices] - depth - 1, 0)
        num_extensions = self.ends[set_indices] - positions - overlap_needed
        should_try_split = num_pairs > _PAIRS_PER_ENTRY * np.bincount(
            groups, num_extensions
        )
        is_split = np.zeros_like(should_try_split)
        for entries, offsets in _steps(
            num_extensions * should_try_split[groups], groups
        ):
            prev_positions = positions[entries] + offsets
            skipped = np.where(
                offsets > 0, self.members[prev_positions], last_skipped[entries]
            )
            subgroups = self._line_up(
                set_indices[entries],
                prev_positions + 1,
                skipped,
                groups[entries],
                depth + 1,
            )
            is_halved = (
                2
                * np.bincount(subgroups.parents, subgroups.nb_partners, len(num_pairs))
                < num_pairs
            )
            is_split[subgroups.parents] = is_halved[subgroups.parents]
            subgroups = subgroups._replace(
                nb_partners=subgroups.nb_partners * is_halved[subgroups.parents]
            )
            yield from self._meetings(subgroups, depth + 1)

        for entries, offsets in _steps(num_candidates * ~is_split[groups]):
            candidates = entries + offsets + 1
            # Avoid duplicates: two sets that skipped the same member are also paired in its group.
            is_new = last_skipped[entries] != last_skipped[candidates]
            yield set_indices[entries[is_new]], set_indices[candidates[is_new]]

    def _verify(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Bitmap filter: each differing bit implies a member that is in only one of the two sets.
        for bitmaps in (self.short_bitmaps, self.bitmaps):
            differing_bits = bitmaps.take(left, axis=0) ^ bitmaps.take(right, axis=0)
            hamming_distance = np.bitwise_count(differing_bits).sum(
                axis=1, dtype=np.int32
            )
            max_overlap = (
                self.lengths[left] + self.lengths[right] - hamming_distance
            ) // 2
            left, right = self._similar(left, right, max_overlap)

        pairs = np.unique((right << 32 | left)[self.sides[left] != self.sides[right]])
        right, left = np.divmod(pairs, 1 << 32)
        overlap = np.zeros_like(pairs)
        for pair_indices, offsets in _steps(self.lengths[left]):
            probe_keys = (
                right[pair_indices] << 32
                | self.members[self.starts[left[pair_indices]] + offsets]
            )
            found_keys = self.holdings.take(
                np.searchsorted(self.holdings, probe_keys), mode="clip"
            )
            overlap += np.bincount(
                pair_indices[found_keys == probe_keys], minlength=len(pairs)
            )
        return self._similar(left, right, overlap)

    def _similar(
        self, left: np.ndarray, right: np.ndarray, overlap: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_similar = (
            overlap / (self.sizes[left] + self.sizes[right] - overlap) >= self.threshold
        )
        return left[is_similar], right[is_similar]


def _steps(
    counts: np.ndarray, groups: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each index with each offset below its count. Batches never split sorted `groups`."""
    starts = np.cumsum(counts) - counts
    boundaries = (
        np.searchsorted(starts, np.arange(0, counts.sum(), _BATCH), "right") - 1
    )
    if groups is not None:
        boundaries = np.searchsorted(groups, groups[boundaries])
    for start, stop in pairwise([*np.unique(boundaries), len(counts)]):
        indices = np.repeat(np.arange(start, stop), counts[start:stop])
        yield indices, starts[start] + np.arange(len(indices)) - starts[indices]
