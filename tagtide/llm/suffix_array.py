"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for the text within a single task.

Only suffixes that start at a *covered* position, about one in seven, are ranked in advance. For any two positions,
some shift smaller than ``PERIOD`` makes both covered. Two suffixes that share their first ``PERIOD`` bytes can
therefore be compared with two rank lookups, regardless of the length of their common prefix. This allows sorting one
bucket at a time without holding the full suffix array in memory.
"""

from collections.abc import Iterator

import numpy as np

from tagtide.llm.arrays import lengths_to_offsets, slice_by_size, windows

PERIOD = 64
# A minimum difference cover: every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_IS_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# The smallest shift that makes two positions both covered, indexed by their residues modulo PERIOD.
_STEPS_TO_COVER = (_IS_COVERED[:, None, :] & _IS_COVERED[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_KEY_BYTES = 5


class _PartialOrder:
    """Suffixes sorted except within groups of ties. ``opens[i]`` is true if a group starts at index ``i``."""

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray) -> None:
        sort_indices = np.argsort(keys)
        self.suffixes = suffixes[sort_indices]
        self.opens = np.ones(len(suffixes) + 1, bool)
        self.opens[1:-1] = np.diff(keys[sort_indices]) != 0

    def tied(self, indices: np.ndarray | None = None) -> np.ndarray:
        """Filter ``indices`` (all by default) to those in groups with more than one member."""
        if indices is None:
            return np.flatnonzero(~(self.opens[:-1] & self.opens[1:]))
        return indices[~(self.opens[indices] & self.opens[indices + 1])]

    def groups(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each group in ``indices``, which must contain only complete groups."""
        starts = np.flatnonzero(self.opens[indices])
        return starts, np.diff(starts, append=len(indices))

    def refine(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Split the groups at ``indices`` by keys of at most five bytes and return the indices that are still tied."""
        keys = (
            np.cumsum(self.opens[indices], dtype=np.uint64) << 8 * _KEY_BYTES
        ) | keys.astype(np.uint64)
        sort_indices = np.argsort(keys)
        self.suffixes[indices] = self.suffixes[indices[sort_indices]]
        self.opens[indices[1:]] = np.diff(keys[sort_indices]) != 0
        return self.tied(indices)


class SuffixSorter:
    """Sorts any subset of the suffixes of a text of up to 32 MiB. Suffixes are identified by start position."""

    def __init__(self, text: np.ndarray) -> None:
        self._size = len(text)
        self._eights = windows(text, ">u8")
        self._heads = windows(text, f"S{PERIOD}")
        self._ranks = np.zeros(
            (self._size // PERIOD + 1) * len(DIFFERENCE_COVER), np.int32
        )
        self._rank_covered_suffixes()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in buckets. Suffixes with the same two-byte prefix share a bucket."""
        prefixes = (self._eights[suffixes] >> 48).astype(np.uint16)
        grouped = suffixes[np.argsort(prefixes, kind="stable")]
        counts = np.bincount(prefixes)
        bounds = lengths_to_offsets(counts)
        for bucket in slice_by_size(counts, bucket_size):
            order = self._order_by_heads(
                grouped[bounds[bucket.start] : bounds[bucket.stop]]
            )
            yield self._resolve_long_ties(order)

    def _order_by_heads(self, suffixes: np.ndarray) -> _PartialOrder:
        """Radix sort until the suffixes in each group share their first ``PERIOD`` bytes."""
        order = _PartialOrder(suffixes, self._eights[suffixes].astype(np.uint64))
        indices, depth = order.tied(), 8
        while len(indices):
            prefixes = self._heads[order.suffixes[indices]]
            differs = (
                np.append(False, prefixes[1:] != prefixes[:-1]) & ~order.opens[indices]
            )
            starts, sizes = order.groups(indices)
            indices = indices[np.repeat(np.logical_or.reduceat(differs, starts), sizes)]
            positions = order.suffixes[indices] + depth
            keys = (
                self._eights[np.minimum(positions, self._size - 1)]
                >> 8 * (8 - _KEY_BYTES)
            ) * (positions < self._size)
            indices = order.refine(indices, keys)
            depth = depth + _KEY_BYTES
        return order

    def _rank_covered_suffixes(self) -> None:
        """Rank the covered suffixes by prefix doubling. Steps are multiples of ``PERIOD``, so positions stay covered."""
        covered = np.add.outer(
            np.arange(0, self._size, PERIOD), DIFFERENCE_COVER
        ).ravel()
        order = self._order_by_heads(covered[covered < self._size])
        changed = np.arange(len(order.suffixes))
        tied = order.tied()
        step = PERIOD
        while len(changed):
            starts, sizes = order.groups(changed)
            self._ranks[_sample_index(order.suffixes[changed])] = np.repeat(
                changed[starts], sizes
            )
            changed = tied
            tied = order.refine(tied, self._rank_at(order.suffixes[tied] + step) + step)
            step *= 2

    def _resolve_long_ties(self, order: _PartialOrder) -> np.ndarray:
        """Quicksort all tied groups at once, comparing each suffix with its group's pivot using the sample ranks."""
        indices = order.tied()
        rng = np.random.default_rng(0)
        while len(indices):
            suffixes = order.suffixes[indices]
            starts, sizes = order.groups(indices)
            pivots = np.repeat(
                suffixes[starts + (sizes * rng.random()).astype(np.int64)], sizes
            )
            steps = _STEPS_TO_COVER[suffixes & PERIOD - 1, pivots & PERIOD - 1]
            comparisons = np.sign(
                self._rank_at(suffixes + steps) - self._rank_at(pivots + steps)
            )
            indices = order.refine(indices, comparisons + 1)
        return order.suffixes

    def _rank_at(self, covered: np.ndarray) -> np.ndarray:
        """Look up the ranks of covered positions.

        Ranks past the end of the text are negative and decreasing, so a suffix sorts before any it is a prefix of.
        """
        ranks = self._ranks.take(_sample_index(covered), mode="clip")
        return np.where(covered < self._size, ranks, self._size - 1 - covered)


def _sample_index(covered: np.ndarray) -> np.ndarray:
    return (
        covered // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[covered & PERIOD - 1]
    )
