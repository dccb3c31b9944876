"""Blockwise suffix sorting with a difference cover.

Only a sample of the suffixes is ranked up front. For any two positions, some small common offset
moves both into the sample, so suffixes with a long common prefix can be compared with two rank
lookups. The remaining suffixes are then sorted one bounded bucket at a time (Kärkkäinen, "Fast
BWT in small space by blockwise suffix sorting", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from revmill.llm.arrays import run_start_mask, run_starts_and_lengths, mix_hash64

# A perfect difference cover: every residue modulo the period is the difference of two members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
# Length of the prefix that is compared directly. Must be at least one period.
DIRECT_COMPARE_BYTES = 32

IS_SAMPLED = np.isin(np.arange(PERIOD), COVER)
SAMPLES_BEFORE = np.cumsum(IS_SAMPLED) - 1
# For each pair of residues, the smallest offset that moves both into the cover.
_REACHES_SAMPLE = IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
COMMON_SAMPLE_OFFSET = (_REACHES_SAMPLE[:, None] & _REACHES_SAMPLE[None, :]).argmax(
    axis=2
)


class _SortState:
    """State of a multi-pass sort. ``tied`` holds the indices of items still tied with a neighbour."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items.astype(np.int64)
        self.tied = np.arange(len(items))
        self.tie_start = np.zeros(len(items), np.int64)

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied items by ``keys``, which has one key per index in ``tied``."""
        tied = self.tied
        group_ids = np.cumsum(run_start_mask(self.tie_start[tied]))
        is_unsorted = np.zeros(len(tied) + 1, bool)
        is_unsorted[
            group_ids[1:][(keys[1:] < keys[:-1]) & (group_ids[1:] == group_ids[:-1])]
        ] = True
        to_sort = np.flatnonzero(is_unsorted[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        self.items[tied[to_sort]], keys[to_sort] = (
            self.items[tied[by_group]],
            keys[by_group],
        )
        starts, lengths = run_starts_and_lengths(run_start_mask(group_ids, keys))
        self.tie_start[tied] = np.repeat(tied[starts], lengths)
        self.tied = tied[np.repeat(lengths > 1, lengths)]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied item, choosing one per group by hash."""
        starts, lengths = run_starts_and_lengths(
            run_start_mask(self.tie_start[self.tied])
        )
        group_starts = self.tied[starts]
        pivot_offsets = (mix_hash64(self.items[group_starts] + lengths) >> 1).astype(
            np.int64
        ) % lengths
        return np.repeat(self.items[group_starts + pivot_offsets], lengths)


class SuffixSorter:
    """Sorts the suffixes of a byte string in buckets of at most ``bucket_size``."""

    def __init__(self, data: np.ndarray, bucket_size: int = 1 << 18) -> None:
        self._size = len(data)
        self._bucket_size = bucket_size
        padded = np.pad(data, (0, 2 * PERIOD + DIRECT_COMPARE_BYTES + 8))
        self._eight_bytes = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        self._ranks = self._rank_sample()

    def buckets(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given distinct positions in consecutive buckets."""
        stack = [suffixes]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= self._bucket_size:
                yield self._sort(bucket)
                continue
            sample = self._sort(bucket[:: max(len(bucket) // 64, 1)])
            splitter = sample[len(sample) // 2]
            chunks = np.array_split(bucket, len(bucket) // self._bucket_size)
            is_before = np.concatenate(
                [self._precede(chunk, splitter) for chunk in chunks]
            )
            stack += [bucket[~is_before], bucket[is_before]]

    def repeats(
        self, suffixes: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and sizes for groups of two or more suffixes sharing a ``width``-byte prefix.

        Every suffix must be at least ``width`` bytes long, and ``width`` must be at least 8.
        """
        carryover = np.zeros(0, np.int64)
        for bucket in self.buckets(suffixes):
            sorted_suffixes = np.concatenate([carryover, bucket])
            if not len(sorted_suffixes):
                return
            starts, sizes = run_starts_and_lengths(
                self._differs_from_previous(sorted_suffixes, width)
            )
            completed, carryover = np.split(sorted_suffixes, starts[-1:])
            sizes = sizes[:-1]
            yield completed[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        if len(carryover) > 1:
            yield carryover, np.array([len(carryover)])

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        state = self._sort_directly(suffixes)
        while len(state.tied):
            rank_diffs = self._rank_gap(state.items[state.tied], state.pivots())
            state.refine(np.sign(rank_diffs))
        return state.items

    def _sort_directly(self, suffixes: np.ndarray) -> _SortState:
        state = _SortState(suffixes)
        for depth in range(0, DIRECT_COMPARE_BYTES, 8):
            state.refine(self._read(state.items[state.tied] + depth))
        return state

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only looks up sampled positions."""
        period_starts = np.arange(0, self._size + PERIOD, PERIOD)
        state = self._sort_directly(np.add.outer(period_starts, COVER).ravel())
        # A shorter suffix sorts before one that continues with zero bytes.
        state.refine(
            np.minimum(self._size - state.items[state.tied], DIRECT_COMPARE_BYTES)
        )
        ranks = np.empty(len(state.items), np.int32)
        ranks[_sample_index(state.items)] = state.tie_start
        depth = PERIOD
        while len(tied := state.tied):
            state.refine(ranks[_sample_index(state.items[tied] + depth)])
            ranks[_sample_index(state.items[tied])] = state.tie_start[tied]
            depth *= 2
        return ranks

    def _rank_gap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank difference, which is negative where ``left`` sorts first.

        Only valid for suffixes whose first ``DIRECT_COMPARE_BYTES`` bytes are equal.
        """
        offset = COMMON_SAMPLE_OFFSET[left % PERIOD, right % PERIOD]
        return (
            self._ranks[_sample_index(left + offset)]
            - self._ranks[_sample_index(right + offset)]
        )

    def _precede(self, suffixes: np.ndarray, splitter: np.int64) -> np.ndarray:
        is_before = np.zeros(len(suffixes), bool)
        tied = np.arange(len(suffixes))
        for depth in range(0, DIRECT_COMPARE_BYTES, 8):
            suffix_keys = self._read(suffixes[tied] + depth)
            splitter_key = self._read(splitter + depth)
            is_before[tied] = suffix_keys < splitter_key
            tied = tied[suffix_keys == splitter_key]
        is_before[tied] = self._rank_gap(suffixes[tied], splitter) < 0
        return is_before

    def _differs_from_previous(self, suffixes: np.ndarray, width: int) -> np.ndarray:
        tied = np.arange(1, len(suffixes))
        for depth in (width - 8, *range(0, width - 8, 8)):
            tied = tied[
                self._read(suffixes[tied] + depth)
                == self._read(suffixes[tied - 1] + depth)
            ]
        differs = np.ones(len(suffixes), bool)
        differs[tied] = False
        return differs

    def _read(self, positions: np.ndarray) -> np.ndarray:
        return self._eight_bytes[positions].astype(np.uint64)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    period, remainder = np.divmod(positions, PERIOD)
    return period * len(COVER) + SAMPLES_BEFORE[remainder]
