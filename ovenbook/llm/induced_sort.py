"""Build a shard's suffix array and longest common prefix (LCP) array by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with disk-backed priority queues and LCP induction as in Bingmann,
Fischer and Osipov (2013). A suffix is *S-type* if it sorts before the next one, and *L-type* otherwise. An *LMS*
(leftmost S-type) suffix, or *seed*, is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted,
an ascending pass sorts the L-type suffixes and a descending pass sorts the S-type ones. The LMS suffixes are sorted
by recursing on the ranks of the LMS substrings between them.

Every array that scales with the shard size is allocated by a ``SpillAllocator`` and processed in blocks.
"""

from collections.abc import Iterable

import numpy as np

from ovenbook.llm.spill import GrowableArray, SpillAllocator, SuffixQueue

# Blocks of sorted suffixes, optionally with each suffix's LCP (in bytes) with its predecessor.
Blocks = Iterable[tuple[np.ndarray, np.ndarray | None]]


def sort_suffixes(text: np.ndarray, limit: int, spill: SpillAllocator) -> Blocks:
    """Return the suffix array of a byte array in blocks, empty suffix first, with LCPs capped at ``limit``."""
    if not len(text):
        return [(np.zeros(1, np.intp), np.zeros(1, np.uint8))]
    symbols = spill.zeros(len(text) + 1, np.uint16)
    symbols[:-1] = text
    symbols[:-1] += 1
    return _RecursionLevel(
        symbols, 257, None, _ShardBytes(text, limit, spill), spill
    ).sorted()


class _ShardBytes:
    """The shard's raw bytes, used to compute LCPs at boundaries in the queue, where they cannot be induced."""

    def __init__(self, text: np.ndarray, limit: int, spill: SpillAllocator) -> None:
        padded = spill.zeros(len(text) + limit + 1, np.uint8)
        padded[: len(text)] = text
        self._beginnings = np.lib.stride_tricks.sliding_window_view(padded, limit + 1)
        self._size = len(text)
        self.limit = limit
        self.unknown = limit + 1
        self.position_kind = np.int32 if len(text) < 2**30 else np.int64

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = self._beginnings[left] != self._beginnings[right]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1), self._size - np.maximum(left, right)
        )


class _RecursionLevel:
    """One level of the SA-IS recursion, over a string terminated by a unique 0 sentinel.

    ``offsets`` maps each symbol to its starting byte offset. If None, a symbol's offset is its index.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        offsets: np.ndarray | None,
        text: _ShardBytes,
        spill: SpillAllocator,
    ) -> None:
        self._origins = offsets
        self._text = text
        self._spill = spill
        self._keys = _encode_suffix_types(symbols, spill)
        self._sizes, self._ascending_sizes = (
            spill.zeros(2 * alphabet_size, np.int64) for _ in range(2)
        )
        lms_positions = GrowableArray(spill, text.position_kind)
        for block in spill.blocks(len(symbols)):
            positions = np.arange(block.start, block.stop)
            lms_positions.extend(block_lms := positions[self._is_seed(positions)])
            np.add.at(self._sizes, self._keys[block].astype(np.intp), 1)
            np.add.at(self._ascending_sizes, self._keys[block_lms].astype(np.intp), 1)
        self._ascending_sizes[::2] = self._sizes[::2]
        self._seeds = lms_positions.values

    def sorted(self) -> Blocks:
        return self._induced(self._sorted_seeds(), with_prefixes=True)

    def _is_seed(self, positions: np.ndarray) -> np.ndarray:
        return self._keys[positions] & 1 > self._keys[positions - 1] & 1

    def _origin(self, positions: np.ndarray) -> np.ndarray:
        return positions if self._origins is None else self._origins[positions]

    def _sorted_seeds(self) -> Blocks:
        ranks, alphabet_size = self._stretch_names()
        blocks = self._spill.blocks(len(ranks))
        positions = self._spill.zeros(len(ranks), self._text.position_kind)
        if (
            alphabet_size
            < len(ranks)
            <= min(2 * alphabet_size, self._spill.memory_bytes // 8)
        ):
            ranks, alphabet_size = _rank_by_prefix_doubling(ranks), len(ranks)
        if alphabet_size == len(ranks):
            for block in blocks:
                positions[ranks[block]] = self._seeds[block]
            return (
                (positions[block], np.full(len(positions[block]), self._text.unknown))
                for block in blocks
            )
        for block in blocks:
            positions[block] = self._origin(self._seeds[block])
        reduced = _RecursionLevel(
            ranks, alphabet_size, positions, self._text, self._spill
        ).sorted()
        return ((self._seeds[suffixes], lcps) for suffixes, lcps in reduced)

    def _stretch_names(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks.

        Inducing from the LMS suffixes in any order sorts the LMS substrings.
        """
        lms_indices = self._spill.zeros(
            len(self._keys) // 2 + 1, self._text.position_kind
        )
        blocks = self._spill.blocks(len(self._seeds))
        for block in blocks:
            lms_indices[self._seeds[block] // 2] = np.arange(block.start, block.stop)
        unsorted = (self._seeds[block] for block in blocks)
        sorted_by_key = (
            (block_lms[self._keys[block_lms].argsort(kind="stable")], None)
            for block_lms in unsorted
        )

        ranks = self._spill.zeros(len(self._seeds), self._text.position_kind)
        last = len(self._seeds) - 1
        for suffixes, _ in self._induced(sorted_by_key, with_prefixes=False):
            block_lms = suffixes[
                self._is_seed(suffixes) & (suffixes < len(self._keys) - 1)
            ]
            substring_ids = np.concatenate([[last], lms_indices[block_lms // 2]])
            ranks[substring_ids[1:]] = ranks[last] + np.cumsum(
                self._differ(substring_ids[:-1], substring_ids[1:])
            )
            last = substring_ids[-1]
        return ranks, int(ranks[last]) + 1

    def _differ(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        is_different = np.ones(len(right_ids), bool)
        pairs = np.arange(len(right_ids))
        left, right, end = (
            self._seeds[ids].astype(np.intp)
            for ids in (left_ids, right_ids, right_ids + 1)
        )
        while len(pairs):
            is_equal = self._keys[left] == self._keys[right]
            is_different[pairs[is_equal & (right == end)]] = False
            pending = (is_equal & (right < end)).nonzero()[0]
            pairs = pairs[pending]
            left = left[pending] + 1
            right = right[pending] + 1
            end = end[pending]
        return is_different

    def _induced(self, lms_blocks: Blocks, with_prefixes: bool) -> Blocks:
        ascending = self._pass(lms_blocks, 0, with_prefixes)
        return self._pass(
            self._settled(ascending.backwards(), with_prefixes), 1, with_prefixes
        ).backwards()

    def _settled(self, blocks: Blocks, with_prefixes: bool) -> Blocks:
        """Yield the suffixes that the descending pass does not induce: the L-type suffixes and the sentinel."""
        for suffixes, lcps in blocks:
            indices = (
                (self._keys[suffixes] & 1 == 0) | (suffixes == len(self._keys) - 1)
            ).nonzero()[0]
            yield suffixes[indices], lcps[indices] if with_prefixes else None

    def _pass(
        self, initial_blocks: Blocks, is_s_type: int, with_prefixes: bool
    ) -> SuffixQueue:
        """Run one induction pass: descending for S-type suffixes, ascending for L-type.

        Pops suffixes in order and, for each, pushes the suffix one position earlier if it has the type being induced.
        """
        bucket_sizes = self._sizes[::-1] if is_s_type else self._ascending_sizes
        queue = SuffixQueue(
            bucket_sizes, self._text.position_kind, self._text.unknown, self._spill
        )

        def to_priorities(keys: np.ndarray) -> np.ndarray:
            return len(bucket_sizes) - 1 - keys if is_s_type else keys

        for suffixes, lcps in initial_blocks:
            queue.push(to_priorities(self._keys[suffixes]), suffixes, lcps)
        for previous, suffixes, lcps in queue.drain():
            if with_prefixes:
                self._close_seams(previous, suffixes, lcps)
            preceding = np.subtract(suffixes, 1, dtype=np.intp)
            keys = self._keys[preceding]
            sources = ((keys & 1 == is_s_type) & (preceding >= 0)).nonzero()[0]
            if len(sources):
                sources = sources[keys[sources].argsort(kind="stable")]
                preceding = preceding[sources]
                induced_lcps = (
                    self._induced_prefixes(preceding, sources, lcps)
                    if with_prefixes
                    else None
                )
                queue.push(to_priorities(keys[sources]), preceding, induced_lcps)
        return queue

    def _close_seams(
        self, previous: int, suffixes: np.ndarray, lcps: np.ndarray
    ) -> None:
        boundaries = (lcps[:-1] == self._text.unknown).nonzero()[0]
        predecessors = np.where(boundaries > 0, suffixes[boundaries - 1], previous)
        lcps[boundaries] = self._text.common_prefixes(
            self._origin(predecessors), self._origin(suffixes[boundaries])
        )

    def _induced_prefixes(
        self, suffixes: np.ndarray, sources: np.ndarray, popped_lcps: np.ndarray
    ) -> np.ndarray:
        """Induce LCPs within a bucket: the symbol's byte length plus the minimum LCP between the source suffixes."""
        lcps = self._origin(suffixes + 1) - self._origin(suffixes)
        lcps[1:] += np.minimum.reduceat(popped_lcps, sources + 1)[:-1]
        return np.minimum(lcps, self._text.limit)


def _rank_by_prefix_doubling(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by prefix doubling. This ends the recursion once symbols are mostly distinct and fit in memory."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while ranks.max() < len(ranks) - 1:
        _, ranks = np.unique(
            ranks * len(ranks) + np.roll(ranks, -prefix_length), return_inverse=True
        )
        prefix_length *= 2
    return ranks


def _encode_suffix_types(symbols: np.ndarray, spill: SpillAllocator) -> np.ndarray:
    """Convert symbols to queue keys in place: twice the symbol, plus 1 if the suffix is S-type."""
    symbols[-1] = 1
    for block in reversed(spill.blocks(len(symbols) - 1)):
        current = symbols[block]
        next_key = symbols[block.stop]
        following = np.append(current[1:], next_key >> 1)
        # Every position in a run of equal symbols has the same type as the run's last position.
        run_ends = np.append(current != following, True).nonzero()[0]
        is_s_type = np.append(current < following, next_key & 1)[run_ends].repeat(
            np.diff(run_ends, prepend=-1)
        )
        symbols[block] = 2 * current + is_s_type[:-1]
    return symbols
