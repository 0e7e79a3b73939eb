"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ovenbook.llm.batches import run_start_mask


@dataclass(frozen=True)
class SpillAllocator:
    """Allocates arrays, backing those larger than ``memory_bytes`` with memory-mapped files in ``folder``, if set.

    The files are anonymous, so they are released with their array, even if the task is killed. Callers process these
    arrays ``block`` entries at a time.
    """

    folder: str | None
    memory_bytes: int = 16 * 2**20
    block: int = 2**15

    def zeros(self, count: int, kind: np.dtype) -> np.ndarray:
        if self.folder is None or count * np.dtype(kind).itemsize <= self.memory_bytes:
            return np.zeros(count, kind)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.memmap(file, kind, "w+", shape=count).view(np.ndarray)

    def blocks(self, count: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, count))
            for start in range(0, count, self.block)
        ]


class GrowableArray:
    """A dynamic array for data whose length is not known in advance."""

    def __init__(self, spill: SpillAllocator, kind: np.dtype) -> None:
        self._spill = spill
        self.values = self._space = np.zeros(0, kind)

    def extend(self, new_values: np.ndarray) -> None:
        count = len(self.values) + len(new_values)
        if count > len(self._space):
            self._space = self._spill.zeros(2 * count, self._space.dtype)
            self._space[: len(self.values)] = self.values
        self._space[len(self.values) : count] = new_values
        self.values = self._space[:count]


class SuffixQueue:
    """A monotone priority queue of (suffix, LCP) tuples; equal keys are popped in FIFO order.

    ``sizes`` gives the tuple count per key, and each key gets its own region of the backing arrays, so pushes and
    pops are both sequential. A tuple's *LCP* is the length of its longest common prefix with the preceding tuple.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        suffix_dtype: np.dtype,
        unknown_lcp: int,
        spill: SpillAllocator,
    ) -> None:
        self._spill, self._unknown = spill, unknown_lcp
        self._heads = spill.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=self._heads[1:])
        self._count = int(self._heads[-1])
        self._filled = spill.zeros(self._count + 1, np.bool_)
        self._suffixes = spill.zeros(self._count + 1, suffix_dtype)
        self._prefixes = spill.zeros(self._count + 1, np.min_scalar_type(unknown_lcp))

    def push(
        self, keys: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray | None
    ) -> None:
        """Add tuples that are already grouped by key. The first LCP of each group is marked unknown."""
        starts = run_start_mask(keys).nonzero()[0]
        group_keys = keys[starts]
        counts = np.concatenate([starts[1:], [len(keys)]]) - starts
        slots = (self._heads[group_keys] - starts).repeat(counts) + np.arange(len(keys))
        self._heads[group_keys] += counts
        self._suffixes[slots], self._filled[slots] = suffixes, True
        if lcps is not None:
            self._prefixes[slots] = lcps
            self._prefixes[slots[starts]] = self._unknown

    def drain(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pop batches that no later push can precede, as (previous suffix, suffixes, LCPs).

        The LCPs are a view with one extra trailing entry, so callers can fill in unknown values in place.
        """
        start = 0
        while start < self._count:
            filled_mask = self._filled[start : start + self._spill.block]
            stop = start + (int(filled_mask.argmin()) or len(filled_mask))
            yield self._suffixes[start - 1], self._suffixes[start:stop], self._prefixes[
                start : stop + 1
            ]
            start = stop

    def backwards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all tuples pushed to the queue in reverse queue order, as blocks of suffixes and LCPs."""
        for block in reversed(self._spill.blocks(self._count)):
            yield self._suffixes[block][::-1].astype(np.intp), self._prefixes[1:][
                block
            ][::-1]
