"""A keyed permutation of an index range of any size, which each task can evaluate independently on its own rows."""

import hashlib
from dataclasses import dataclass

import numpy as np

from ovenbook.llm.shingles import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round Feistel network over the smallest even bit width that can represent ``size`` values.

    Out-of-range outputs are permuted again until they are below ``size`` (cycle-walking: Black and Rogaway, 2002),
    which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> half_bits, values & mask
        for round_key in np.frombuffer(
            hashlib.sha512(str(self.seed).encode()).digest(), "<u8"
        ):
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return left << half_bits | right
