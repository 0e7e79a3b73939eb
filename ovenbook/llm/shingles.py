"""Split texts into shingles: n-grams of ``size`` words, with ASCII letters lowercased.

A text with fewer than ``size`` words has a single shingle containing all of them. A text without words has none.
"""

import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from ovenbook.llm.words import Words, sorted_unique

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Split long texts one block at a time, since a full word list takes ten times the memory of the text.
_WORD_BLOCK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle in text order, including duplicates."""
    words = chain.from_iterable(
        block[0].lower().split() for block in _WORD_BLOCK_PATTERN.finditer(text)
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    size = max(1, min(size, len(word_hashes)))
    num_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[offset : offset + num_shingles]
    return mix64(hashes)


def shingle_sets(texts: Iterable[bytes], size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle ids, for comparing these texts without hash collisions."""
    words = Words(pa.array((text.lower() for text in texts), pa.large_binary()))
    return [sorted_unique(shingles) for shingles in words.runs(size)]
