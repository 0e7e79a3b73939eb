"""MinHash signatures, encoded as LSH band keys for candidate generation and odd sketches for candidate filtering.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two texts cancel
in the XOR of their sketches, so its population count measures only their symmetric difference. The estimate becomes
more precise as similarity increases.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenbook.llm.batches import portions
from ovenbook.llm.corpus import to_utf8_bytes
from ovenbook.llm.shingles import GOLDEN_GAMMA, mix64, shingle_hashes
from ovenbook.llm.words import sorted_unique

SAMPLES = 512
SKETCH_BITS = 1024
# Probability that a pair exactly at the threshold shares no band.
_FALSE_NEGATIVE_RATE = 1e-6
# Filter margin, in standard deviations above the mean distance of such a pair. Its false negative rate is about 2e-8.
_SCREEN_DEVIATIONS = 5.5
_SALTS = mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64) * GOLDEN_GAMMA)
_PERMUTATIONS = (_SALTS >> 32).astype(np.uint32) | 1
_BLOCK_SHINGLES = 128
_BLOCK_SKETCHES = 32


def band_shape(threshold: float) -> tuple[int, int]:
    """Return the LSH ``(bands, rows)`` with the most rows per band, up to 6, that fits within ``SAMPLES``."""
    for rows in range(6, 0, -1):
        bands = math.ceil(
            math.log(_FALSE_NEGATIVE_RATE)
            / math.log(max(1 - threshold**rows, _FALSE_NEGATIVE_RATE))
        )
        if bands * rows <= SAMPLES:
            return bands, rows
    raise ValueError(f"a similarity of {threshold:g} is too low to be found reliably")


def compute_sketch(text: Column | str, shingle_words: int, threshold: float) -> Column:
    """Summarize a text's shingle set as a struct of ``n_shingles``, 128-bit ``digest``, LSH ``buckets`` and ``sketch``."""
    bands, rows = band_shape(threshold)

    def sketch_text(text: bytes) -> tuple[int, bytes, np.ndarray, bytes]:
        hashes = distinct_hashes(text, shingle_words)
        samples = _minhash_samples(hashes)
        buckets = (
            samples[: bands * rows].reshape(bands, rows).sum(axis=1).view(np.int64)
        )
        flip_counts = np.bincount(
            (samples % SKETCH_BITS).astype(np.intp), minlength=SKETCH_BITS
        )
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            buckets,
            np.packbits(flip_counts & 1).tobytes(),
        )

    @F.arrow_udf(
        "n_shingles bigint, digest binary, buckets array<bigint>, sketch binary"
    )
    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            fields = [
                pa.array(field) for field in zip(*map(sketch_text, texts.to_pylist()))
            ]
            yield pa.StructArray.from_arrays(
                fields, ["n_shingles", "digest", "buckets", "sketch"]
            )

    return sketch_batches(to_utf8_bytes(text))


def distinct_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    return sorted_unique(shingle_hashes(text, shingle_words))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Hamming distances between two arrays of sketches, each stored as a row of 64-bit words."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, len(left), _BLOCK_SKETCHES):
        row_slice = slice(start, start + _BLOCK_SKETCHES)
        distances[row_slice] = np.bitwise_count(left[row_slice, None, :] ^ right).sum(
            axis=2, dtype=np.int32
        )
    return distances


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from Hamming distance; return 0 for sketches no closer than random ones."""
    differing_samples = (
        -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * distance / SKETCH_BITS, 1e-9))
    )
    return np.maximum(1 - differing_samples / (2 * SAMPLES), 0)


def similarity_lower_bound(threshold: float) -> float:
    """Return the estimate below which a pair's true similarity is less than ``threshold`` with high probability."""
    differing_samples = 2 * SAMPLES * (1 - threshold)
    parity_bias = math.exp(-2 * differing_samples / SKETCH_BITS)
    sampling_variance = 2 * differing_samples * threshold * parity_bias**2
    parity_variance = (
        SKETCH_BITS / 4 * (1 - parity_bias**2) - differing_samples * parity_bias**2
    )
    max_distance = SKETCH_BITS / 2 * (1 - parity_bias) + _SCREEN_DEVIATIONS * math.sqrt(
        sampling_variance + parity_variance
    )
    return float(estimate_similarity(np.ceil(max_distance)))


def _minhash_samples(hashes: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation, rehashed with a per-permutation salt."""
    shingles = (hashes >> 32).astype(np.uint32) | 1
    minima = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _BLOCK_SHINGLES):
        np.minimum(
            minima,
            (shingles[start : start + _BLOCK_SHINGLES, None] * _PERMUTATIONS).min(
                axis=0
            ),
            out=minima,
        )
    return mix64(minima + _SALTS)
