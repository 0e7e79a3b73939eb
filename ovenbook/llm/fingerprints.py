"""Compact document fingerprints for estimating the Jaccard similarity of shingle sets.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash per bin.
Optimal densification (Shrivastava, 2017) fills the empty bins. Only the low bits of each minimum are
stored (Li and König, 2010), and estimates are corrected for random collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.batches import build_binary_array, portions
from ovenbook.llm.corpus import to_utf8_bytes
from ovenbook.llm.shingles import GOLDEN_GAMMA, mix64, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_WORD_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Computes MinHash fingerprints of ``bins`` × ``bits`` bits, comparable only under identical settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins <= 0
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                f"bits must be 1, 2, 4 or 8, and bins × bits a positive multiple of {_WORD_BITS}"
            )

    def add_to(self, docs: DataFrame) -> DataFrame:
        """Add a ``fingerprint`` column computed from ``text``; no other column is read."""
        return docs.withColumn("fingerprint", self.of("text"))

    def of(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of the full text. It is all zeros if the text is null or has no words."""
        bins = self.bins
        bits = self.bits
        shingle_words = self.shingle_words

        @F.arrow_udf("binary")
        def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in portions(batches):
                minhashes = [
                    densify(bin_minima(shingle_hashes(doc, shingle_words), bins))
                    for doc in texts.to_pylist()
                ]
                packed = _pack_samples(np.stack(minhashes), bits)
                yield build_binary_array(
                    packed.ravel(), np.arange(len(texts) + 1) * packed.shape[1]
                )

        return fingerprint(to_utf8_bytes(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def to_int_array(fingerprint: Column | str) -> Column:
            hex_words = F.regexp_extract_all(
                F.hex(fingerprint), F.lit("." * (_WORD_BITS // 4)), 0
            )
            return F.transform(
                hex_words, lambda word: F.conv(word, 16, 10).cast("bigint")
            )

        def count_mismatches(acc: Column, xor_word: Column) -> Column:
            mismatch_bits = xor_word
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(F.shiftright(xor_word, shift))
            return acc + F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        xor_words = F.zip_with(
            to_int_array(left), to_int_array(right), lambda x, y: x.bitwiseXOR(y)
        )
        match_rate = 1 - F.aggregate(xor_words, F.lit(0), count_mismatches) / self.bins
        collision_prob = 2.0**-self.bits
        similarity = F.greatest(
            (match_rate - collision_prob) / (1 - collision_prob), F.lit(0.0)
        )
        return F.when(F.isnotnull(left) & F.isnotnull(right), similarity)


def bin_minima(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the minimum hash in each of ``num_bins`` equal-width hash ranges."""
    minima = np.full(num_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(minima, _bin_index(hashes, num_bins), hashes)
    return minima


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in a probe sequence that depends only on the bin index."""
    filled = minima != _EMPTY_BIN
    if not filled.any():
        return np.zeros_like(minima)
    minhashes = minima.copy()
    empty = np.flatnonzero(~filled)
    # Size each batch to roughly the expected number of probes needed to hit a non-empty bin.
    attempts = np.arange(len(minima) // int(filled.sum()) + 1, dtype=np.uint64)
    while len(empty):
        probes = _bin_index(
            mix64((empty[:, None].astype(np.uint64) << 32 | attempts) + GOLDEN_GAMMA),
            len(minima),
        )
        source_bins = probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]
        minhashes[empty] = minima[source_bins]
        empty = empty[~filled[source_bins]]
        attempts = attempts + np.uint64(len(attempts))
    return minhashes


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Map hashes to bins by their high bits, so the stored low bits are independent of the bin."""
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).astype(np.intp)


def _pack_samples(minhashes: np.ndarray, bits: int) -> np.ndarray:
    """Salt each MinHash value with its bin index, rehash it and pack the low bits into bytes.

    Without the salt, bins densified from the same source bin would have fully correlated collisions.
    """
    salted = mix64(minhashes * (2 * np.arange(minhashes.shape[1], dtype=np.uint64) + 1))
    low_bits = np.unpackbits(salted.astype(np.uint8)[..., None], axis=-1)[
        ..., 8 - bits :
    ]
    return np.packbits(low_bits.reshape(len(minhashes), -1), axis=1)
