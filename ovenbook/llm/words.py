"""Encode words as integer IDs, so that word n-grams can be compared exactly using a few bytes per word."""

import numpy as np
import pyarrow as pa

from ovenbook.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    run_start_mask,
)


class Words:
    """Dictionary-encoded words of a batch of binary texts. IDs are not comparable across instances."""

    def __init__(self, texts: pa.Array) -> None:
        data, byte_offsets = flatten_binary_array(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        start_mask = np.append(run_start_mask(in_word), True)
        start_mask[byte_offsets] = True
        start_mask = start_mask[:-1] & in_word
        word_bytes = data[in_word]
        words = build_binary_array(
            word_bytes, np.append(np.flatnonzero(start_mask[in_word]), len(word_bytes))
        )
        # Word IDs start at 1, reserving 0 for padding after the end of a text.
        self._numbers = words.dictionary_encode().indices.to_numpy() + 1
        self._bounds = np.searchsorted(np.flatnonzero(start_mask), byte_offsets)

    def runs(self, size: int) -> list[np.ndarray]:
        """Return each text's n-grams of ``size`` words in order, encoded as collision-free integers.

        A shorter text yields a single n-gram of all its words. A text with no words yields none.
        """
        padded = np.insert(self._numbers, self._bounds[1:].repeat(size - 1), 0)
        base, ngrams = int(padded.max(initial=0)) + 1, padded.astype(np.int64)
        for offset in range(1, size):
            if (int(ngrams.max(initial=0)) + 1) * base >= 2**63:
                _rank_in_place(ngrams)
            ngrams *= base
            ngrams[:-offset] += padded[offset:]

        starts = self._bounds[:-1] + (size - 1) * np.arange(len(self._bounds) - 1)
        word_counts = np.diff(self._bounds)
        stops = starts + np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
        return [
            ngrams[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def _rank_in_place(values: np.ndarray) -> None:
    order = values.argsort()
    values[order] = run_start_mask(values[order]).cumsum(dtype=np.int32)
