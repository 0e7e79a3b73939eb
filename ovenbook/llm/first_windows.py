"""Find the first occurrence of each distinct byte window in a shard of text chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ovenbook.llm.batches import flatten_binary_array
from ovenbook.llm.corpus import KEYS
from ovenbook.llm.induced_sort import sort_suffixes
from ovenbook.llm.spill import GrowableArray, SpillAllocator

SCHEMA = "doc_key bigint, text_key bigint, start bigint, stop bigint"


def first_windows(
    batches: Iterator[pa.RecordBatch], length: int, spill: SpillAllocator
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of start offsets at which a window first occurs. The chunks must arrive in corpus order.

    In the suffix array of the concatenated chunks, duplicate windows are adjacent and share a prefix of
    ``length`` bytes. The one at the lowest position is the earliest in the corpus.
    """
    text = GrowableArray(spill, np.uint8)
    is_window = GrowableArray(spill, np.bool_)
    chunks = {
        name: GrowableArray(spill, np.int64) for name in (*KEYS, "start", "offset")
    }
    for batch in batches:
        data, bounds = flatten_binary_array(batch["content"])
        for name in (*KEYS, "start"):
            chunks[name].extend(batch[name].to_numpy())
        chunks["offset"].extend(bounds[:-1] + len(text.values))
        is_window.extend(
            np.arange(len(data)) <= (bounds[1:] - length).repeat(np.diff(bounds))
        )
        text.extend(data)

    is_first = _mark_first_occurrences(text.values, is_window.values, length, spill)
    offsets = chunks["offset"].values
    for block in spill.blocks(len(is_first)):
        starts, stops = _find_true_runs(is_first[block]) + block.start
        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = chunks["start"].values[chunk_indices] - offsets[chunk_indices]
        keys = {key: chunks[key].values[chunk_indices] for key in KEYS}
        yield pa.record_batch(keys | {"start": starts + shift, "stop": stops + shift})


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive stop index of each run of true values, as a two-row array."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _mark_first_occurrences(
    text: np.ndarray, is_window: np.ndarray, length: int, spill: SpillAllocator
) -> np.ndarray:
    sentinel = len(text)
    is_first = spill.zeros(sentinel + 1, np.bool_)
    carried_min = sentinel
    for suffixes, lcps in sort_suffixes(text, length, spill) if sentinel else ():
        # Entry 0 holds the minimum position of the group carried over from earlier blocks.
        positions = np.append(
            carried_min,
            np.where(is_window.take(suffixes, mode="clip"), suffixes, sentinel),
        )
        group_minima = np.minimum.reduceat(
            positions, np.append(True, lcps < length).nonzero()[0]
        )
        is_first[group_minima[:-1]], carried_min = True, group_minima[-1]
    is_first[carried_min] = True
    return is_first[:-1]
