"""Segment texts so that identical byte windows always fall in segments with the same anchor.

A window's *anchor* is its minimizer, the minimum hash of its k-grams (Roberts et al., 2004). It depends only on the
window's contents, and adjacent windows usually share it. A *segment* is a run of adjacent windows with one anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenbook.llm.batches import flatten_binary_array, iter_batch_slices, run_start_mask
from ovenbook.llm.corpus import KEYS, document_keys, to_utf8_bytes
from ovenbook.llm.shingles import GOLDEN_GAMMA

MIN_WINDOW_BYTES = 16
_BATCH_BYTES = 8 * 2**20
_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_REPETITIVE_WINDOWS = 128


def extract_anchored_segments(docs: DataFrame, length: int) -> DataFrame:
    """Return one row per segment, covering the ``length``-byte windows that begin in ``[start, stop)``.

    Tasks pre-aggregate each batch slice: ``repeated`` flags anchors seen more than once, and ``speaks`` marks one
    representative segment per anchor. This limits skew, as even the most frequent anchor has few representatives.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                doc_indices, segments = _find_segments(
                    *flatten_binary_array(batch["text"][row_slice]), length
                )
                yield pa.record_batch(
                    {key: batch[key][row_slice].take(doc_indices) for key in KEYS}
                    | segments
                )

    schema = "doc_key bigint, text_key bigint, start int, stop int, anchor bigint, repeated boolean, speaks boolean"
    return docs.select(
        *document_keys(), to_utf8_bytes("text").alias("text")
    ).mapInArrow(segment_batches, schema)


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Scan the concatenated texts for anchor runs, then split the runs where each text's windows begin and end."""
    block_starts = range(0, len(data) - length + 1, _BLOCK_WINDOWS)
    empty_runs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    block_runs = [
        _runs(data[start : start + _BLOCK_WINDOWS + length - 1], start, length)
        for start in block_starts
    ]
    run_starts, anchors, is_repeated = map(np.concatenate, zip(empty_runs, *block_runs))

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, window_ends]))
    boundaries = boundaries[run_start_mask(boundaries)]
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_indices = np.flatnonzero(boundaries[:-1] < window_ends[doc_indices])
    doc_indices = doc_indices[valid_indices]
    run_indices = np.searchsorted(run_starts, boundaries[valid_indices], "right") - 1

    sort_order = anchors[run_indices].argsort()
    is_first = run_start_mask(anchors[run_indices][sort_order])
    is_representative = np.empty_like(is_first)
    is_unique = np.empty_like(is_first)
    is_representative[sort_order], is_unique[sort_order] = is_first, is_first & np.roll(
        is_first, -1
    )
    return doc_indices, {
        "start": (boundaries[valid_indices] - offsets[doc_indices]).astype(np.int32),
        "stop": (boundaries[valid_indices + 1] - offsets[doc_indices]).astype(np.int32),
        "anchor": anchors[run_indices],
        "repeated": is_repeated[run_indices] | ~is_unique,
        "speaks": is_representative,
    }


def _runs(
    block: np.ndarray, offset: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window run's start offset, its anchor, and whether the anchor repeats within the run."""
    hashes = np.ndarray(len(block) - 7, "<u8", block, strides=1) * GOLDEN_GAMMA
    hashed_bytes = 8
    while 3 * hashed_bytes <= length // 2 + 8:
        mixed = hashes ^ (hashes >> 29)
        hashes = (mixed[:-hashed_bytes] + hashes[hashed_bytes:]) * GOLDEN_GAMMA
        hashed_bytes = 2 * hashed_bytes

    # Compute sliding minima by doubling. The position is packed into the low bits, so ties go to the leftmost hash.
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, length - hashed_bytes + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    run_starts = np.flatnonzero(run_start_mask(minima))
    anchors = hashes[(minima[run_starts] & _POSITION_MASK).astype(np.intp)].view(
        np.int64
    )

    # In repetitive text such as "aaaa", every window starts its own run. Merge these runs, up to a size limit.
    run_indices = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(run_starts // _REPETITIVE_WINDOWS)
    )
    return (
        run_starts[run_indices] + offset,
        anchors[run_indices],
        np.diff(run_indices, append=len(run_starts)) > 1,
    )
