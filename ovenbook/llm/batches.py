"""Convert Arrow text batches to NumPy arrays and slice them to bound task memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes and the offsets that delimit its values."""
    dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, dtype, len(texts) + 1, texts.offset * np.dtype(dtype).itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. An oversized text gets its own slice and is not split."""
    _, offsets = flatten_binary_array(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def portions(batches: Iterable[pa.Array], max_bytes: int = 2**20) -> Iterator[pa.Array]:
    for texts in batches:
        for row_slice in iter_batch_slices(texts, max_bytes):
            yield texts[row_slice]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
