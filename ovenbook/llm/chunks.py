"""Encode a batch of texts by encoding each distinct chunk only once.

A chunk is a run of whitespace plus the text up to the next run. In common BPE tokenizers no word crosses a chunk
boundary, so a text's tokens are the concatenation of its chunks' tokens.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ovenbook.llm.batches import build_binary_array, flatten_binary_array

BATCH_BYTES = 4 * 2**20


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[list[str]], list[bytes]]
) -> pa.Array:
    """Apply ``encode`` to the distinct chunks and concatenate the results for each binary text."""
    data, text_offsets = flatten_binary_array(texts)
    chunk_offsets = _chunk_bounds(data, text_offsets)
    chunks = build_binary_array(data, chunk_offsets).dictionary_encode()
    encoded = encode(
        [
            chunk.decode(errors="replace")
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
    )
    encoded_data, encoded_offsets = flatten_binary_array(
        pa.array(encoded, pa.binary()).take(chunks.indices)
    )
    return build_binary_array(
        encoded_data, encoded_offsets[np.searchsorted(chunk_offsets, text_offsets)]
    )


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    space_offsets = (
        np.flatnonzero(
            ((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) & (data[2:-1] > ord(" "))
        )
        + 3
    )
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3. Never split after a character with one of these.
    after_space = (data[space_offsets - 2] == 0xC2) | (
        (data[space_offsets - 3] >= 0xE1) & (data[space_offsets - 3] <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[space_offsets[~after_space]] = True
    return np.flatnonzero(is_boundary)
