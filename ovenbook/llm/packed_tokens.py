"""Serialize texts for training as little-endian token ids, terminated by an end-of-text token."""

import base64
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenbook.llm.batches import portions
from ovenbook.llm.chunks import BATCH_BYTES, encode_by_chunks
from ovenbook.llm.corpus import to_utf8_bytes
from ovenbook.llm.tokenization import BYTE_LEVEL_PATTERN

# On longer unbroken runs of characters, tiktoken takes quadratic time or overflows its stack.
_MAX_RUN_LENGTH = 8192


class TokenPacker:
    """Byte-level tokenizer loaded from a tiktoken rank file. The end-of-text id is the highest rank plus one."""

    def __init__(self, path: str) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(self.ranks.values()) + 1
        self.token_type = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def packed(self, text: Column | str) -> Column:
        """Losslessly encode the full text as packed token ids. Null or empty text yields only the end-of-text token.

        Runs of more than 8,192 characters without a space are encoded in chunks of that length.
        """
        ranks = self.ranks
        format_char = self.token_type.char

        @F.arrow_udf("binary")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

            def encode(chunk: str) -> bytes:
                if len(chunk) > _MAX_RUN_LENGTH:
                    return b"".join(
                        encode(chunk[i : i + _MAX_RUN_LENGTH])
                        for i in range(0, len(chunk), _MAX_RUN_LENGTH)
                    )
                token_ids = encoding.encode_ordinary(chunk)
                return struct.pack(f"<{len(token_ids)}{format_char}", *token_ids)

            for texts in portions(batches, 4 * BATCH_BYTES):
                yield encode_by_chunks(texts, lambda chunks: list(map(encode, chunks)))

        return F.concat(
            tokenize(to_utf8_bytes(text)),
            F.lit(struct.pack(f"<{format_char}", self.end_of_text)),
        )
