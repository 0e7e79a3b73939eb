"""Encode text to BPE token ids and decode it back, using a tokenizer file from the ``tokenizers`` library.

Each task encodes uncached words locally by traversing a trie of them, so no shuffle is needed.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.llm.batches import flatten_binary_array, portions
from ovenbook.llm.bpe_trie import MergeTable
from ovenbook.llm.chunks import BATCH_BYTES, encode_by_chunks
from ovenbook.llm.corpus import read_documents, to_utf8_bytes

# Pre-tokenization patterns for the two supported families: byte-level BPE, and BPE with an end-of-word suffix.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer files map visible Latin-1 bytes to themselves, and the other bytes to consecutive code points from U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_TO_BYTES = dict(enumerate(_INVISIBLE_BYTES, 0x100))
_PLAIN_TEXT = re.compile("[\n -~¡-ÿ]*")
_WORD_CACHE_SIZE = 400_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BpeCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Its file is needed only on the driver."""

    def __init__(self, path: str) -> None:
        self._spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self._encoder = ChunkEncoder(self._spec)

    def add_tokens(self, docs: DataFrame) -> DataFrame:
        """Add the ``token_ids`` of each row's text; no other column is read."""
        return docs.withColumn("token_ids", self.encode("text"))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids; null gives an empty array. Special tokens are recognized but never added."""
        encoder = self._encoder

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in portions(batches, BATCH_BYTES):
                packed_ids, offsets = flatten_binary_array(
                    encode_by_chunks(texts, encoder)
                )
                yield pa.ListArray.from_arrays(
                    (offsets // 4).astype(np.int32), packed_ids.view(np.int32)
                )

        return encode_udf(to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Unknown ids are skipped, and null stays null.

        As in the ``tokenizers`` library, tokens are joined with spaces if the file specifies no decoder.
        """
        id_to_token = {
            token_id: token for token, token_id in self._spec["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in self._spec["added_tokens"]
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        if self._spec["decoder"] is None:
            return _joined(ids, tokens, " ")
        if self._spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"the decoder {self._spec['decoder']['type']} is not supported"
            )
        latin1_text = _joined(
            ids, [token and token.translate(_TO_BYTES) for token in tokens], ""
        )
        return F.make_valid_utf8(F.encode(latin1_text, "ISO-8859-1").cast("string"))


class ChunkEncoder:
    """Encodes text chunks to packed 32-bit token ids. Words are represented as strings with one character per byte."""

    def __init__(self, spec: dict[str, Any]) -> None:
        model = spec["model"]
        pattern, self._lowers = _detect_tokenizer_family(spec)
        self._pattern = regex.compile(pattern)
        self._word_end = model["end_of_word_suffix"]
        splitter_spec = spec | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = tokenizers.Tokenizer.from_str(json.dumps(splitter_spec))
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        token_to_id = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        alphabet = [symbols for symbols in token_to_id if len(symbols) == 1]
        self._table = MergeTable(
            alphabet, (tuple(map(self._symbols, merge)) for merge in merges)
        )
        self._ids = [token_to_id[token] for token in self._table.spellings]
        self._known: dict[str | int, bytes] = {}

    def __call__(self, chunks: list[str]) -> list[bytes]:
        if not self._known or len(self._known) > _WORD_CACHE_SIZE:
            self._known = {
                token_id: array("i", [token_id]).tobytes()
                for token_id in self._special_ids.values()
            }
        chunk_words = list(map(self._words, chunks))
        uncached = {
            self._ended(word): word
            for word in filterfalse(
                self._known.__contains__, chain.from_iterable(chunk_words)
            )
        }
        for symbols, tokens in self._table.encode(set(uncached)):
            self._known[uncached[symbols]] = array(
                "i", [self._ids[token] for token in tokens]
            ).tobytes()
        return [
            b"".join([self._known[word] for word in words]) for words in chunk_words
        ]

    def _words(self, chunk: str) -> list[str | int]:
        """Split a chunk into words and special token ids.

        Beyond Latin-1, character classes and normalization depend on the Unicode version, so such text is
        delegated to the tokenizer's own normalizer and pre-tokenizer.
        """
        if _PLAIN_TEXT.fullmatch(chunk) and not self._specials.search(chunk):
            words = self._pattern.findall(chunk.lower() if self._lowers else chunk)
            return (
                words
                if chunk.isascii()
                else [word.encode().decode("latin-1") for word in words]
            )
        words = []
        for index, part in enumerate(self._specials.split(chunk)):
            if index % 2:
                words.append(self._special_ids[part])
            else:
                normalized = (
                    self._splitter.normalizer.normalize_str(part)
                    if self._lowers
                    else part
                )
                words += [
                    word.translate(_TO_BYTES)
                    for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def _symbols(self, token: str) -> str:
        if self._word_end and token.endswith(self._word_end):
            return self._ended(token.removesuffix(self._word_end).translate(_TO_BYTES))
        return token.translate(_TO_BYTES)

    def _ended(self, word: str) -> str:
        """Map the word's last byte to a distinct word-final symbol if the model has an end-of-word suffix."""
        return word[:-1] + chr(ord(word[-1]) + 256) if self._word_end else word


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    codec = BpeCodec(tokenizer_path or resolve_tokenizer_path("word_bpe_49k.json"))
    ids = F.col("token_ids")
    return codec.add_tokens(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(codec.decode(ids), 256).alias("decoded_sha256"),
    )


def _detect_tokenizer_family(spec: dict[str, Any]) -> tuple[str, bool]:
    """Return the pre-tokenization pattern and whether text is lowercased. Raise ``ValueError`` if unsupported."""
    model = spec["model"]
    normalizer = spec["normalizer"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        re.search(r"\s", token["content"]) for token in spec["added_tokens"]
    ]
    if model["type"] == "BPE" and not any(unsupported):
        if (
            normalizer is None
            and pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
        ):
            return BYTE_LEVEL_PATTERN, False
        steps = [step["type"] for step in (normalizer or {}).get("normalizers", [])]
        patterns = [
            step.get("pattern") for step in pre_tokenizer.get("pretokenizers", [])
        ]
        if steps == ["NFC", "Replace", "Lowercase"] and patterns == [
            {"Regex": WORD_END_PATTERN},
            None,
        ]:
            return WORD_END_PATTERN, True
    raise ValueError(
        "only byte-level BPE and lower-case BPE with word ends are supported"
    )


def _joined(ids: Column | str, tokens: list[str | None], separator: str) -> Column:
    # Use a single literal that Catalyst can constant-fold, instead of one expression per token.
    vocabulary = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(vocabulary, token_id)), separator
    )
