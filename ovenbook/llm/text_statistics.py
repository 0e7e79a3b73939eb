"""Per-text counts and the derived ratios used by quality rules."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenbook.llm.batches import portions, run_start_mask
from ovenbook.llm.corpus import to_utf8_bytes
from ovenbook.llm.words import Words, sorted_unique

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_PUNCTUATION = string.punctuation.encode()
# Whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_WINDOW_WORDS = 3


class TextCounts(NamedTuple):
    """Counts for one text. Blank lines are excluded; capitals, digits and punctuation are ASCII only."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct_words: int
    n_lines: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


def text_counts(text: Column | str) -> Column:
    """Return a struct with the fields of ``TextCounts``, all 0 for a null or empty text."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in TextCounts._fields))
    def text_counts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(batches):
            words = Words(texts)
            columns = zip(
                *map(
                    _count, texts.to_pylist(), words.runs(1), words.runs(_WINDOW_WORDS)
                )
            )
            yield pa.StructArray.from_arrays(
                [pa.array(column, pa.int64()) for column in columns], TextCounts._fields
            )

    return text_counts_udf(to_utf8_bytes(text))


def features(counts: Column) -> dict[str, Column]:
    """Return the features available to quality rules. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
    }


def _count(text: bytes, words: np.ndarray, windows: np.ndarray) -> TextCounts:
    def count_occurrences(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text) - count_occurrences(_WHITESPACE_AND_CONTINUATION_BYTES),
        n_symbols=count_occurrences(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(windows),
        n_distinct_words=len(sorted_unique(words)),
        n_lines=len(lines),
        n_capitals=count_occurrences(_CAPITALS),
        n_digits=count_occurrences(_DIGITS),
        n_punctuation=count_occurrences(_PUNCTUATION),
    )


def _count_words_in_repeated_windows(windows: np.ndarray) -> int:
    sorted_windows = np.sort(windows)
    duplicates = sorted_windows[~run_start_mask(sorted_windows)]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(windows), mode="clip") == windows
    )
    return _WINDOW_WORDS + int(
        np.minimum(starts[1:] - starts[:-1], _WINDOW_WORDS).sum()
    )
