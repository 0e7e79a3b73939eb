"""Bloom filter for pruning unmatched rows without a shuffle when a lookup table is too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.columns import unique_column_name
from ovenbook.sources.scratch import checkpoint

_BITS_PER_KEY = 3
# This load factor gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 48


@dataclass(frozen=True)
class KeySieve:
    """A blocked Bloom filter stored as a table of ``size`` 64-bit ``words``. Each key sets a few bits of one word."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_count: int, max_bytes: int
    ) -> "KeySieve":
        """Build a Bloom filter with a broadcast size of at most ``max_bytes``.

        A tight limit raises the false positive rate but never causes false negatives.
        """
        num_words = max(
            1, min(row_count // _KEYS_PER_WORD, max_bytes // _BYTES_PER_WORD)
        )
        word_index, mask = _bloom_position(keys, num_words)
        return cls(
            checkpoint(
                df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
            ),
            num_words,
        )

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Key types must match the lookup table's."""
        word_index, mask = _bloom_position(keys, self.size)
        word_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        joined_df = df.withColumn(word_col, word_index).join(
            F.broadcast(self.words.toDF(word_col, bits_col)), word_col, "left"
        )
        may_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.filter(may_match).drop(word_col, bits_col), joined_df.filter(
            ~may_match
        ).drop(word_col, bits_col)


def _bloom_position(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask, derived from separate bit ranges of a single hash."""
    key_hash = F.xxhash64(*keys)
    offsets = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    ]
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
