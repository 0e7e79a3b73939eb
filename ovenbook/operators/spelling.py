"""Fuzzy matching against a vocabulary within edit distance two, using an equi-join with no false negatives.

Each word is split into eight segments. Two edits affect at most two segments, so a word and its misspelling agree
on the other six. Both sides emit a blocking key for every choice of six, and only words that share a key are compared.
A key covers three quarters of a word, so blocks are small, and long words need no more keys than short ones.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.operators.spreading import repartition_by_keys

_SEGMENTS = 8
_MAX_EDITS = 2


def find_nearest_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``word, edit_distance, label`` for each word that has a match, breaking ties by lowest label.

    ``word`` must be unique in both inputs, and ``vocabulary`` maps each word to a ``label``.
    """
    exact_matches = words.join(vocabulary, "word").select(
        "word", F.lit(0).alias("edit_distance"), "label"
    )
    unmatched = repartition_by_keys(words.join(vocabulary, "word", "anti"), "word")
    # An edit changes its segment's length by -1 (deletion), 0 (substitution) or 1 (insertion).
    probes = _with_blocking_keys(
        unmatched, list(product((-1, 0, 1), repeat=_MAX_EDITS))
    )
    entries = _with_blocking_keys(
        repartition_by_keys(vocabulary, "word"), [(0, 0)]
    ).withColumnRenamed("word", "entry")

    distance = F.levenshtein("word", "entry", _MAX_EDITS).alias("edit_distance")
    candidates = probes.join(entries.hint("merge"), "key").select(
        "word", distance, "label"
    )
    best_match = F.min(F.struct("edit_distance", "label")).alias("best")
    fuzzy_matches = (
        candidates.filter(F.col("edit_distance") >= 0)
        .groupBy("word")
        .agg(best_match)
        .select("word", "best.*")
    )
    return exact_matches.unionByName(fuzzy_matches)


def _with_blocking_keys(
    words: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Emit a blocking ``key`` for each pair of edited segments and each combination of their length changes."""
    word = F.col("word")
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("first_growth")
    total_delta = F.col("first_growth") + F.col("second_growth")
    original_length = F.col("length") - total_delta

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * original_length / _SEGMENTS).cast("int")

    prefix = F.substring(word, 1, get_offset(first))
    middle = F.substring(
        word,
        get_offset(first + 1) + first_delta + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.substring(
        word, get_offset(second + 1) + total_delta + 1, original_length
    )
    variants = (
        words.select(
            "*",
            F.length(word).alias("length"),
            _explode_pairs(length_deltas, "first_growth", "second_growth"),
        )
        .filter(original_length >= 0)
        .select(
            "*",
            _explode_pairs(
                list(combinations(range(_SEGMENTS), _MAX_EDITS)), "first", "second"
            ),
        )
    )
    return variants.select(
        *words.columns,
        F.xxhash64(original_length, first, second, prefix, middle, suffix).alias("key"),
    )


def _explode_pairs(pairs: list[tuple[int, int]], *aliases: str) -> Column:
    return F.inline(F.expr(f"array({', '.join(map(str, pairs))})")).alias(*aliases)
