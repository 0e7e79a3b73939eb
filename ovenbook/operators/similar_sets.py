"""Exact Jaccard similarity self-join that avoids comparing all pairs.

A short set emits every subset large enough to be its full intersection with a similar set. Sets of the same size
that share a subset have the same lower bound on similarity, so only the first few by name are kept as candidates:
any pruned set is outranked by that many others. The cost therefore scales with the number of sets rather than
the number of similar pairs, even when a third of all sets are near-duplicates. Subsets are shuffled once, as a
few numbers each, and are never materialized.

A long set has too many subsets, so it uses prefix filtering. Its *signatures* are combinations of its least frequent
items, as long as the signature budget allows. Similar sets always share a signature and dissimilar sets almost never
do, even when there are few distinct items.
"""

import json
import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.functions.columns import with_pushdown_barrier, integer_divide
from ovenbook.operators.joins import Lookup
from ovenbook.operators.key_shares import KeyShares
from ovenbook.operators.links import symmetrize_edges
from ovenbook.operators.ranks import top_n_per_group
from ovenbook.operators.spreading import repartition_by_keys, get_task_count_for_rows
from ovenbook.sources.scratch import checkpoint

_MAX_SHORT_SET_SIZE = 13
_MAX_SIGNATURES = 2048
_MAX_SIGNATURE_LENGTH = 6
_SUBSETS_PER_TASK = 2_000_000
# Use two independent hashes: with billions of subsets, a 64-bit collision could let a false match displace a true one.
_SUBSET_HASHES = {"subset": F.xxhash64, "subset_check": F.hash}


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, best: int, connected: bool = True
) -> DataFrame:
    """Return ``name, partner, shared_count, similarity`` for pairs with a similarity of at least ``threshold``.

    ``sets`` is read several times and must have a unique ``name`` and a non-empty array of distinct ``items``.
    The result includes at least the top ``best`` matches for each set, ranked by similarity and then name.
    If ``connected`` is true, it also preserves the connected components of the full similarity graph.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    # Replace names with order-preserving surrogate IDs until the candidate pairs are verified.
    sets_with_ids = (
        sets.select("name", "items")
        .orderBy("name")
        .withColumn("number", F.monotonically_increasing_id())
    )
    set_lookup = Lookup(sets_with_ids, "number")
    sized_sets = set_lookup.rows.select(
        F.col("number").alias("name"), "items", F.size("items").alias("size")
    )
    short_candidates, long_candidates = run_concurrently(
        sets.sparkSession,
        lambda: _find_short_set_candidates(
            sized_sets.filter(F.col("size") <= _MAX_SHORT_SET_SIZE),
            threshold,
            best,
            connected,
        ),
        lambda: _find_long_set_candidates(sized_sets, threshold),
    )
    candidates = checkpoint(
        short_candidates.union(long_candidates)
        .distinct()
        .toDF("number", "partner_number")
    )
    partner_lookup = set_lookup.renamed(
        number="partner_number", name="partner", items="theirs"
    )
    pairs_with_items = partner_lookup.join(set_lookup.join(candidates))
    intersection_size = F.col("shared_count")
    union_size = F.col("sizes") - F.col("shared_count")
    return (
        pairs_with_items.select(
            "name",
            "partner",
            F.size(F.array_intersect("items", "theirs")).alias("shared_count"),
            (F.size("items") + F.size("theirs")).alias("sizes"),
        )
        .filter(_meets_threshold(intersection_size, union_size, threshold))
        .select(
            "name",
            "partner",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _find_short_set_candidates(
    sets: DataFrame, threshold: Fraction, best: int, connected: bool
) -> DataFrame:
    counts_by_size = dict(sets.groupBy("size").count().collect())
    masks = _build_subset_masks(threshold, min(counts_by_size, default=1))
    subset_count = sum(
        count * len(masks[size]) for size, count in counts_by_size.items()
    )
    num_tasks = get_task_count_for_rows(
        sets.sparkSession, subset_count, _SUBSETS_PER_TASK
    )
    # Keep one extra candidate, because a set may appear among its own top matches.
    subsets = _with_subset_leaders(
        _hash_subsets(sets.repartition(num_tasks, "name"), masks), best + 1, num_tasks
    )

    overlap = F.col("subset_size")
    union_size = F.col("size") + F.col("partner_size") - overlap
    pairs = (
        subsets.select("name", "size", overlap, F.inline("leaders"))
        .filter(
            (F.col("name") != F.col("partner"))
            & _meets_threshold(overlap, union_size, threshold)
        )
        .select("name", "partner", (overlap / union_size).alias("similarity"))
    )
    if not connected:
        # A subset gives a lower bound on similarity. Top matches also appear with their full overlap, so the max is exact.
        scored = (
            pairs.repartition(num_tasks, "name")
            .groupBy("name", "partner")
            .agg(F.max("similarity").alias("similarity"))
        )
        pairs = top_n_per_group(
            scored, ["name"], [F.desc("similarity"), F.asc("partner")], best
        )
    return pairs.select("name", "partner")


def _with_subset_leaders(subsets: DataFrame, count: int, num_tasks: int) -> DataFrame:
    """Add a ``leaders`` column with the first ``count`` sets of each size that contain the row's subset."""
    candidate = F.struct(
        F.col("name").alias("partner"), F.col("size").alias("partner_size")
    )
    key_shares = KeyShares.of(subsets, ["subset"])
    is_hot_key = key_shares.is_overfull(num_tasks)
    rank = F.row_number().over(
        Window.partitionBy(*_SUBSET_HASHES, "size").orderBy("name")
    )
    leaders = F.collect_list(F.when(F.col("place") <= count, candidate)).over(
        Window.partitionBy(*_SUBSET_HASHES)
    )
    ranked = (
        subsets.filter(~is_hot_key)
        .repartition(num_tasks, "subset")
        .withColumn("place", rank)
    )
    regular_subsets = ranked.withColumn("leaders", leaders).drop("place")
    if not key_shares.pieces(num_tasks):
        return regular_subsets

    # Repartitioning hot keys would overload a task, so aggregate their leaders separately and join them back.
    hot_subsets = subsets.filter(is_hot_key)
    top_sets = top_n_per_group(
        hot_subsets, [*_SUBSET_HASHES, "size"], [F.col("name")], count
    )
    hot_leaders = top_sets.groupBy(*_SUBSET_HASHES).agg(
        F.collect_list(candidate).alias("leaders")
    )
    return regular_subsets.unionByName(
        Lookup(hot_leaders, *_SUBSET_HASHES).join(hot_subsets)
    )


def _build_subset_masks(threshold: Fraction, min_size: int) -> list[list[int]]:
    """Return, per set size, bitmasks of the subsets large enough to match a set of at least ``min_size`` items."""

    def can_meet_threshold(overlap: int, size: int) -> bool:
        return overlap >= threshold * (size + max(min_size - overlap, 0))

    return [
        [
            mask
            for mask in range(1, 2**size)
            if can_meet_threshold(mask.bit_count(), size)
        ]
        for size in range(_MAX_SHORT_SET_SIZE + 1)
    ]


def _hash_subsets(sets: DataFrame, masks: list[list[int]]) -> DataFrame:
    """Explode each set into one row per bitmask for its size, with the hashes of the selected subset."""
    mask, size = F.col("mask"), F.col("size")

    def xor_selected_hashes(hashes_col: str) -> Column:
        bits = range(_MAX_SHORT_SET_SIZE)
        selected = [
            F.when(F.getbit(mask, F.lit(bit)) == 1, F.get(hashes_col, bit)).otherwise(0)
            for bit in bits
        ]
        return with_pushdown_barrier(
            reduce(lambda left, right: left.bitwiseXOR(right), selected)
        )

    item_hashes = [
        F.transform("items", lambda item: hash_fn(item)).alias(key)
        for key, hash_fn in _SUBSET_HASHES.items()
    ]
    masks_for_size = F.get(
        F.from_json(F.lit(json.dumps(masks)), "array<array<int>>"), size
    )
    subsets = sets.select("name", size, *item_hashes).withColumn(
        "mask", F.explode(masks_for_size)
    )
    for key in _SUBSET_HASHES:
        subsets = subsets.withColumn(key, xor_selected_hashes(key))
    return subsets.select(
        "name", size, *_SUBSET_HASHES, F.bit_count(mask).alias("subset_size")
    )


def _find_long_set_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs that involve a long set, in both directions.

    Similar sets share the signature of the least frequent items in their intersection.
    """
    size = F.col("size")
    partner_size = F.col("partner_size")
    sorted_sets = checkpoint(
        _sort_items_by_frequency(
            sets.filter(size >= math.ceil((_MAX_SHORT_SET_SIZE + 1) * threshold))
        )
    )
    tiers = F.array(
        *(F.struct(*map(F.lit, tier)) for tier in _get_signature_tiers(threshold))
    )
    tiered = repartition_by_keys(sorted_sets, "name").select(
        "*", F.inline(tiers).alias("least", "greatest", "length")
    )
    # The larger set's tier determines the signature length, so the smaller set emits signatures for every tier it could match.
    larger = _build_signatures(
        tiered.filter(size.between(F.col("least"), F.col("greatest"))),
        _ceil_fraction(size, threshold),
    )
    eligible = tiered.filter(
        (size <= F.col("greatest")) & _meets_threshold(size, F.col("least"), threshold)
    )
    smaller = _build_signatures(
        eligible,
        _ceil_fraction(size + F.greatest(size, "least"), threshold / (1 + threshold)),
    )
    smaller = Lookup(
        smaller.toDF("signature", "partner", "partner_size", "partner_most"),
        "signature",
    )
    max_overlap = F.least("most_shared", "partner_most")
    pairs = (
        smaller.join(larger, "inner")
        .filter(
            (partner_size < size)
            | ((partner_size == size) & (F.col("partner") < F.col("name")))
        )
        .filter(
            _meets_threshold(max_overlap, size + partner_size - max_overlap, threshold)
        )
    )
    return symmetrize_edges(pairs.select("name", "partner").distinct())


def _get_signature_tiers(threshold: Fraction) -> list[tuple[int, int, int]]:
    """Return ``(min_size, max_size, signature_length)`` for each size tier of long sets."""
    tiers, min_size = [], _MAX_SHORT_SET_SIZE + 1
    for length in range(
        min(_MAX_SIGNATURE_LENGTH, math.ceil(min_size * threshold)), 1, -1
    ):
        # The most items a set can have outside the overlap without exceeding the signature limit.
        max_unmatched = max(
            unmatched
            for unmatched in range(64)
            if math.comb(unmatched + length, length) <= _MAX_SIGNATURES
        )
        max_size = (
            math.ceil((max_unmatched + 1) / max(1 - threshold, Fraction(1, 2**20))) - 1
        )
        if max_size >= min_size:
            tiers.append((min_size, max_size, length))
            min_size = max_size + 1
    return [*tiers, (min_size, 2**31 - 1, 1)]


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return ``name, size, hashes``, with each set's item hashes sorted by ascending item frequency."""
    items = sets.select("name", "size", F.explode("items").alias("item"))
    items_with_counts = Lookup(items.groupBy("item").count(), "item").join(items)
    sorted_hashes = F.sort_array(
        F.collect_list(F.struct("count", F.xxhash64("item").alias("hash")))
    )["hash"]
    return items_with_counts.groupBy("name", "size").agg(sorted_hashes.alias("hashes"))


def _build_signatures(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Return ``signature, name, size, most_shared`` for each combination of ``length`` items that could start an overlap."""
    length, index = F.col("length"), F.col("index")
    df = sets.withColumns(
        {
            "spare": (F.col("size") - min_overlap).cast("int"),
            "index": F.lit(-1),
            "signature": length,
        }
    )
    for step in range(_MAX_SIGNATURE_LENGTH):
        next_indexes = F.when(
            step < length, F.sequence(index + 1, F.col("spare") + step)
        ).otherwise(F.array(index))
        df = df.withColumn("index", F.explode(next_indexes))
        df = df.withColumn("signature", F.xxhash64("signature", F.get("hashes", index)))
    return df.select(
        "signature",
        "name",
        "size",
        (length + F.col("size") - index - 1).alias("most_shared"),
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _ceil_fraction(value: Column, fraction: Fraction) -> Column:
    return integer_divide(
        value * fraction.numerator + fraction.denominator - 1, fraction.denominator
    )
