"""Find the few edges in MinHash buckets that determine the connected components, without enumerating all pairs.

``members_df`` has one row per ``bucket`` and ``node``. Buckets of any size are split into blocks, and each task
processes *tiles* of one or two blocks.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.batches import flatten_binary_array
from ovenbook.llm.odd_sketches import (
    SKETCH_BITS,
    hamming_distances,
    estimate_similarity,
    similarity_lower_bound,
)
from ovenbook.llm.shingles import shingle_sets
from ovenbook.operators.joins import Lookup
from ovenbook.operators.spreading import get_task_count

BLOCK_MEMBERS = 512
# Texts may be shuffled with the members, so a longer text counts as several members when sizing blocks.
_SHINGLES_PER_MEMBER = 256
_PAIR_PREDICATES = (np.not_equal, np.greater)
Tile = dict[str, np.ndarray]


def nearest_pairs(members_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each node with at most two neighbours: the nearest overall and the nearest with a lower id.

    The lower-id pairs form a spanning tree of each duplicate cluster. ``members_df`` requires ``sketch``, plus each
    bucket's ``size`` and ``first`` node, which is replicated to all of the bucket's blocks.
    """
    min_similarity = similarity_lower_bound(threshold_pct / 100)

    def find_nearest(block: Tile) -> tuple[np.ndarray, ...]:
        nodes = block["node"]
        distances = hamming_distances(block["sketch"], block["sketch"])
        distances = np.stack(
            [
                np.where(pred(nodes[:, None], nodes), distances, SKETCH_BITS)
                for pred in _PAIR_PREDICATES
            ]
        )
        kinds, rows = np.nonzero(
            estimate_similarity(distances.min(axis=2)) >= min_similarity
        )
        columns = distances.argmin(axis=2)[kinds, rows]
        return nodes[rows], nodes[columns], kinds, distances[kinds, rows, columns]

    blocks = _block_count(F.col("size"))
    block_ids = F.when(
        F.col("node") == F.col("first"), F.sequence(F.lit(0), blocks - 1)
    ).otherwise(F.array(_assign_block(blocks)))
    tiled_df = members_df.withColumn("block", F.explode(block_ids)).withColumn(
        "tile", F.xxhash64("bucket", "block")
    )
    candidates_df = _apply_per_tile(
        tiled_df.select("node", "tile", "sketch"),
        find_nearest,
        "node",
        "other",
        "kind",
        "distance",
    )
    nearest_df = candidates_df.groupBy("node", "kind").agg(
        F.min(F.struct("distance", "other"))["other"].alias("other")
    )
    return nearest_df.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ).distinct()


def get_unresolved_members(members_df: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the heaviest (``main``) component and the weight in and outside it."""
    components_df = members_df.groupBy("bucket", "component").agg(
        F.sum(_member_weight()).alias("weight"), F.count("*").alias("size")
    )
    buckets_df = components_df.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.max("weight").alias("in_main"),
        (F.sum("weight") - F.max("weight")).alias("in_rest"),
    )
    return Lookup(buckets_df.filter("in_rest > 0"), "bucket").join(
        members_df.drop(*buckets_df.columns[1:]), "inner"
    )


def merge_buckets(members_df: DataFrame) -> DataFrame:
    """Merge unresolved buckets that share a ``main`` component when doing so reduces the number of pairs.

    A duplicate cluster fills one bucket in every band, each with nearly the same members.
    """
    nodes_df = members_df.groupBy("main", "component", "node", "n_shingles").agg(
        F.sum("in_rest").alias("meetings")
    )
    n_merged_pairs = F.count("*") * F.sum(
        F.when(F.col("component") != F.col("main"), _member_weight())
    ).cast("double")
    n_unmerged_pairs = F.sum(F.col("meetings").cast("double"))
    to_merge_df = (
        nodes_df.groupBy("main")
        .agg((n_merged_pairs < n_unmerged_pairs).alias("pays"))
        .filter("pays")
    )
    bucket = F.when(F.col("pays"), F.xxhash64("main")).otherwise(F.col("bucket"))
    rebucketed_df = (
        Lookup(to_merge_df, "main")
        .join(members_df)
        .withColumn("bucket", bucket)
        .select(*members_df.columns)
    )
    return rebucketed_df.dropDuplicates(["bucket", "node"])


def build_candidate_tiles(members_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``node, tile, side`` for members whose sketch and size allow a match with another component in the tile.

    ``members_df`` comes from ``get_unresolved_members`` and requires ``sketch`` and ``n_shared``, an upper bound on the
    shingles a node shares with any other member. Blocks of the main component are never compared with each other.
    """

    def filter_candidates(tile: Tile) -> tuple[np.ndarray, ...]:
        left, right, candidate_mask = _find_candidate_pairs(
            tile, tile["n_shared"], threshold_pct
        )
        candidate_indices = np.union1d(
            left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
        )
        return (
            tile["node"][candidate_indices],
            tile["tile"][candidate_indices],
            tile["side"][candidate_indices],
        )

    rest_blocks = _block_count(F.col("in_rest"))
    main_blocks = _block_count(F.col("in_main"))
    is_main = F.col("component") == F.col("main")
    block = F.when(is_main, rest_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(rest_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), rest_blocks + F.when(is_main, 0).otherwise(main_blocks) - 1
    )
    tiled_df = members_df.withColumn("partner", F.explode(partner_blocks)).select(
        *("node", "component", "n_shingles", "n_shared", "sketch"),
        F.xxhash64(
            "bucket", F.least(block, "partner"), F.greatest(block, "partner")
        ).alias("tile"),
        F.signum(block - F.col("partner")).cast("int").alias("side"),
    )
    return _apply_per_tile(tiled_df, filter_candidates, "node", "tile", "side")


def find_component_edges(
    tiles_df: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return edges between components, verified on full shingle sets. Each tile emits only a spanning forest.

    ``tiles_df`` comes from ``build_candidate_tiles`` and requires ``component``, ``n_shingles``, ``sketch`` and ``text``.
    """

    def find_spanning_edges(tile: Tile) -> np.ndarray:
        left, right, candidate_mask = _find_candidate_pairs(
            tile, tile["n_shingles"], threshold_pct
        )
        shingles = shingle_sets(tile["text"], shingle_words)
        labels = tile["component"].copy()
        edges = []
        for i, row_mask in zip(left.tolist(), candidate_mask):
            for j in right[row_mask & (labels[right] != labels[i])].tolist():
                if labels[i] != labels[j] and are_similar(
                    shingles[i], shingles[j], threshold_pct
                ):
                    edges.append((labels[i], labels[j]))
                    labels[labels == labels[j]] = labels[i]
        return np.array(edges, np.int64).reshape(-1, 2).T

    return _apply_per_tile(tiles_df, find_spanning_edges, "node", "other").distinct()


def are_similar(shingles: np.ndarray, other: np.ndarray, threshold_pct: int) -> bool:
    overlap = len(np.intersect1d(shingles, other, assume_unique=True))
    return 100 * overlap >= threshold_pct * (len(shingles) + len(other) - overlap)


def _find_candidate_pairs(
    tile: Tile, max_shared: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right member indices and a mask of the pairs that could connect two components."""
    left = np.flatnonzero(tile["side"] <= 0)
    right = np.flatnonzero(tile["side"] >= 0)
    max_overlap = np.minimum.outer(max_shared[left], max_shared[right])
    mask = 100 * max_overlap >= threshold_pct * (
        np.add.outer(tile["n_shingles"][left], tile["n_shingles"][right]) - max_overlap
    )
    mask &= np.not_equal.outer(tile["component"][left], tile["component"][right])
    estimates = estimate_similarity(
        hamming_distances(tile["sketch"][left], tile["sketch"][right])
    )
    return (
        left,
        right,
        mask & (estimates >= similarity_lower_bound(threshold_pct / 100)),
    )


def _member_weight() -> Column:
    return F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_MEMBER), F.lit(BLOCK_MEMBERS)
    )


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_MEMBERS)


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), blocks)


def _apply_per_tile(
    tiled_df: DataFrame,
    func: Callable[[Tile], tuple[np.ndarray, ...]],
    *output_cols: str,
) -> DataFrame:
    """Apply ``func`` to the columns of each ``tile`` with more than one member. It must return integer columns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            columns = {
                name: np.asarray(members[name])
                for name in members.column_names
                if name != "sketch"
            }
            columns["sketch"] = (
                flatten_binary_array(members["sketch"])[0]
                .view(np.uint64)
                .reshape(-1, SKETCH_BITS // 64)
            )
            offsets = np.append(0, np.cumsum(batch["members"].value_lengths()))
            tiles = (
                {name: values[start:stop] for name, values in columns.items()}
                for start, stop in pairwise(offsets)
            )
            yield pa.record_batch(
                [
                    np.concatenate(parts, dtype=np.int64)
                    for parts in zip(*map(func, tiles))
                ],
                output_cols,
            )

    partitioned_df = tiled_df.repartition(get_task_count(tiled_df.sparkSession), "tile")
    grouped_df = partitioned_df.groupBy("tile").agg(
        F.sort_array(F.collect_list(F.struct(*tiled_df.columns))).alias("members")
    )
    return grouped_df.filter(F.size("members") > 1).mapInArrow(
        process_batches, ", ".join(f"{name} bigint" for name in output_cols)
    )
