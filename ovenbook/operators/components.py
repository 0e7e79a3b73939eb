"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020), with per-partition union-find."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.operators.joins import Lookup
from ovenbook.sources.scratch import Workspace, checkpoint

_LINKS_PER_TASK = 250_000


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of ``node_col`` in the two-column ``edges``.

    Each iteration repartitions the edges evenly and relabels every node with the lowest-hash node connected to it
    within any one partition. This removes a constant fraction of the nodes regardless of graph topology, so even
    a long chain converges in a logarithmic number of iterations.
    """
    df = df.withColumn("component", F.col(node_col))
    edge_cols = ("component", "other")
    edges = edges.toDF(*edge_cols)
    with Workspace(df.sparkSession) as workspace:
        for seed in count():
            canonical_edges = edges.filter(F.col("component") != F.col("other")).select(
                F.least(*edge_cols), F.greatest(*edge_cols)
            )
            edges, metrics = workspace.table_measuring(
                canonical_edges.toDF(*edge_cols).distinct(), links=F.count("*")
            )
            if not metrics["links"]:
                return checkpoint(df)
            relabel_lookup = _build_relabel_lookup(
                edges.repartition(math.ceil(metrics["links"] / _LINKS_PER_TASK)), seed
            )
            df = (
                _relabel_components(df, relabel_lookup)
                if relabel_lookup.is_small
                else workspace.table(_relabel_components(df, relabel_lookup))
            )
            edges = _relabel_components(
                _relabel_components(edges, relabel_lookup),
                relabel_lookup.renamed(component="other"),
            )


def _build_relabel_lookup(edges: DataFrame, seed: int) -> Lookup:
    def find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
        roots = np.arange(num_nodes)
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        return roots

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each node to the lowest-hash node in its local component. Each consecutive pair of rows is one edge."""
        if batches := list(batches):
            endpoints = pa.concat_batches(batches)
            node_ids = endpoints["component"].dictionary_encode().indices.to_numpy()
            _, first_indices = np.unique(node_ids, return_index=True)
            hash_order = endpoints["hash"].to_numpy()[first_indices].argsort()
            sorted_nodes = endpoints.take(first_indices[hash_order])
            roots = find_roots(
                *hash_order.argsort()[node_ids].reshape(-1, 2).T, len(first_indices)
            )
            yield sorted_nodes.take(roots).append_column(
                "node", sorted_nodes["component"]
            )

    endpoints = edges.select(
        F.explode(F.array("component", "other")).alias("component")
    )
    endpoints = endpoints.withColumn("hash", F.xxhash64(F.lit(seed), "component"))
    candidate_labels = endpoints.mapInArrow(
        label_partition, endpoints.withColumn("node", F.col("component")).schema
    )
    labels = candidate_labels.groupBy("node").agg(F.min_by("component", "hash"))
    return Lookup(labels.toDF("component", "moves_to"), "component")


def _relabel_components(df: DataFrame, relabel_lookup: Lookup) -> DataFrame:
    (node_col,) = relabel_lookup.keys
    return (
        relabel_lookup.join(df)
        .withColumn(node_col, F.coalesce("moves_to", node_col))
        .drop("moves_to")
    )
