"""Weighted PageRank on an undirected graph, without expanding cliques into pairwise edges."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.spreading import get_task_count
from ovenbook.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)

# With the default damping and tolerance, two cycles of this length are enough to converge.
_STEPS_PER_CYCLE = 17
_MAX_CYCLES = 50
_PROPAGATIONS_PER_CHECKPOINT = 5
# Nodes above this degree have their links split across tasks to limit skew.
_LINKS_PER_PIECE = 50_000

PropagationStep = Callable[[DataFrame], DataFrame]


def pagerank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return ``name, score`` for every node, with a relative error of about ``tolerance``.

    ``edges`` has ``source, target, weight`` and must include both directions. ``cliques`` has
    ``clique, member, size``; each clique represents an edge of weight 1 between every pair of its members.
    """
    nodes, metrics = checkpoint_with_metrics(
        _index_nodes(edges, cliques),
        names=F.count("name"),
        links=total("links"),
        weight=total("total_weight"),
    )
    named_nodes = nodes.dropna(subset="name")
    uniform_score = 1 / max(metrics["names"], 1)
    iteration_session = _create_iteration_session(edges.sparkSession, metrics["links"])
    # Upper bound on the fraction of the error remaining after one cycle.
    contraction_factor = 1 / math.cosh(_STEPS_PER_CYCLE * math.acosh(1 / damping))
    # Without damping, each score would be the node's fraction of the total weight.
    initial_score = (1 - damping) * uniform_score + damping * F.col("total_weight") / (
        metrics["weight"] or 1
    )
    scores = materialize(
        named_nodes.select("node", "pieces", initial_score.alias("score")),
        iteration_session,
    )

    with ExitStack() as stack:
        link_dfs = [
            materialize(df, iteration_session).repartition("source", "piece")
            for df in _build_links(nodes, edges, cliques)
        ]
        for df in link_dfs:
            stack.callback(df.persist().unpersist)
        steps = list(_build_cycle_steps(link_dfs, damping, uniform_score))
        for _ in range(_MAX_CYCLES):
            scores, max_change = _run_cycle(scores, steps)
            if max_change * contraction_factor < tolerance:
                return named_nodes.join(scores, "node").select("name", "score")
    raise RuntimeError(f"PageRank did not reach a relative error of {tolerance}")


def _create_iteration_session(spark: SparkSession, num_links: int) -> SparkSession:
    """Clone the session, configured so that chained steps are planned once (no AQE) and reuse generated code."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.useIdInClassName", "false")
    session.conf.set(
        "spark.sql.shuffle.partitions",
        min(get_task_count(spark), 2 + num_links // _LINKS_PER_PIECE),
    )
    return session


def _run_cycle(
    initial_scores: DataFrame, steps: list[PropagationStep]
) -> tuple[DataFrame, float]:
    """Apply all propagation steps and return the updated scores and their maximum relative change."""
    scores = initial_scores
    for i, step in enumerate(steps):
        scores = step(
            checkpoint(scores)
            if i and i % _PROPAGATIONS_PER_CHECKPOINT == 0
            else scores
        )
    comparison_df = scores.join(
        initial_scores.select("node", F.col("score").alias("before")), "node"
    )
    scores, metrics = materialize_with_metrics(
        comparison_df, most=F.max(F.abs(F.try_divide("before", "score") - 1))
    )
    return scores, metrics["most"] or 0.0


def _build_cycle_steps(
    link_dfs: list[DataFrame], damping: float, uniform_score: float
) -> Iterator[PropagationStep]:
    """Yield the steps for one cycle of Chebyshev-accelerated power iteration.

    An undirected graph has real eigenvalues, so Chebyshev step sizes apply. With the default damping they
    converge in less than a third of the iterations, and therefore of the shuffles.
    """
    *gather_dfs, scatter_df = link_dfs
    score = F.col("score")
    for step in range(_STEPS_PER_CYCLE):
        step_size = 1 / (
            1 - damping * math.cos(math.pi * (step + 0.5) / _STEPS_PER_CYCLE)
        )
        yield from (
            _build_propagation_step(df, sent=score, kept=score) for df in gather_dfs
        )
        retained_score = (1 - step_size) * score + step_size * (
            1 - damping
        ) * uniform_score
        yield _build_propagation_step(
            scatter_df, sent=step_size * damping * score, kept=retained_score
        )


def _build_propagation_step(
    links: DataFrame, sent: Column, kept: Column
) -> PropagationStep:
    """Build a step that sums each node's weighted incoming ``sent`` values, plus ``kept`` via its self-loop."""
    salt = F.expr("explode(sequence(0, pieces - 1)) AS piece")
    message_cols = [
        F.expr("node AS source"),
        salt,
        sent.alias("sent"),
        kept.alias("kept"),
    ]
    aggregations = [
        F.expr("max(target_pieces) AS pieces"),
        F.expr("sum(sent * share + if(source = target, kept, 0)) AS score"),
    ]

    def propagate(scores: DataFrame) -> DataFrame:
        joined_df = links.join(
            scores.select(*message_cols).hint("shuffle_hash"), ["source", "piece"]
        )
        return (
            joined_df.groupBy("target")
            .agg(*aggregations)
            .withColumnRenamed("target", "node")
        )

    return propagate


def _index_nodes(edges: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Assign each name and clique a ``node`` id, ``total_weight``, degree (``links``) and salt count (``pieces``)."""
    endpoints = edges.select(
        F.col("source").alias("name"), "weight", F.lit(0).alias("memberships")
    )
    keys = ["name"]
    if cliques is not None:
        members = cliques.select("member", F.col("size") - 1, F.lit(1))
        endpoints = endpoints.union(members).unionByName(
            cliques.select("clique"), allowMissingColumns=True
        )
        keys.append("clique")
    nodes = endpoints.groupBy(*keys).agg(
        F.sum("weight").alias("total_weight"),
        F.sum("memberships").alias("memberships"),
        F.count("*").alias("links"),
    )
    num_salts = F.ceil(F.col("links") / _LINKS_PER_PIECE).cast("int")
    return nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "pieces": num_salts}
    )


def _build_links(
    nodes: DataFrame, edges: DataFrame, cliques: DataFrame | None
) -> list[DataFrame]:
    """Build the link tables that gather member contributions into cliques, if any, and then scatter all scores.

    A clique sends its full sum to every member, and each member's self-loop subtracts its own contribution.
    """
    endpoint = F.struct("node", "pieces", "total_weight")
    inverse_weight = 1 / F.col("sender.total_weight")
    endpoints = nodes.withColumns({"sender": endpoint, "receiver": endpoint})
    named_nodes = endpoints.dropna(subset="name")
    node_lookup = Lookup(named_nodes.select("name", "sender"), "name")
    indexed_edges = node_lookup.renamed(name="target", sender="receiver").join(
        node_lookup.renamed(name="source").join(edges)
    )
    self_loops = _select_link_columns(
        named_nodes, -F.col("memberships") * inverse_weight
    )
    scatter_df = _select_link_columns(
        indexed_edges, F.col("weight") * inverse_weight
    ).union(self_loops)
    if cliques is None:
        return [scatter_df]

    clique_lookup = Lookup(
        endpoints.dropna(subset="clique").select("clique", "receiver"), "clique"
    )
    member_to_clique = clique_lookup.join(
        node_lookup.renamed(name="member").join(cliques)
    )
    clique_to_member = member_to_clique.select("receiver", "sender").toDF(
        "sender", "receiver"
    )
    gather_df = _select_link_columns(member_to_clique, inverse_weight).union(
        _select_link_columns(named_nodes, F.lit(0.0))
    )
    return [
        gather_df,
        scatter_df.union(_select_link_columns(clique_to_member, F.lit(1.0))),
    ]


def _select_link_columns(endpoints: DataFrame, weight: Column) -> DataFrame:
    return endpoints.select(
        F.col("sender.node").alias("source"),
        F.pmod(F.xxhash64("receiver.node"), F.col("sender.pieces"))
        .cast("int")
        .alias("piece"),
        F.col("receiver.node").alias("target"),
        F.col("receiver.pieces").alias("target_pieces"),
        weight.alias("share"),
    )
