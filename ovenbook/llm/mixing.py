"""Resample a corpus to target sizes by computing the number of copies of each document in the training mix."""

from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import unique_column_name
from ovenbook.llm.corpus import read_documents, word_count
from ovenbook.llm.entropy_balancing import balanced_rate
from ovenbook.operators.joins import Lookup, join_null_safe
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.scratch import checkpoint, materialize

# Column name -> column value (may be None) -> target size in the mix.
Targets = Mapping[str, Mapping[str | None, float]]

SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
MAX_TARGETS = 200_000
_DRAW_BITS = 62
_SLICE_BITS = 12


def mix_documents(
    docs: DataFrame,
    size: Column,
    targets: Targets,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampling ``rate`` and integer number of ``copies``, at most ``max_copies``.

    The rates satisfy all ``targets`` jointly (e.g. per source and per language); infeasible targets raise an error.
    Values without a target are unconstrained. Rows with equal values in the target columns form a cell and share a
    rate. Each row gets ``floor(rate)`` copies, and the rows with the lowest hashes of ``doc_id`` and ``seed`` get one
    more, until the cell is within half a document of its target size. The result is deterministic, and rows in a cell
    with duplicate or null ids get the same number of copies. Null and negative sizes are treated as 0.

    Only ids and sizes are shuffled, unless there are too many cells to broadcast.
    """
    cell = F.struct(
        *(
            F.col(name).cast("string").alias(f"by_{index}")
            for index, name in enumerate(targets)
        )
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _DRAW_BITS)
    clamped_size = F.greatest(size.cast("bigint"), F.lit(0))
    draws = materialize(
        docs.select(cell.alias("cell"), draw.alias("draw"), clamped_size.alias("size"))
    )
    draws = draws.withColumn("slice", F.shiftright("draw", _DRAW_BITS - _SLICE_BITS))
    slices = checkpoint(draws.groupBy("cell", "slice").agg(F.sum("size").alias("size")))

    cells = checkpoint(
        _with_constraints(
            slices.groupBy("cell").agg(F.sum("size").alias("size")), targets
        )
    )
    target_sizes = np.array(
        [target for values in targets.values() for target in values.values()], float
    )
    rates = cells.select(
        "cell",
        F.round(balanced_rate(cells, target_sizes, max_copies), 12).alias("rate"),
    )

    join_key = unique_column_name(docs, "cell")
    plan_col = unique_column_name(docs, "plan")
    plans = rates.join(_compute_cutoffs(draws, slices, rates), "cell", "left").select(
        "cell", F.struct("rate", "cutoff")
    )
    docs_with_plan = Lookup(plans.toDF(join_key, plan_col), join_key).join(
        docs.withColumn(join_key, cell)
    )
    rate = F.col(plan_col)["rate"]
    extra_copy = F.when(draw < F.col(plan_col)["cutoff"], 1).otherwise(0)
    return docs_with_plan.withColumns(
        {"rate": rate, "copies": F.floor(rate) + extra_copy}
    ).drop(join_key, plan_col)


def repeated(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def source_sizes(
    docs: DataFrame, size: Column, max_sources: int = MAX_TARGETS
) -> dict[str | None, int]:
    """Return the total size per ``source``, ordered by code point with null last.

    Raises ValueError if there are more than ``max_sources`` sources.
    """
    totals = docs.groupBy("source").agg(F.sum(F.greatest(size, F.lit(0))))
    sizes = dict(totals.orderBy(F.asc_nulls_last("source")).take(max_sources + 1))
    if len(sizes) > max_sources:
        raise ValueError(
            f"there are more than {max_sources} sources; group them, or raise max_sources"
        )
    return sizes


def weighted_targets(
    sizes: Mapping[Hashable, int],
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_copies: int = MAX_COPIES,
) -> dict[Hashable, float]:
    """Allocate the sum of ``sizes`` in proportion to positive ``weights``, cycling through the weights as needed.

    Each target is capped at ``max_copies`` times its source's size; the excess is redistributed to the other sources.
    """
    weight_map = dict(zip(sizes, cycle(map(Fraction, weights))))
    remaining = Fraction(sum(sizes.values()))
    remaining_weight = sum(weight_map.values())
    targets = {}
    for source in sorted(sizes, key=lambda source: sizes[source] / weight_map[source]):
        target = min(
            remaining * weight_map[source] / remaining_weight,
            max_copies * sizes[source],
        )
        remaining, remaining_weight, targets[source] = (
            remaining - target,
            remaining_weight - weight_map[source],
            float(target),
        )
    return {source: targets[source] for source in sizes}


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    docs = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sizes = source_sizes(docs, F.col("size"))
    targets = weighted_targets(sizes)
    sources = create_literal_df(
        spark,
        zip(sizes, sizes.values(), targets.values()),
        "source string, source_size bigint, target double",
    )
    mixed = join_null_safe(
        mix_documents(docs, F.col("size"), {"source": targets}),
        F.broadcast(sources),
        ["source"],
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def _with_constraints(cells: DataFrame, targets: Targets) -> DataFrame:
    """Add ``constraints``, the indices of the targets that each cell contributes to."""
    offset = 0
    for index, values in enumerate(targets.values()):
        target_ids = create_literal_df(
            cells.sparkSession,
            enumerate(values, offset),
            f"number_{index} int, value string",
        )
        join_condition = F.col("cell")[f"by_{index}"].eqNullSafe(F.col("value"))
        cells = cells.join(F.broadcast(target_ids), join_condition, "left").drop(
            "value"
        )
        offset += len(values)
    constraints = F.array_compact(
        F.array(*(f"number_{index}" for index in range(len(targets))))
    )
    return cells.select("cell", "size", constraints.alias("constraints"))


def _compute_cutoffs(
    draws: DataFrame, slices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute each cell's ``draw`` threshold, below which rows get one extra copy.

    Cumulative sizes over a cell's 4,096 hash slices locate the slice containing the cutoff, so only it is sorted.
    """
    cell_window = Window.partitionBy("cell")
    quota = F.sum("size").over(cell_window) * (F.col("rate") - F.floor("rate"))
    preceding_size = F.sum("size").over(cell_window.orderBy("slice")) - F.col("size")
    remaining_quotas = slices.join(rates, "cell").withColumn(
        "quota", quota - preceding_size
    )
    cutoff_slices = remaining_quotas.filter(
        (F.col("quota") >= 0) & (F.col("quota") < F.col("size"))
    )

    candidates = Lookup(
        cutoff_slices.select("cell", "slice", "quota"), "cell", "slice"
    ).join(draws, "inner")
    candidates = candidates.groupBy("cell", "draw", "quota").agg(
        F.sum("size").alias("size")
    )
    within_quota = F.sum("size").over(cell_window.orderBy("draw")) - F.col(
        "size"
    ) / 2 < F.col("quota")
    cutoff = F.coalesce(F.max(F.when(F.col("fits"), F.col("draw") + 1)), F.min("draw"))
    return (
        candidates.withColumn("fits", within_quota)
        .groupBy("cell")
        .agg(cutoff.alias("cutoff"))
    )
