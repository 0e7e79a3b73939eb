"""Aggregation on high-cardinality keys, such as entire order lines.

A plain ``groupBy`` first runs a partial aggregation that builds a hash table of each task's input. For nearly unique
keys this barely reduces the data, and the table takes over ten times the size of the task's Parquet input in memory.
This module shuffles first instead, scaling the task count to the row count. Only hot keys that would overload a task
are aggregated map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ovenbook.operators.key_shares import KeyShares
from ovenbook.operators.spreading import get_task_count_for_rows

_ROWS_PER_TASK = 500_000


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``. ``df`` is read several times, including once eagerly."""
    key_shares = KeyShares.of(df, keys)
    num_tasks = get_task_count_for_rows(
        df.sparkSession, key_shares.total, _ROWS_PER_TASK
    )
    is_hot_key = key_shares.is_overfull(num_tasks)
    small_groups = (
        df.filter(~is_hot_key)
        .repartition(num_tasks, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return small_groups.union(df.filter(is_hot_key).groupBy(*keys).agg(*aggregates))
