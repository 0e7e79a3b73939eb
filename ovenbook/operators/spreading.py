"""Repartitioning helpers that increase parallelism before expensive per-row operations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if configured, with a minimum of one task per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def get_task_count_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return ``get_task_count``, increased if needed to keep tasks within ``rows_per_task`` rows."""
    return max(get_task_count(spark), math.ceil(row_count / rows_per_task))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all tasks by ``keys``, which should not be skewed.

    Adaptive query execution sizes tasks by their input, so it would coalesce a small table into one task even
    if each row then explodes into hundreds.
    """
    return df.repartition(get_task_count(df.sparkSession), F.xxhash64(*keys))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a plain scan only if it has fewer partitions than there are cores, which implies it is small."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )
