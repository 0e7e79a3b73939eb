"""Aggregation helpers, and date and hour spines for reporting totals without gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(aggregate).scalar()


def fill_missing_days(
    daily: DataFrame, keys: list[str], metric_cols: list[str]
) -> DataFrame:
    """Return a row per group for every ``order_day`` in the table's date range, filling missing days with 0.

    ``daily`` is read several times, so it should be checkpointed.
    """
    date_range = F.sequence(F.min("order_day"), F.max("order_day"))
    if keys:
        date_spine = (
            daily.select(*keys)
            .distinct()
            .withColumn("days", global_aggregate(daily, date_range))
        )
    else:
        date_spine = daily.agg(date_range.alias("days"))
    zero_rows = date_spine.select(
        *keys, F.explode("days"), *(F.lit(0).alias(name) for name in metric_cols)
    )
    return sum_by_keys(
        daily.select(*keys, "order_day", *metric_cols).union(zero_rows),
        *keys,
        "order_day"
    )


def build_hour_grid(spark: SparkSession, num_days: int) -> DataFrame:
    """Return zero-based ``day, order_hour`` for every hour of ``num_days`` days."""
    hours = spark.range(num_days * 24, numPartitions=1)
    return hours.select(
        (F.col("id") / 24).cast("int").alias("day"),
        (F.col("id") % 24).cast("int").alias("order_hour"),
    )
