"""Order-level reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import with_pushdown_barrier, integer_divide
from ovenbook.functions.dates import to_wall_clock_seconds, seconds_to_timestamp_ntz
from ovenbook.functions.money import is_finite, line_total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day, filter_sold_lines
from ovenbook.operators.ranks import Rank, compute_band_offsets, get_values_at_ranks
from ovenbook.sources.scratch import checkpoint, materialize
from ovenbook.sources.tables import read_table

_PERCENTILES = (50, 90, 99)
# Each day's orders are bucketed into 2**12 bands by the high bits of their sampling hash.
_SAMPLING_BAND_BITS = 12


def order_totals(sales: DataFrame) -> DataFrame:
    """Return each order's earliest timestamp, line count, units, total price and distinct pizza names."""
    return (
        filter_sold_lines(sales, "order_id")
        .withColumn(
            "order_second",
            with_pushdown_barrier(
                to_wall_clock_seconds(F.col("order_date"), F.col("order_time"))
            ),
        )
        .groupBy("order_id")
        .agg(
            seconds_to_timestamp_ntz(F.min("order_second")).alias("ordered_at"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_total()).alias("total_price"),
            F.sort_array(F.collect_set("pizza_name")).alias("pizza_names"),
        )
    )


def order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Return each month's order count and the mean, exact interpolated percentiles and maximum of order value."""
    lines = with_order_day(
        filter_sold_lines(sales, "order_id").filter(is_finite(F.col("price")))
    )
    # Rounding to eight decimals preserves real prices and removes floating-point error from summation order.
    order_value = (F.rint(F.sum(line_total()) * 1e8) / 1e8).alias("value")
    orders = lines.groupBy(
        F.substring("order_date", 1, 7).alias("order_month"), "order_id"
    ).agg(order_value)
    histogram = checkpoint(orders.groupBy("order_month", "value").count())

    interpolation_ranks = {
        f"{side}_{percent}": _neighbour_rank(percent, offset)
        for percent in _PERCENTILES
        for side, offset in (("below", 0), ("above", 1))
    }
    monthly_stats = histogram.groupBy("order_month").agg(
        F.sum("count").alias("order_count"),
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean_value"),
        F.max("value").alias("max_value"),
    )
    return monthly_stats.join(
        get_values_at_ranks(histogram, ["order_month"], interpolation_ranks),
        "order_month",
    ).select(
        "order_month",
        "order_count",
        "mean_value",
        *map(_interpolate_percentile, _PERCENTILES),
        "max_value",
    )


def _neighbour_rank(percent: int, offset: int) -> Rank:
    return lambda group_size: F.least(
        integer_divide((group_size - 1) * percent, 100) + 1 + offset, group_size
    )


def _interpolate_percentile(percent: int) -> Column:
    lower = F.col(f"below_{percent}")
    upper = F.col(f"above_{percent}")
    fraction = (F.col("order_count") - 1) * percent % 100 / 100
    return (lower + (upper - lower) * fraction).alias(f"p{percent}")


def sample_orders(sales: DataFrame, rate: float = 0.05, seed: int = 0) -> DataFrame:
    """Return a stratified sample of exactly ceil(n * ``rate``) of each day's n orders, with sampling weights.

    Each order ID is hashed with the seed and each day's lowest hashes are selected, so the sample is
    independent of partitioning and row order. Ranking within hash bands avoids a full sort of each day.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the sampling rate must be above 0 and at most 1, not {rate}")
    orders = materialize(
        with_order_day(filter_sold_lines(sales, "order_id"))
        .groupBy("order_id")
        .agg(
            F.min("order_day").alias("order_day"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
        )
    )
    sampling_hash = F.xxhash64(F.lit(seed), "order_id")
    banded_orders = orders.withColumn(
        "band", F.shiftright(sampling_hash, 64 - _SAMPLING_BAND_BITS)
    )
    group_size = F.col("group_size")
    sample_size = F.col("quota")
    band_offsets = compute_band_offsets(banded_orders, ["order_day"], F.lit(1))
    band_offsets = band_offsets.withColumn(
        "quota", F.ceil(group_size * F.lit(Decimal(str(rate)))).cast("bigint")
    )
    candidates = Lookup(
        band_offsets.filter(F.col("before") < sample_size), "order_day", "band"
    ).join(banded_orders, "inner")

    rank_in_band = F.row_number().over(
        Window.partitionBy("order_day", "band").orderBy(sampling_hash, "order_id")
    )
    sampled = candidates.withColumn("position", F.col("before") + rank_in_band).filter(
        F.col("position") <= sample_size
    )
    return sampled.select(
        *orders.columns, (group_size / sample_size).alias("sample_weight")
    )


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order lines into one row per order."""
    return order_totals(read_table(spark, data_dir, "pizza_sales"))


def run_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact order value percentiles per month."""
    return order_value_percentiles(read_table(spark, data_dir, "pizza_sales"))


def run_stratified_order_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of orders, stratified by day and weighted for quick estimates."""
    return sample_orders(read_table(spark, data_dir, "pizza_sales"), rate, seed)
