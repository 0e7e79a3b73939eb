"""Reports on daily and hourly demand, peak kitchen load and demand anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns, total
from ovenbook.functions.dates import seconds_to_date, seconds_to_timestamp_ntz
from ovenbook.functions.money import line_total
from ovenbook.operators.lines import (
    with_order_hour,
    with_order_second,
    with_order_day,
    filter_sold_lines,
)
from ovenbook.operators.menu import build_category_lookup
from ovenbook.operators.totals import build_hour_grid, fill_missing_days
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_table, read_tables

_BASELINE_WEEKS = 5


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    """Return daily orders, lines, units, returns, revenue and month-to-date revenue, including days without sales."""
    quantity = F.col("quantity")
    aggregations = {
        "order_count": F.count_distinct(F.when(quantity > 0, F.col("order_id"))),
        "line_count": F.count_if(quantity > 0),
        "units": F.sum(F.when(quantity > 0, quantity)),
        "returned_units": -F.sum(F.when(quantity < 0, quantity)),
        "revenue": F.sum(F.when(quantity > 0, line_total())),
    }
    daily = checkpoint(
        with_order_day(sales.groupBy("order_date").agg(*alias_columns(aggregations)))
    )
    mtd_window = Window.partitionBy(F.trunc("order_day", "month")).orderBy("order_day")
    return fill_missing_days(daily, [], list(aggregations)).withColumn(
        "month_to_date", F.sum("revenue").over(mtd_window)
    )


def weekday_hour_demand(sales: DataFrame) -> DataFrame:
    """Return lines, units, revenue and average units per trading day for each of the week's 168 hours."""
    aggregations = {
        "line_count": F.count("*"),
        "units": F.sum("quantity"),
        "revenue": F.sum(line_total()),
    }
    hourly = with_order_day(
        with_order_hour(filter_sold_lines(sales))
        .groupBy("order_date", "order_hour")
        .agg(*alias_columns(aggregations))
    )
    hour_grid = build_hour_grid(sales.sparkSession, 7).withColumn(
        "day_of_week", F.col("day") + 1
    )
    gap_filled = hourly.withColumn("day_of_week", F.dayofweek("order_day")).unionByName(
        hour_grid, allowMissingColumns=True
    )
    trading_days = F.size(
        F.collect_set("order_day").over(Window.partitionBy("day_of_week"))
    ).cast("bigint")
    return (
        gap_filled.withColumn("trading_days", trading_days)
        .groupBy("day_of_week", "order_hour")
        .agg(
            *(total(name).alias(name) for name in aggregations),
            F.max("trading_days").alias("trading_days"),
        )
        .withColumn(
            "units_per_day", F.zeroifnull(F.try_divide("units", "trading_days"))
        )
    )


def peak_kitchen_load(sales: DataFrame, minutes: int = 15) -> DataFrame:
    """Return each day's window of ``minutes`` with the most units, earliest on ties. Windows may cross midnight."""
    if not 0 < minutes <= 24 * 60:
        raise ValueError(
            f"a span must last between a minute and a day, not {minutes} minutes"
        )
    second = F.col("order_second")
    end_offset = minutes * 60 - 1
    per_second = (
        with_order_second(filter_sold_lines(sales))
        .groupBy(second)
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
    )
    # Sales just after midnight also count towards windows that started the previous day.
    partition_days = F.array_distinct(
        F.array(seconds_to_date(second), seconds_to_date(second - end_offset))
    )
    day_window = Window.partitionBy("order_day").orderBy(second)

    def sum_over_window(measure: str) -> Column:
        """Subtract two running sums, since a sliding frame would re-aggregate the whole window for every row."""
        end_frame, start_frame = (
            day_window.rangeBetween(Window.unboundedPreceding, bound)
            for bound in (end_offset, -1)
        )
        return (
            F.sum(measure).over(end_frame)
            - F.zeroifnull(F.sum(measure).over(start_frame))
        ).alias(f"peak_{measure}")

    window_totals = (
        per_second.withColumn("order_day", F.explode(partition_days))
        .select("order_day", second, sum_over_window("units"), sum_over_window("lines"))
        .filter(F.col("order_day") == seconds_to_date(second))
    )
    peak = F.struct(
        seconds_to_timestamp_ntz(second).alias("peak_start"), "peak_units", "peak_lines"
    )
    daily_peaks = window_totals.groupBy("order_day").agg(
        F.max_by(peak, F.struct("peak_units", -second)).alias("peak")
    )
    return daily_peaks.select("order_day", "peak.*")


def find_demand_anomalies(
    sales: DataFrame, categories: DataFrame, min_difference: int = 10
) -> DataFrame:
    """Return the days when a category's units were at least double or at most half its baseline.

    The baseline is the median for the same weekday over the previous five weeks.
    Deviations of fewer than ``min_difference`` units are ignored.
    """
    daily = build_category_lookup(categories).totals(
        filter_sold_lines(sales),
        ["category", "order_date"],
        {"units": F.col("quantity")},
    )
    gap_filled = fill_missing_days(
        checkpoint(with_order_day(daily)), ["category"], ["units"]
    )

    category_window = Window.partitionBy("category").orderBy("order_day")
    lagged_units = [
        F.lag("units", 7 * weeks).over(category_window)
        for weeks in range(1, _BASELINE_WEEKS + 1)
    ]
    median = F.when(
        lagged_units[-1].isNotNull(),
        F.sort_array(F.array(*lagged_units))[_BASELINE_WEEKS // 2],
    )
    units = F.col("units")
    expected = F.col("expected_units")
    direction = F.when(units >= 2 * expected, "high").when(2 * units <= expected, "low")
    return (
        gap_filled.withColumn("expected_units", median)
        .withColumn("direction", direction)
        .filter(
            F.col("direction").isNotNull() & (F.abs(units - expected) >= min_difference)
        )
    )


def run_daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, units, returns and revenue, including days without sales."""
    return daily_sales_summary(read_table(spark, data_dir, "pizza_sales"))


def run_weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand by weekday and hour, for staffing."""
    return weekday_hour_demand(read_table(spark, data_dir, "pizza_sales"))


def run_peak_kitchen_load(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Find each day's peak demand window, for oven capacity planning."""
    return peak_kitchen_load(read_table(spark, data_dir, "pizza_sales"), minutes)


def run_daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually high or low demand for a category, including days without sales."""
    return find_demand_anomalies(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    )
