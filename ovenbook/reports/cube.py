"""Revenue, units and exact order counts for every combination of month, category and weekday."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import with_pushdown_barrier, total
from ovenbook.functions.dates import month_label, to_month_index, real_day
from ovenbook.functions.money import line_total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import filter_sold_lines
from ovenbook.operators.menu import build_category_lookup
from ovenbook.sources.tables import read_tables

_GROUPING_FLAGS = {
    "month": "by_month",
    "category": "by_category",
    "day_of_week": "by_weekday",
}
_DIMENSIONS = tuple(_GROUPING_FLAGS)


def build_revenue_cube(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the cube with all subtotals. The ``by_`` flags distinguish null values from rolled-up dimensions."""
    lines = filter_sold_lines(sales)
    category_lookup = build_category_lookup(categories)
    measures = {"units": F.col("quantity"), "revenue": line_total()}
    subtotals = _aggregate_cube(
        _with_calendar_columns(
            category_lookup.totals(lines, ["order_date", "category"], measures)
        ),
        [],
        *(F.sum(name).alias(name) for name in measures),
    )
    cells = subtotals.unionByName(
        _count_distinct_orders(lines, category_lookup), allowMissingColumns=True
    )
    return (
        cells.groupBy(*_GROUPING_FLAGS.values(), *_DIMENSIONS)
        .agg(*(total(name).alias(name) for name in ("order_count", *measures)))
        .withColumn("month", month_label(F.col("month")))
        .withColumnRenamed("month", "order_month")
    )


def _count_distinct_orders(lines: DataFrame, category_lookup: Lookup) -> DataFrame:
    """Return partial ``order_count`` values that sum to the distinct order count of each subtotal.

    A distinct count per grouping set would shuffle every order eight times. Instead, each order is shuffled
    once to collect its set of cube cells (its ``pattern``). Only the far fewer distinct sets are then exploded.
    """
    cells = F.sort_array(F.collect_set(F.struct(*_DIMENSIONS))).alias("cells")
    orders = (
        _with_calendar_columns(category_lookup.join(lines.dropna(subset="order_id")))
        .groupBy("order_id")
        .agg(cells)
    )
    cell_sets = orders.groupBy("cells").agg(
        F.min("order_id").alias("pattern"), F.count("*").alias("orders")
    )
    exploded_cells = cell_sets.select(
        "pattern", "orders", F.inline("cells")
    ).repartition("pattern")
    return _aggregate_cube(
        exploded_cells, ["pattern"], F.max("orders").alias("order_count")
    )


def _aggregate_cube(
    df: DataFrame, group_keys: list[str], *aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` for all eight grouping sets of the dimensions, also grouping by ``group_keys``."""
    expanded = df
    for dimension, flag in _GROUPING_FLAGS.items():
        expanded = expanded.withColumn(flag, F.explode(F.lit([True, False])))
        expanded = expanded.withColumn(dimension, F.when(F.col(flag), F.col(dimension)))
    return expanded.groupBy(*group_keys, *_GROUPING_FLAGS.values(), *_DIMENSIONS).agg(
        *aggregations
    )


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    day = F.col("order_day")
    parsed = df.withColumn(
        "order_day", with_pushdown_barrier(real_day(F.col("order_date")))
    )
    return parsed.withColumns(
        {"month": to_month_index(day), "day_of_week": F.dayofweek(day)}
    )


def run_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, units and orders by month, category and weekday, with all subtotals."""
    return build_revenue_cube(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    )
