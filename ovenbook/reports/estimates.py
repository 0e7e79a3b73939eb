"""Category metrics computed from compact sketches and histograms instead of individual order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.money import is_finite, line_total
from ovenbook.operators.lines import with_order_day, filter_sold_lines
from ovenbook.operators.menu import build_category_lookup
from ovenbook.operators.ranks import nearest_rank, get_values_at_ranks
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import checkpoint, scratch_path
from ovenbook.sources.tables import read_tables

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILES = (25, 50, 75, 95, 99)


def build_daily_order_sketches(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the order IDs per day and category."""
    lines = build_category_lookup(categories).join(filter_sold_lines(sales, "order_id"))
    sketches = lines.groupBy("order_date", "category").agg(
        F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("sketch")
    )
    return with_order_day(sketches).select("order_day", "category", "sketch")


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct order count per category, for each month and overall (period ``all``)."""
    periods = F.array(F.date_format("order_day", "yyyy-MM"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("order_estimate"))
    )


def line_total_quantiles(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return five nearest-rank percentiles of the line totals per category.

    Line totals have low cardinality, so an exact histogram is cheaper than a sketch and has no rank error.
    """
    lines = (
        filter_sold_lines(sales)
        .filter(is_finite(F.col("price")))
        .withColumn("value", line_total())
    )
    histogram = checkpoint(
        build_category_lookup(categories).totals(
            lines, ["category", "value"], {"count": F.lit(1)}
        )
    )
    ranks = {str(percent): nearest_rank(percent) for percent in _PERCENTILES}
    quantiles = get_values_at_ranks(histogram, ["category"], ranks).withColumnRenamed(
        "group_size", "line_count"
    )
    return quantiles.unpivot(
        ["category", "line_count"], list(ranks), "percentile", "line_total"
    ).select("category", F.col("percentile").cast("int"), "line_count", "line_total")


def run_approx_distinct_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily order sketches per category, then merge them to estimate monthly and overall distinct counts."""
    sketches = build_daily_order_sketches(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    )
    return estimate_distinct_orders(
        overwrite_dataset(
            sketches, output or scratch_path(spark, "order_sketches")
        ).rows
    )


def run_approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line total percentiles per category."""
    return line_total_quantiles(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    )
