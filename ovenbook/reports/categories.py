"""Reports on category sales trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.functions.dates import (
    to_wall_clock_seconds,
    is_valid_time,
    seconds_to_timestamp_ntz,
    month_label,
)
from ovenbook.functions.money import cents, line_total
from ovenbook.operators.category_changes import effective_loads
from ovenbook.operators.joins import Lookup, join_null_safe
from ovenbook.operators.lines import by_month, with_order_day, filter_sold_lines
from ovenbook.operators.menu import build_category_lookup
from ovenbook.operators.questions import count_orders_by_category, category_sort_keys
from ovenbook.operators.ranks import top_n_per_group
from ovenbook.operators.sequences import with_skew_safe_window
from ovenbook.operators.totals import global_aggregate
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_tables


def top_pizzas_per_category(
    sales: DataFrame, categories: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top ``count`` pizzas by units per month and category, with their share of the group's units."""
    group_keys = ["month", "category"]
    lines = by_month(filter_sold_lines(sales, "pizza_name"))
    pizza_units = checkpoint(
        build_category_lookup(categories).totals(
            lines, [*group_keys, "pizza_name"], {"units": F.col("quantity")}
        )
    )
    top_pizzas = top_n_per_group(
        pizza_units, group_keys, [F.desc("units"), F.asc("pizza_name")], count
    )
    group_totals = pizza_units.groupBy(*group_keys).agg(
        F.sum("units").alias("all_units")
    )
    return join_null_safe(top_pizzas, group_totals, group_keys).select(
        month_label(F.col("month")).alias("order_month"),
        "category",
        "place",
        "pizza_name",
        "units",
        (F.col("units") / F.col("all_units")).alias("unit_share"),
    )


def rolling_top_category(
    sales: DataFrame, categories: DataFrame, days: int = 8
) -> DataFrame:
    """Return the top category by line count in each rolling window of ``days``, and its lead over the runner-up."""
    daily_counts = checkpoint(
        with_order_day(count_orders_by_category(sales, categories, per=["order_date"]))
    )
    rolling_counts = (
        daily_counts.withColumn(
            "end_day",
            F.explode(F.sequence("order_day", F.date_add("order_day", days - 1))),
        )
        .filter(F.col("end_day") <= global_aggregate(daily_counts, F.max("order_day")))
        .groupBy("end_day", "category")
        .agg(F.sum("total_orders").alias("total_orders"))
    )
    runner_up_orders = total(F.when(F.col("place") == 2, F.col("total_orders")))
    return (
        top_n_per_group(rolling_counts, ["end_day"], category_sort_keys(), 2)
        .groupBy("end_day")
        .agg(
            F.min_by("category", "place").alias("category"),
            F.max("total_orders").alias("total_orders"),
            (F.max("total_orders") - runner_up_orders).alias("lead_orders"),
        )
    )


def category_monthly_growth(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each category's monthly revenue, share of the monthly total and month-over-month growth ratio."""
    measures = {"cents": F.col("quantity") * cents(F.col("price"))}
    daily = build_category_lookup(categories).totals(
        filter_sold_lines(sales), ["order_date", "category"], measures
    )
    monthly = checkpoint(
        by_month(daily).groupBy("month", "category").agg(total("cents").alias("cents"))
    )
    previous_month_window = (
        Window.partitionBy("category").orderBy("month").rangeBetween(-1, -1)
    )
    month_totals = monthly.groupBy("month").agg(F.sum("cents").alias("all_cents"))
    return (
        monthly.withColumn("previous", F.sum("cents").over(previous_month_window))
        .join(month_totals, "month")
        .select(
            month_label(F.col("month")).alias("order_month"),
            "category",
            (F.col("cents") / 100).alias("revenue"),
            F.try_divide("cents", "all_cents").alias("revenue_share"),
            (F.col("previous") / 100).alias("previous_revenue"),
            F.try_divide("cents", "previous").alias("growth_ratio"),
        )
    )


def revenue_by_category_as_sold(
    sales: DataFrame, category_loads: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return monthly line counts and revenue by each pizza's category at the time of sale.

    The as-of join unions sales and category loads into one timeline per pizza and forward-fills the category.
    Sales before a pizza's first load fall back to the category table.
    """
    changes = checkpoint(effective_loads(category_loads))
    sale_events = _aggregate_sales_for_as_of_join(sales, changes).withColumn(
        "is_sale", F.lit(True)
    )
    load_events = changes.withColumnRenamed("loaded_at", "moment").withColumn(
        "is_sale", F.lit(False)
    )
    timeline = with_skew_safe_window(
        sale_events.unionByName(load_events, allowMissingColumns=True),
        ["pizza_name"],
        ["moment", "is_sale"],
        previous={"loaded": F.col("category")},
    )
    return (
        build_category_lookup(categories)
        .join(timeline.filter("is_sale").drop("category"))
        .groupBy("order_month", F.coalesce("loaded", "category").alias("category"))
        .agg(F.sum("line_count").alias("line_count"), total("revenue").alias("revenue"))
    )


def _aggregate_sales_for_as_of_join(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Pre-aggregate each pizza's sales per day, or per second on days when it had a category load."""
    load_days = changes.select(
        "pizza_name", F.to_date("loaded_at").cast("string").alias("order_date")
    ).distinct()
    load_day_lookup = Lookup(
        load_days.withColumn("has_load", F.lit(True)), "pizza_name", "order_date"
    )
    lines = load_day_lookup.join(
        filter_sold_lines(sales).filter(is_valid_time(F.col("order_time")))
    )
    time_bucket = F.when(F.col("has_load"), F.col("order_time")).otherwise("00:00:00")
    totals = lines.groupBy(
        "pizza_name", "order_date", time_bucket.alias("order_time")
    ).agg(F.count("*").alias("line_count"), F.sum(line_total()).alias("revenue"))
    return with_order_day(totals).select(
        "pizza_name",
        seconds_to_timestamp_ntz(
            to_wall_clock_seconds(F.col("order_date"), F.col("order_time"))
        ).alias("moment"),
        F.substring("order_date", 1, 7).alias("order_month"),
        "line_count",
        "revenue",
    )


def run_top_pizzas_per_category(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Report the best-selling pizzas per category and month."""
    return top_pizzas_per_category(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories"), count
    )


def run_rolling_top_category(
    spark: SparkSession, data_dir: str, days: int = 8
) -> DataFrame:
    """Report the best-selling category in each rolling window and its lead over the runner-up."""
    return rolling_top_category(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories"), days
    )


def run_category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's monthly revenue, share and growth."""
    return category_monthly_growth(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    )


def run_revenue_by_category_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by each pizza's category at the time of sale."""
    tables = read_tables(
        spark, data_dir, "pizza_sales", "category_loads", "pizza_categories"
    )
    return revenue_by_category_as_sold(*tables)
