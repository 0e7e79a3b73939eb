"""Pizza sales lifecycle reports. Each per-pizza window partition has at most one row per calendar day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.functions.dates import month_label
from ovenbook.functions.money import cents, line_total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import by_month, with_order_day, filter_sold_lines
from ovenbook.operators.sequences import with_skew_safe_window
from ovenbook.operators.totals import global_aggregate
from ovenbook.sources.scratch import checkpoint, checkpoint_with_metrics
from ovenbook.sources.tables import read_table, read_tables


def moving_revenue(sales: DataFrame) -> DataFrame:
    """Return daily, trailing 7-day, trailing 28-day and cumulative revenue for each pizza and day with sales."""
    daily = with_order_day(
        filter_sold_lines(sales)
        .groupBy("pizza_name", "order_date")
        .agg(_sum_revenue_cents())
    )
    pizza_window = Window.partitionBy("pizza_name").orderBy(F.unix_date("order_day"))
    frame_starts = {
        "revenue_7d": -6,
        "revenue_28d": -27,
        "revenue_to_date": Window.unboundedPreceding,
    }
    return daily.select(
        "pizza_name",
        "order_day",
        (F.col("cents") / 100).alias("revenue"),
        *(
            (F.sum("cents").over(pizza_window.rangeBetween(start, 0)) / 100).alias(name)
            for name, start in frame_starts.items()
        ),
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank pizzas with positive revenue, highest first, and assign ABC classes.

    A pizza is class A if higher-ranked pizzas account for under 80% of revenue, B if under 95%, and C otherwise.
    """
    pizza_revenue = (
        filter_sold_lines(sales, "pizza_name")
        .groupBy("pizza_name")
        .agg(_sum_revenue_cents())
    )
    positive_revenue, metrics = checkpoint_with_metrics(
        pizza_revenue.filter(F.col("cents") > 0), cents=F.sum("cents")
    )
    total_cents = F.lit(metrics["cents"]).cast("double")
    ranked = with_skew_safe_window(
        positive_revenue,
        [],
        [-F.col("cents"), "pizza_name"],
        totals={"place": F.lit(1), "through": F.col("cents")},
    )
    preceding_cents = F.col("through") - F.col("cents")
    abc_class = (
        F.when(preceding_cents * 5 < total_cents * 4, "A")
        .when(preceding_cents * 20 < total_cents * 19, "B")
        .otherwise("C")
    )
    return ranked.select(
        "pizza_name",
        (F.col("cents") / 100).alias("revenue"),
        "place",
        (F.col("through") / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _sum_revenue_cents() -> Column:
    return total(F.col("quantity") * cents(F.col("price"))).alias("cents")


def find_sales_gaps(sales: DataFrame, min_days: int = 7) -> DataFrame:
    """Return each pizza's sales gaps of at least ``min_days`` consecutive trading days after its first sale."""
    selling_days = checkpoint(
        with_order_day(
            filter_sold_lines(sales, "pizza_name")
            .select("pizza_name", "order_date")
            .distinct()
        )
    )
    indexed_days = Lookup(_build_trading_calendar(selling_days), "order_day").join(
        selling_days.drop("order_date"), "inner"
    )
    pizza_window = Window.partitionBy("pizza_name").orderBy("day_no")
    next_sale_day_no = F.lead("day_no").over(pizza_window)
    gaps = indexed_days.select(
        "pizza_name",
        F.col("next_day").alias("first_day"),
        F.coalesce(F.lead("previous_day").over(pizza_window), "final_day").alias(
            "last_day"
        ),
        (F.coalesce(next_sale_day_no, "day_count") - F.col("day_no") - 1)
        .cast("bigint")
        .alias("trading_days"),
        next_sale_day_no.isNull().alias("still_open"),
    )
    return gaps.filter(F.col("trading_days") >= min_days)


def _build_trading_calendar(selling_days: DataFrame) -> DataFrame:
    """Build a zero-indexed calendar of days with any sales, each with its previous and next trading day."""
    days = selling_days.agg(F.sort_array(F.collect_set("order_day")).alias("days"))
    return days.select(
        "days", F.posexplode("days").alias("day_no", "order_day")
    ).select(
        "order_day",
        "day_no",
        F.get("days", F.col("day_no") - 1).alias("previous_day"),
        F.get("days", F.col("day_no") + 1).alias("next_day"),
        F.element_at("days", -1).alias("final_day"),
        F.size("days").alias("day_count"),
    )


def launch_cohorts(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return active pizzas, units and revenue per cohort for each month since launch.

    Cohorts group the pizzas in the category table by month of first sale.
    """
    monthly = (
        by_month(filter_sold_lines(sales, "pizza_name"))
        .groupBy("pizza_name", "month")
        .agg(F.sum("quantity").alias("units"), F.sum(line_total()).alias("revenue"))
        # Avoid a semi join: Spark may push it below the aggregation, causing skew on best-selling pizzas.
        .join(categories.select("pizza_name").distinct(), "pizza_name")
    )
    cohort_activity = checkpoint(
        monthly.withColumn(
            "launch", F.min("month").over(Window.partitionBy("pizza_name"))
        )
        .groupBy("launch", "month")
        .agg(
            F.count("*").alias("active_pizzas"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cohort_months = (
        cohort_activity.filter(F.col("month") == F.col("launch"))
        .select(
            "launch",
            F.col("active_pizzas").alias("cohort_size"),
            global_aggregate(cohort_activity, F.max("month")).alias("last"),
        )
        .withColumn("month", F.explode(F.sequence("launch", "last")))
    )
    return cohort_months.join(cohort_activity, ["launch", "month"], "left").select(
        month_label(F.col("launch")).alias("launch_month"),
        (F.col("month") - F.col("launch")).alias("age_months"),
        "cohort_size",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("active_pizzas", "units", "revenue")
        ),
    )


def run_pizza_moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pizza's daily revenue with trailing and running totals."""
    return moving_revenue(read_table(spark, data_dir, "pizza_sales"))


def run_pizza_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pizzas by revenue and assign ABC classes by cumulative share."""
    return abc_classes(read_table(spark, data_dir, "pizza_sales"))


def run_pizza_sales_gaps(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Find periods when a pizza had no sales while other pizzas were selling."""
    return find_sales_gaps(read_table(spark, data_dir, "pizza_sales"), min_days)


def run_pizza_launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales for pizza cohorts defined by month of first sale."""
    return launch_cohorts(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    )
