"""Reports on price history and the revenue impact of price changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.dates import month_label
from ovenbook.functions.money import cents, is_finite, prorate_cents
from ovenbook.operators.lines import by_month, filter_sold_lines
from ovenbook.operators.prices import get_daily_list_prices, build_price_periods
from ovenbook.sources.scratch import checkpoint_with_metrics
from ovenbook.sources.tables import read_table


def price_list_history(sales: DataFrame) -> DataFrame:
    """Return each pizza's list price periods with the previous price. Days without a price do not split a period."""
    price = F.col("list_cents") / 100
    previous_price = F.lag(price).over(
        Window.partitionBy("pizza_name").orderBy("first_day")
    )
    return build_price_periods(get_daily_list_prices(sales)).select(
        "pizza_name",
        "first_day",
        "last_day",
        price.alias("list_price"),
        "priced_days",
        previous_price.alias("previous_price"),
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each pizza's month-over-month revenue change into volume and price effects."""
    lines = by_month(
        filter_sold_lines(sales, "pizza_name").filter(is_finite(F.col("price")))
    )
    monthly, month_bounds = checkpoint_with_metrics(
        lines.groupBy("pizza_name", "month").agg(
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * cents(F.col("price"))).alias("cents"),
        ),
        first=F.min("month"),
        last=F.max("month"),
    )
    previous_month = monthly.withColumn("month", F.col("month") + 1).toDF(
        "pizza_name", "month", "old_units", "old_cents"
    )
    month_pairs = monthly.join(previous_month, ["pizza_name", "month"], "full").fillna(
        0
    )

    units = F.col("units")
    old_units = F.col("old_units")
    revenue_change = F.col("cents") - F.col("old_cents")
    change_at_old_price = prorate_cents(
        F.col("old_cents"), units - old_units, old_units
    )
    volume_effect = F.when(old_units == 0, F.col("cents")).otherwise(
        change_at_old_price
    )
    return month_pairs.filter(
        (F.col("month") > month_bounds["first"])
        & (F.col("month") <= month_bounds["last"])
    ).select(
        "pizza_name",
        month_label(F.col("month")).alias("order_month"),
        F.when(old_units == 0, "new")
        .when(units == 0, "gone")
        .otherwise("kept")
        .alias("status"),
        (revenue_change / 100).alias("revenue_change"),
        (volume_effect / 100).alias("volume_effect"),
        ((revenue_change - volume_effect) / 100).alias("price_effect"),
    )


def run_pizza_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each pizza's list price history from the prices charged."""
    return price_list_history(read_table(spark, data_dir, "pizza_sales"))


def run_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pizza's change in monthly revenue into a volume effect and a price effect."""
    return price_volume_bridge(read_table(spark, data_dir, "pizza_sales"))
