"""Detect price anomalies in order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import with_pushdown_barrier
from ovenbook.functions.money import cents, is_positive_price
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day, filter_sold_lines
from ovenbook.operators.prices import compute_median_prices, with_price_basis
from ovenbook.schemas import SALES_COLUMNS
from ovenbook.sources.tables import read_table


def audit_price_basis(sales: DataFrame) -> DataFrame:
    """Count multi-unit lines per pizza and ``price_basis``, and sum their stated and corrected revenue."""
    quantity = F.col("quantity")
    price = F.col("cents")
    line_count = F.col("count")
    priced_lines = filter_sold_lines(sales, "pizza_name").filter(
        is_positive_price(F.col("price"))
    )
    counts = priced_lines.groupBy(
        "pizza_name", "order_date", quantity, cents(F.col("price")).alias("cents")
    ).count()
    corrected_total = F.when(F.col("price_basis") == "line", price).otherwise(
        quantity * price
    )
    return (
        with_price_basis(with_order_day(counts))
        .filter(quantity > 1)
        .groupBy("pizza_name", "price_basis")
        .agg(
            F.sum(line_count).alias("line_count"),
            (F.sum(price * quantity * line_count) / 100).alias("stated_revenue"),
            (F.sum(corrected_total * line_count) / 100).alias("corrected_revenue"),
        )
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Return the lines priced more than ``factor`` times above or below their pizza's median price.

    Pizzas with fewer than ``min_lines`` positive prices are skipped because their median is unreliable.
    """
    price = F.col("cents")
    median_price = F.col("usual")
    lines = filter_sold_lines(sales, "pizza_name").withColumn(
        "cents", with_pushdown_barrier(cents(F.col("price")))
    )
    medians = Lookup(
        compute_median_prices(lines.filter(price > 0), price, min_lines), "pizza_name"
    )
    direction = F.when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    return (
        medians.join(lines, "inner")
        .filter(direction.isNotNull())
        .select(
            *SALES_COLUMNS,
            (median_price / 100).alias("usual_price"),
            direction.alias("direction")
        )
    )


def run_price_basis_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose price is a line total rather than a unit price, and measure the overstated revenue."""
    return audit_price_basis(read_table(spark, data_dir, "pizza_sales"))


def run_price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines whose price is an outlier relative to their pizza's median price."""
    return find_price_outliers(read_table(spark, data_dir, "pizza_sales"))
