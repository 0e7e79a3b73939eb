"""List prices inferred from point-of-sale data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.functions.money import cents, is_positive_price
from ovenbook.operators.lines import with_order_day, filter_sold_lines
from ovenbook.operators.ranks import nearest_rank, get_values_at_ranks
from ovenbook.sources.scratch import checkpoint


def is_single_unit_line() -> Column:
    """Return whether a line charges for exactly one pizza, making its price an unambiguous unit price."""
    return (F.col("quantity") == 1) & is_positive_price(F.col("price"))


def most_frequent_price(price: Column, count: Column) -> Column:
    """Return an aggregate for the non-null price with the highest count, breaking ties by lowest price."""
    return F.min_by(price, F.when(price.isNotNull(), F.struct(-count, price)))


def get_daily_list_prices(sales: DataFrame) -> DataFrame:
    """Return ``pizza_name, order_day, list_cents``: the most frequent single-unit price per pizza and day."""
    single_unit_lines = filter_sold_lines(sales, "pizza_name").filter(
        is_single_unit_line()
    )
    price_counts = single_unit_lines.groupBy(
        "pizza_name", "order_date", cents(F.col("price")).alias("cents")
    ).count()
    list_cents = most_frequent_price(F.col("cents"), F.col("count")).alias("list_cents")
    return with_order_day(
        price_counts.groupBy("pizza_name", "order_date").agg(list_cents)
    ).drop("order_date")


def with_price_basis(price_counts: DataFrame) -> DataFrame:
    """Add ``price_basis`` to a table with a line ``count`` per ``pizza_name, order_date, quantity, cents``.

    The basis is ``unit`` if the price equals the day's list price, ``line`` if it is already the line total,
    ``other`` if it is neither, and ``unknown`` if the pizza had no single-unit sale that day. Each window
    partition has one row per distinct quantity and price, regardless of sales volume.
    """
    quantity = F.col("quantity")
    price = F.col("cents")
    unit_price = F.col("unit_cents")
    list_price = most_frequent_price(F.when(quantity == 1, price), F.col("count"))
    basis = (
        F.when(unit_price.isNull(), "unknown")
        .when(price == unit_price, "unit")
        .when(price == quantity * unit_price, "line")
        .otherwise("other")
    )
    priced_df = price_counts.withColumn(
        "unit_cents", list_price.over(Window.partitionBy("pizza_name", "order_date"))
    )
    return priced_df.withColumn("price_basis", basis)


def build_price_periods(list_prices: DataFrame) -> DataFrame:
    """Collapse each pizza's runs of equal daily prices into ``first_day, last_day, list_cents, priced_days``."""
    window = Window.partitionBy("pizza_name").orderBy("order_day")
    price_changed = ~F.col("list_cents").eqNullSafe(F.lag("list_cents").over(window))
    numbered_df = list_prices.withColumn(
        "period", F.sum(price_changed.cast("int")).over(window)
    )
    periods = numbered_df.groupBy("pizza_name", "period", "list_cents").agg(
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
        F.count("*").alias("priced_days"),
    )
    return periods.drop("period")


def compute_median_prices(lines: DataFrame, price: Column, min_lines: int) -> DataFrame:
    """Return ``pizza_name, usual``: the lower median of ``price`` for pizzas with at least ``min_lines`` lines."""
    histogram = checkpoint(lines.groupBy("pizza_name", price.alias("value")).count())
    medians = get_values_at_ranks(
        histogram, ["pizza_name"], {"usual": nearest_rank(50)}
    )
    return medians.filter(F.col("group_size") >= min_lines).select(
        "pizza_name", "usual"
    )
