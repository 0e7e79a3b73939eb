"""The three standard business queries. They count staged lines of any quantity, including returns."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.columns import nulls_last_key, total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.menu import (
    count_category_listings,
    deduplicate_ingredient_lists,
)
from ovenbook.operators.sequences import with_skew_safe_window
from ovenbook.periods import Period


def pizza_orders(
    sales: DataFrame, pizzas: Sequence[str], day: date, measure: str = "lines"
) -> DataFrame:
    """Return ``pizza_name, total_orders`` on ``day`` for a short list of pizzas, with 0 for those not ordered."""
    pizza_name = F.col("pizza_name")
    amount = _measure_column(measure)
    pizza_totals = [
        F.struct(
            F.lit(pizza).alias("pizza_name"),
            total(F.when(pizza_name == pizza, amount)).alias("total_orders"),
        )
        for pizza in dict.fromkeys(pizzas)
    ]
    return (
        filter_lines_on_day(sales, pizzas, day)
        .agg(F.array(*pizza_totals).alias("answers"))
        .select(F.inline("answers"))
    )


def filter_lines_on_day(
    sales: DataFrame, pizzas: Sequence[str], day: date
) -> DataFrame:
    """Keep lines ordered on ``day`` for a short list of pizzas."""
    return sales.filter(
        F.col("pizza_name").isin(list(pizzas))
        & (F.col("order_date") == day.isoformat())
    )


def ingredients_at(
    sales: DataFrame, ingredients: DataFrame, timestamp: datetime
) -> DataFrame:
    """Return ``order_id, pizza_name, ingredients`` for the first line at ``timestamp``; empty if none matches."""
    first_line = Lookup(
        get_first_line_per_timestamp(filter_lines_at_timestamp(sales, timestamp)),
        "pizza_name",
    )
    ingredient_lists = deduplicate_ingredient_lists(
        first_line.join(ingredients, "semi")
    )
    return first_line.rows.join(ingredient_lists, "pizza_name", "left").select(
        "order_id", "pizza_name", "ingredients"
    )


def filter_lines_at_timestamp(sales: DataFrame, timestamp: datetime) -> DataFrame:
    """Keep lines ordered at ``timestamp``, truncated to the second."""
    day = timestamp.date().isoformat()
    time = timestamp.time().isoformat("seconds")
    return sales.filter((F.col("order_date") == day) & (F.col("order_time") == time))


def get_first_line_per_timestamp(lines: DataFrame) -> DataFrame:
    """Return the ``matching_lines`` count and lowest ``order_id, pizza_name`` (nulls last) per date and time."""
    first_line = F.min_by(
        F.struct("order_id", "pizza_name"),
        nulls_last_key(F.col("order_id"), F.col("pizza_name")),
    )
    aggregated_df = lines.groupBy("order_date", "order_time").agg(
        F.count("*").alias("matching_lines"), first_line.alias("first")
    )
    return aggregated_df.select("order_date", "order_time", "matching_lines", "first.*")


def with_ingredient_list(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Add one ``ingredients`` list to each line; null if its pizza is not listed."""
    return Lookup(deduplicate_ingredient_lists(ingredients), "pizza_name").join(lines)


def count_orders_by_category(
    lines: DataFrame,
    categories: DataFrame,
    measure: str = "lines",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return ``category, total_orders``. Lines count once per matching category row, or under null if unmatched."""
    category_lookup = Lookup(count_category_listings(categories), "pizza_name")
    weight = F.coalesce("listings", F.lit(1))
    return category_lookup.totals(
        lines,
        [*per, "category"],
        {"total_orders": _measure_column(measure)},
        times=weight,
    )


def category_ranking(
    sales: DataFrame, categories: DataFrame, period: Period, measure: str = "lines"
) -> DataFrame:
    """Rank categories by orders within ``period``, returning ``category, total_orders, place``."""
    return with_category_rank(
        count_orders_by_category(
            sales.filter(period.spans("order_date")), categories, measure
        ),
        [],
    )


def with_category_rank(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, each category's 1-based rank within its group by descending ``total_orders``."""
    ranked_df = with_skew_safe_window(
        counts, keys, category_sort_keys(), totals={"place": F.lit(1)}
    )
    return ranked_df.withColumn("place", F.col("place").cast("int"))


def category_sort_keys() -> list[Column]:
    """Return ascending sort keys for the category ranking. Ties are broken by category name, nulls last."""
    return [-F.col("total_orders"), F.col("category").isNull(), F.col("category")]


def _measure_column(measure: str) -> Column:
    if measure not in ("lines", "units"):
        raise ValueError(f"measure must be 'lines' or 'units', not {measure!r}")
    return F.lit(1) if measure == "lines" else F.zeroifnull("quantity")
