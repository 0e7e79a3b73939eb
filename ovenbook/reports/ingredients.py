"""Ingredient-level sales reports for purchasing, revenue exposure and recalls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.functions.money import line_total
from ovenbook.functions.text import tidy
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day, filter_sold_lines, filter_by_period
from ovenbook.operators.menu import build_recipes
from ovenbook.periods import DEFAULT_PERIOD, Period
from ovenbook.sources.tables import read_tables


def daily_ingredient_usage(sales: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return the ``portions`` used and the distinct pizza count per ingredient and day."""
    daily = (
        filter_sold_lines(sales, "pizza_name")
        .groupBy("pizza_name", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        with_order_day(daily)
        .join(build_recipes(ingredients), "pizza_name")
        .select("order_day", F.explode("recipe").alias("ingredient"), "units")
        .groupBy("order_day", "ingredient")
        .agg(F.sum("units").alias("portions"), F.count("*").alias("pizza_count"))
    )


def revenue_share(sales: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Attribute each pizza's revenue to its ingredients, both in full and split evenly across the recipe.

    Pizzas without a recipe are attributed to a null ingredient, so the allocations sum to total revenue.
    """
    pizza_revenue = (
        filter_sold_lines(sales)
        .groupBy("pizza_name")
        .agg(total(line_total()).alias("amount"))
    )
    share = F.col("amount") / F.coalesce(F.array_size("recipe"), F.lit(1))
    return (
        pizza_revenue.join(build_recipes(ingredients), "pizza_name", "left")
        .select(
            "amount",
            share.alias("share"),
            F.explode_outer("recipe").alias("ingredient"),
        )
        .groupBy("ingredient")
        .agg(
            F.sum("amount").alias("revenue_at_risk"),
            F.sum("share").alias("allocated_revenue"),
        )
    )


def trace_recalled_ingredient(
    sales: DataFrame, ingredients: DataFrame, ingredient: str, period: Period
) -> DataFrame:
    """Return the orders in ``period`` with pizzas that contain ``ingredient`` or have no known recipe.

    Lines with a null order ID are aggregated into one row.
    """
    has_ingredient = F.array_contains("recipe", tidy(F.lit(ingredient))).alias(
        "is_affected"
    )
    recall_lookup = Lookup(
        build_recipes(ingredients).select("pizza_name", has_ingredient), "pizza_name"
    )
    is_affected = F.col("is_affected")
    is_uncertain = F.col("is_affected").isNull()
    return (
        recall_lookup.join(filter_by_period(filter_sold_lines(sales), period))
        .filter(is_affected | is_uncertain)
        .groupBy("order_id")
        .agg(
            total(F.when(is_affected, F.col("quantity"))).alias("affected_units"),
            total(F.when(is_uncertain, F.col("quantity"))).alias("uncertain_units"),
            F.sort_array(F.collect_set(F.when(is_affected, F.col("pizza_name")))).alias(
                "affected_pizzas"
            ),
        )
    )


def run_ingredient_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the portions of each ingredient used per day, for purchasing."""
    return daily_ingredient_usage(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_ingredients")
    )


def run_ingredient_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue at risk and evenly allocated revenue per ingredient."""
    return revenue_share(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_ingredients")
    )


def run_ingredient_recall_trace(
    spark: SparkSession,
    data_dir: str,
    ingredient: str = "provolone",
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Trace every order in ``period`` that contained, or may have contained, a recalled ingredient."""
    return trace_recalled_ingredient(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_ingredients"),
        ingredient,
        period
    )
