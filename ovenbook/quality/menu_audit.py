"""Audit the pizza names on order lines against the menu tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.money import line_total
from ovenbook.functions.text import plain_name
from ovenbook.operators.joins import Lookup
from ovenbook.operators.spelling import find_nearest_words
from ovenbook.schemas import STAGED_TABLES
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_tables


def audit_menu_joins(
    sales: DataFrame, categories: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Report each pizza's sales, its row count in each menu table, and how join fan-out inflates lines and revenue."""
    sales_totals = sales.select("pizza_name", "quantity", "price").withColumn(
        "is_sold", F.col("quantity") > 0
    )
    sales_totals = sales_totals.groupBy("pizza_name").agg(
        F.count_if("is_sold").alias("sold_lines"),
        F.sum(F.when(F.col("is_sold"), line_total())).alias("revenue"),
    )
    category_counts = categories.groupBy("pizza_name").agg(
        F.count("*").alias("category_rows"),
        F.count_distinct("category").alias("category_count"),
    )
    ingredient_counts = ingredients.groupBy("pizza_name").agg(
        F.count("*").alias("ingredient_rows")
    )
    joined = sales_totals.join(category_counts, "pizza_name", "full").join(
        ingredient_counts, "pizza_name", "full"
    )
    pizzas = joined.filter(F.col("pizza_name").isNotNull()).select(
        "pizza_name", *(F.zeroifnull(name).alias(name) for name in joined.columns[1:])
    )
    fan_out = F.greatest("category_rows", F.lit(1)) * F.greatest(
        "ingredient_rows", F.lit(1)
    )
    return pizzas.withColumns(
        {
            "enriched_lines": F.col("sold_lines") * fan_out,
            "surplus_revenue": F.col("revenue") * (fan_out - 1),
        }
    )


def suggest_name_repairs(
    sales: DataFrame, categories: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return each pizza name in sales but not on the menu, with the closest menu name within edit distance 2, if any.

    Names are normalized before comparison, and ties go to the menu name that sorts first.
    """
    normalized_name = plain_name(F.col("pizza_name")).alias("word")
    menu = (
        categories.select("pizza_name")
        .union(ingredients.select("pizza_name"))
        .dropna()
        .distinct()
    )
    menu = checkpoint(menu.select("pizza_name", normalized_name))
    name_counts = (
        sales.dropna(subset="pizza_name")
        .groupBy("pizza_name")
        .agg(F.count("*").alias("line_count"))
    )
    unmatched = checkpoint(
        name_counts.join(menu, "pizza_name", "anti").select("*", normalized_name)
    )

    vocabulary = menu.groupBy("word").agg(F.min("pizza_name").alias("label"))
    closest_matches = Lookup(
        find_nearest_words(unmatched.select("word").distinct(), vocabulary), "word"
    )
    return closest_matches.join(unmatched).select(
        "pizza_name",
        "line_count",
        F.col("label").alias("suggested_name"),
        "edit_distance",
    )


def run_menu_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate pizzas in the menu tables, and how much the duplicates inflate revenue."""
    return audit_menu_joins(*read_tables(spark, data_dir, *STAGED_TABLES))


def run_pizza_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended menu name for each unmatched pizza name in the sales."""
    return suggest_name_repairs(*read_tables(spark, data_dir, *STAGED_TABLES))
