"""Regression models for ingredient-based pricing and price elasticity of demand."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.models.linear_systems import solve_conjugate_gradient
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day, filter_sold_lines
from ovenbook.operators.menu import build_recipes
from ovenbook.operators.prices import (
    most_frequent_price,
    is_single_unit_line,
    compute_median_prices,
)
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_path
from ovenbook.sources.tables import read_table, read_tables

_WEIGHTS_SCHEMA = "ingredient string, weight double"
_TOLERANCE = 1e-14


@dataclass(frozen=True)
class PriceFit:
    """Regression output: ``pizza_name, usual_price, fitted_price`` and ``ingredient, weight`` (null ingredient = intercept)."""

    pizzas: DataFrame
    weights: DataFrame


def fit_recipe_prices(
    sales: DataFrame, ingredients: DataFrame, min_lines: int = 3
) -> PriceFit:
    """Fit a ridge regression of median price on ingredients, with an intercept and one weight per ingredient.

    The loss is the sum of squared errors plus the sum of squared weights. All pizzas are weighted equally.
    """
    spark = sales.sparkSession
    median_prices = compute_median_prices(
        filter_sold_lines(sales, "pizza_name").filter(is_single_unit_line()),
        F.col("price"),
        min_lines,
    )
    pizzas, metrics = checkpoint_with_metrics(
        median_prices.withColumnRenamed("usual", "usual_price").join(
            build_recipes(ingredients), "pizza_name"
        ),
        count=F.count("*"),
        mean=F.avg("usual_price"),
    )
    pizza_ingredients = pizzas.withColumn("ingredient", F.explode("recipe"))
    intercept, weights = (
        _fit_ridge(pizza_ingredients, metrics["count"], metrics["mean"])
        if metrics["count"]
        else (None, {})
    )
    weights_df = create_literal_df(
        spark, [(None, intercept), *weights.items()], _WEIGHTS_SCHEMA
    )
    weights_by_pizza = (
        Lookup(weights_df, "ingredient")
        .join(pizza_ingredients.drop("recipe"))
        .groupBy("pizza_name", "usual_price")
    )
    return PriceFit(
        weights_by_pizza.agg(
            (F.sum("weight") + F.lit(intercept)).alias("fitted_price")
        ),
        weights_df,
    )


def _fit_ridge(
    pizza_ingredients: DataFrame, count: int, mean_price: float
) -> tuple[float, dict[str, float]]:
    """Solve the centered normal equations and return the intercept and ingredient weights.

    The equations are aggregated in Spark. The driver collects one entry per co-occurring ingredient pair, so the
    collected size depends on the number of ingredients rather than the number of pizzas.
    """
    totals = pizza_ingredients.groupBy("ingredient").agg(
        F.xxhash64("ingredient"), F.count("*"), F.sum(F.col("usual_price") - mean_price)
    )
    names, *columns = zip(*sorted(totals.collect(), key=lambda row: row[1]))
    hashes, recipe_counts, rhs = map(np.array, columns)
    pairs = pizza_ingredients.withColumn("other", F.explode("recipe")).groupBy(
        F.xxhash64("ingredient"), F.xxhash64("other")
    )
    left, right, pair_counts = (
        column.to_numpy() for column in pairs.count().toArrow().columns
    )
    left, right = hashes.searchsorted(left), hashes.searchsorted(right)

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(left, pair_counts * weights[right])
            - recipe_counts * (recipe_counts @ weights / count)
            + weights
        )

    # An ingredient present in every recipe is absorbed by the intercept, which is not regularized.
    weights = solve_conjugate_gradient(
        matvec, recipe_counts * (1 - recipe_counts / count) + 1, rhs, _TOLERANCE
    )
    weights[recipe_counts == count] = 0.0
    return float(mean_price - recipe_counts @ weights / count), dict(
        zip(names, weights.tolist())
    )


def fit_price_elasticity(sales: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit a least-squares regression of log daily unit share on log list price for each pizza."""
    list_price = F.when(is_single_unit_line(), F.col("price")).alias("price")
    counts = (
        filter_sold_lines(sales, "pizza_name")
        .groupBy("pizza_name", "order_date", list_price)
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    daily = counts.groupBy("pizza_name", "order_date").agg(
        most_frequent_price(F.col("price"), F.col("lines")).alias("price"),
        F.sum("units").alias("units"),
    )
    daily = checkpoint(with_order_day(daily))
    daily_totals = Lookup(
        daily.groupBy("order_day").agg(F.sum("units").alias("all_units")), "order_day"
    )
    x = F.log("price")
    y = F.log(F.col("units") / F.col("all_units"))
    fits = (
        daily_totals.join(daily.dropna(subset="price"))
        .groupBy("pizza_name")
        .agg(
            F.count("*").alias("point_count"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            (F.min(x) < F.max(x)).alias("price_moved"),
        )
    )
    return fits.filter((F.col("point_count") >= min_days) & F.col("price_moved")).drop(
        "price_moved"
    )


def run_price_from_ingredients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the ingredient price weights, and return each pizza's median and fitted price."""
    fit = fit_recipe_prices(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_ingredients")
    )
    overwrite_dataset(fit.weights, output or scratch_path(spark, "ingredient_weights"))
    return fit.pizzas


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each pizza's share of daily demand."""
    return fit_price_elasticity(read_table(spark, data_dir, "pizza_sales"))
