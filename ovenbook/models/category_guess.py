"""Predict categories for unlabelled pizzas using naive Bayes over their ingredients.

The model is a plain table, trained by aggregation and applied with a join, so it works at any size.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.text import tidy
from ovenbook.operators.joins import Lookup
from ovenbook.operators.menu import build_recipes
from ovenbook.operators.totals import global_aggregate
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import checkpoint, scratch_path
from ovenbook.sources.tables import read_tables

log = logging.getLogger(__name__)

# Additive smoothing: the pseudo-count for every (category, ingredient) pair.
_SMOOTHING = 0.4


def labelled_recipes(ingredients: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each recipe with its ``known_category`` (null if missing or ambiguous) and its ``data_split``.

    Labelled pizzas whose name length is divisible by five are held out as the test set.
    """
    label = tidy(F.col("category"))
    labels = categories.groupBy("pizza_name").agg(
        F.when(F.min(label) == F.max(label), F.min(label)).alias("known_category")
    )
    split = (
        F.when(F.col("known_category").isNull(), "unlabelled")
        .when(F.length("pizza_name") % 5 == 0, "test")
        .otherwise("train")
    )
    return (
        build_recipes(ingredients)
        .join(labels, "pizza_name", "left")
        .withColumn("data_split", split)
    )


def train_model(examples: DataFrame) -> DataFrame:
    """Train the model, returning one row per ``ingredient, category`` with three log-space terms.

    ``prior`` is the category's unnormalized log prior, ``unseen`` is the log-likelihood of an ingredient never seen
    in the category, and ``evidence`` is this ingredient's log-likelihood minus ``unseen``.
    """
    occurrences = examples.select(
        F.col("known_category").alias("category"),
        F.explode("recipe").alias("ingredient"),
    )
    vocabulary_size = global_aggregate(occurrences, F.count_distinct("ingredient"))
    category_totals = examples.groupBy(F.col("known_category").alias("category")).agg(
        F.count("*").alias("pizzas"), F.sum(F.size("recipe")).alias("uses")
    )
    return (
        occurrences.groupBy("ingredient", "category")
        .count()
        .join(category_totals, "category")
        .select(
            "ingredient",
            "category",
            _fixed_point_log(F.col("pizzas")).alias("prior"),
            _fixed_point_log(
                _SMOOTHING / (F.col("uses") + _SMOOTHING * vocabulary_size)
            ).alias("unseen"),
            _fixed_point_log(1 + F.col("count") / _SMOOTHING).alias("evidence"),
        )
    )


def predict_categories(pizzas: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``pizza_name, recipe`` rows, using the majority class if no ingredient is known."""
    features = pizzas.select(
        "pizza_name",
        F.size("recipe").alias("size"),
        F.explode("recipe").alias("ingredient"),
    )
    score = F.max(F.col("prior") + F.col("size") * F.col("unseen")) + F.sum("evidence")
    matched_features = Lookup(model, "ingredient").join(features, "inner")
    scores = matched_features.groupBy("pizza_name", "category").agg(
        score.alias("score")
    )
    predictions = scores.groupBy("pizza_name").agg(
        _argmax_category("score").alias("predicted_category")
    )
    return pizzas.join(predictions, "pizza_name", "left").withColumn(
        "predicted_category",
        F.coalesce(
            "predicted_category", global_aggregate(model, _argmax_category("prior"))
        ),
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm in integer millionths. Integer sums are order-independent, so equal recipes tie exactly."""
    return F.floor(F.log(value) * 1e6)


def _argmax_category(score_col: str) -> Column:
    return F.min_by("category", F.struct(-F.col(score_col), "category"))


def run_category_from_ingredients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the recipes, save the model, predict a category for every pizza and log the test accuracy."""
    output_dir = output or scratch_path(spark, "category_guess")
    pizzas = checkpoint(
        labelled_recipes(
            *read_tables(spark, data_dir, "pizza_ingredients", "pizza_categories")
        )
    )
    model = overwrite_dataset(
        train_model(pizzas.filter(F.col("data_split") == "train")),
        f"{output_dir}/model",
    )
    is_correct = F.col("predicted_category") == F.col("known_category")
    accuracy = F.avg(F.when(F.col("data_split") == "test", is_correct.cast("int")))
    predictions = predict_categories(pizzas, model.rows).drop("recipe")
    write_result = overwrite_dataset(
        predictions, f"{output_dir}/predictions", accuracy=accuracy
    )
    log.info("accuracy on the held-back pizzas: %s", write_result.figures["accuracy"])
    return write_result.rows
