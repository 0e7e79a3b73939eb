"""Find pizzas with similar recipes. Identical recipes are deduplicated before comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.operators.components import with_components
from ovenbook.operators.joins import Lookup
from ovenbook.operators.menu import build_recipes
from ovenbook.operators.ranks import top_n_per_group
from ovenbook.operators.similar_sets import find_similar_sets
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_table


def find_substitutes(
    ingredients: DataFrame, count: int = 5, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return each pizza's top ``count`` substitutes with an ingredient Jaccard similarity of at least ``threshold``."""
    pizzas, unique_recipes = _deduplicate_recipes(ingredients)
    self_pairs = unique_recipes.select("name", "name", F.size("items"), F.lit(1.0))
    similar_pairs = find_similar_sets(
        unique_recipes, threshold, count, connected=False
    ).union(self_pairs)

    # Keep one extra candidate because self-matches are filtered out later.
    top_pizzas = top_n_per_group(pizzas, ["name"], [F.col("pizza_name")], count + 1)
    pizzas_by_recipe = Lookup(
        top_pizzas.select("name", "pizza_name").toDF("partner", "substitute"), "partner"
    )
    ranking_order = [F.desc("similarity"), F.asc("substitute")]
    top_matches = top_n_per_group(
        pizzas_by_recipe.join(similar_pairs, "inner"),
        ["name"],
        ranking_order,
        count + 1,
    )

    candidates = Lookup(top_matches.drop("partner", "place"), "name").join(
        pizzas, "inner"
    )
    substitutes = candidates.filter(F.col("pizza_name") != F.col("substitute"))
    ranked = top_n_per_group(substitutes, ["pizza_name"], ranking_order, count)
    return ranked.select(
        "pizza_name", "place", "substitute", "shared_count", "similarity"
    )


def find_recipe_families(
    ingredients: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Group pizzas into families: connected components of similar recipes, named after their minimum ``pizza_name``."""
    pizzas, unique_recipes = _deduplicate_recipes(ingredients)
    edges = find_similar_sets(unique_recipes, threshold, best=1).select(
        "name", "partner"
    )
    all_pizzas = (
        ingredients.select("pizza_name")
        .dropna()
        .distinct()
        .join(pizzas, "pizza_name", "left")
    )
    members = with_components(
        all_pizzas.withColumn("name", F.coalesce("name", "pizza_name")), "name", edges
    )
    families = members.groupBy("component").agg(
        F.min("pizza_name").alias("family_name"), F.count("*").alias("family_size")
    )
    return (
        Lookup(families, "component")
        .join(members)
        .select("pizza_name", "family_name", "family_size")
    )


def _deduplicate_recipes(ingredients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pizza-to-recipe mapping (``pizza_name, name``) and the unique recipes (``name, items``).

    A recipe's ``name`` is the minimum ``pizza_name`` among the pizzas that share it.
    """
    pizzas = checkpoint(build_recipes(ingredients).withColumnRenamed("recipe", "items"))
    unique_recipes = Lookup(
        pizzas.groupBy("items").agg(F.min("pizza_name").alias("name")), "items"
    )
    return unique_recipes.join(pizzas).select("pizza_name", "name"), unique_recipes.rows


def run_similar_recipes(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """List each pizza's closest substitutes by shared ingredients."""
    return find_substitutes(read_table(spark, data_dir, "pizza_ingredients"), count)


def run_recipe_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pizzas into families of near-identical recipes, to consolidate the menu."""
    return find_recipe_families(read_table(spark, data_dir, "pizza_ingredients"))
