"""Views of the two menu tables. Neither has a primary key, so each view documents how it handles duplicate names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.columns import nulls_last_key
from ovenbook.functions.text import tidy
from ovenbook.operators.joins import Lookup
from ovenbook.schemas import CATEGORY_TEXT_WIDTH


def count_category_listings(categories: DataFrame) -> DataFrame:
    """Count the rows for each distinct ``pizza_name, category`` as ``listings``."""
    return categories.groupBy("pizza_name", "category").agg(
        F.count("*").alias("listings")
    )


def build_category_lookup(categories: DataFrame) -> Lookup:
    """Build a lookup of the minimum ``category`` per pizza, so that joins count each line exactly once."""
    return Lookup(
        categories.groupBy("pizza_name").agg(F.min("category").alias("category")),
        "pizza_name",
    )


def deduplicate_ingredient_lists(ingredients: DataFrame) -> DataFrame:
    """Keep each pizza's lexicographically smallest ``ingredients`` list, unmodified. Null entries sort last."""
    min_list = F.min_by(
        "ingredients", F.transform("ingredients", lambda entry: nulls_last_key(entry))
    )
    return ingredients.groupBy("pizza_name").agg(min_list.alias("ingredients"))


def build_recipes(ingredients: DataFrame) -> DataFrame:
    """Merge each pizza's lists into a sorted ``recipe`` of distinct, normalized ingredients, if it has any.

    Recipe length is bounded by the number of distinct ingredients, however often a pizza is listed.
    """
    exploded_df = ingredients.select(
        "pizza_name", F.explode("ingredients").alias("entry")
    )
    normalized_df = exploded_df.select(
        "pizza_name", tidy(F.col("entry")).alias("ingredient")
    ).dropna()
    return normalized_df.groupBy("pizza_name").agg(
        F.sort_array(F.collect_set("ingredient")).alias("recipe")
    )


def fits_category_table() -> Column:
    """Return whether the name and category are both non-null and within the relational table's column width."""
    name_fits, category_fits = (
        F.length(name) <= CATEGORY_TEXT_WIDTH for name in ("pizza_name", "category")
    )
    return F.coalesce(name_fits & category_fits, F.lit(False))
