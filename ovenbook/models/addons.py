"""Item-to-item add-on recommendations for pizzas."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.models.holdout import DEFAULT_CUTOFF, EvaluationResult
from ovenbook.operators.baskets import Baskets, as_partners, basket_lines
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day
from ovenbook.operators.links import symmetrize_edges
from ovenbook.operators.ranks import top_n_per_group
from ovenbook.operators.totals import global_aggregate
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import materialize, scratch_path
from ovenbook.sources.tables import read_table

# Smoothing prior: each pizza gets this many pseudo-baskets in which partners occur at their overall frequency.
_PRIOR_BASKETS = 30


def recommend_addons(
    sales: DataFrame, cutoff: date, path: str, count: int = 5
) -> EvaluationResult:
    """Train on the orders before ``cutoff``, write the suggestions, and count their hits on the holdout orders.

    A pizza's suggestions are its most frequent partners, smoothed towards the best sellers, which are also
    the baseline. A hit is a basket on or after ``cutoff`` that contains a pizza and one of its suggestions.
    """
    lines = with_order_day(sales)
    is_training = F.col("order_date") < cutoff.isoformat()
    training, holdout = run_concurrently(
        sales.sparkSession,
        lambda: Baskets.of(lines.filter(is_training)),
        lambda: materialize(basket_lines(lines.filter(~is_training)).distinct()),
    )
    popularity = Lookup(
        training.pizza_counts().toDF("partner", "popularity"), "partner"
    )
    best_sellers = _pair_with_best_sellers(popularity.rows, count)
    partners = popularity.join(_find_candidate_pairs(training, popularity, count))
    score = F.col("orders") + F.col("popularity") * (
        _PRIOR_BASKETS / max(training.count, 1)
    )
    candidates = (
        partners.unionByName(best_sellers)
        .groupBy("pizza_name", "partner")
        .agg(F.max(score).alias("score"))
    )

    suggestions = overwrite_dataset(
        _select_top_suggestions(candidates, "score", count), path
    ).rows
    return EvaluationResult(
        suggestions,
        "hits",
        *count_hits(
            holdout,
            suggestions,
            _select_top_suggestions(best_sellers, "popularity", count),
        )
    )


def count_hits(basket_items: DataFrame, *models: DataFrame) -> tuple[int, ...]:
    """Count the hits of each model (a suggestions table) on baskets given as distinct ``order_id, pizza_name`` rows."""
    tagged_models = [
        model.withColumn("contender", F.lit(index))
        for index, model in enumerate(models)
    ]
    suggestions = reduce(DataFrame.union, tagged_models)
    suggested = Lookup(
        suggestions.withColumnRenamed("suggestion", "partner"), "pizza_name"
    ).join(basket_items, "inner")
    hits = suggested.join(as_partners(basket_items), ["order_id", "partner"], "semi")
    return tuple(
        hits.agg(
            *(F.count_if(F.col("contender") == index) for index in range(len(models)))
        ).first()
    )


def _find_candidate_pairs(
    baskets: Baskets, popularity: Lookup, count: int
) -> DataFrame:
    """Return ``pizza_name, partner, orders`` for every pair, however rare, that could rank in a pizza's top ``count``.

    Partners that co-occur only once, in a bulk order, can qualify only if they are among that order's most popular.
    """
    pairs = symmetrize_edges(baskets.pairs_beyond_largest(1))
    if baskets.bulk is None:
        return pairs
    top_sellers = top_n_per_group(
        popularity.join(as_partners(baskets.bulk)),
        ["order_id"],
        _ranking_order("popularity"),
        count + 1,
    )
    bulk_pairs = Lookup(top_sellers.select("order_id", "partner"), "order_id").join(
        baskets.bulk
    )
    return pairs.union(
        bulk_pairs.filter(F.col("pizza_name") != F.col("partner")).select(
            "pizza_name", "partner", F.lit(1)
        )
    )


def _pair_with_best_sellers(popularity: DataFrame, count: int) -> DataFrame:
    """Pair every pizza with the best sellers, excluding itself, using a co-occurrence count of zero."""
    top_sellers = popularity.orderBy(F.desc("popularity"), "partner").limit(count + 1)
    top_sellers_array = global_aggregate(
        top_sellers, F.collect_list(F.struct("partner", "popularity"))
    )
    pizzas = popularity.select(
        F.col("partner").alias("pizza_name"), top_sellers_array.alias("leaders")
    )
    pairs = pizzas.select("pizza_name", F.inline("leaders"), F.lit(0).alias("orders"))
    return pairs.filter(F.col("pizza_name") != F.col("partner"))


def _ranking_order(score_col: str) -> list[Column]:
    return [F.desc(score_col), F.asc("partner")]


def _select_top_suggestions(
    candidates: DataFrame, score_col: str, count: int
) -> DataFrame:
    ranked = top_n_per_group(
        candidates, ["pizza_name"], _ranking_order(score_col), count
    )
    return ranked.select("pizza_name", "place", F.col("partner").alias("suggestion"))


def run_addon_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend five add-ons for each pizza and evaluate them on the holdout orders."""
    sales = read_table(spark, data_dir, "pizza_sales")
    return recommend_addons(
        sales, cutoff, output or scratch_path(spark, "suggestions")
    ).report()
