"""Answer batches of requests for the three business questions in a single pass over the sales.

Request parameters are deduplicated, so each distinct combination is computed only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.operators.day_ranges import sum_over_date_ranges
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day
from ovenbook.operators.questions import (
    count_orders_by_category,
    get_first_line_per_timestamp,
    with_ingredient_list,
    with_category_rank,
)
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import scratch_path
from ovenbook.sources.tables import read_tables


def answer_pizza_orders_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return ``request_id, total_orders, units``: the line count and quantity for a pizza and date, or 0 if none."""
    keys = ["pizza_name", "order_date"]
    order_requests = _filter_by_question(requests, "pizza_orders").select(
        "request_id", *keys
    )
    requested_keys = Lookup(order_requests.select(*keys).dropna().distinct(), *keys)
    answers = requested_keys.totals(
        sales, keys, {"total_orders": F.lit(1), "units": F.col("quantity")}, "semi"
    )
    return (
        Lookup(answers, *keys)
        .join(order_requests)
        .select("request_id", "total_orders", "units")
        .fillna(0, ["total_orders", "units"])
    )


def answer_ingredients_at_requests(
    requests: DataFrame, sales: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return the line count, the first line and its ingredients for each request with sales at its timestamp."""
    keys = ["order_date", "order_time"]
    ingredient_requests = _filter_by_question(requests, "ingredients_at").select(
        "request_id", *keys
    )
    requested_keys = Lookup(
        ingredient_requests.select(*keys).dropna().distinct(), *keys
    )
    answers = with_ingredient_list(
        get_first_line_per_timestamp(requested_keys.join(sales, "semi")), ingredients
    )
    joined = Lookup(answers, *keys).join(ingredient_requests, "inner")
    return joined.select(
        "request_id", "matching_lines", "order_id", "pizza_name", "ingredients"
    )


def answer_category_ranking_requests(
    requests: DataFrame, sales: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return ``request_id, category, total_orders, place``, ranking categories by line count in each date range."""
    keys = ["start_date", "end_date"]
    rank_requests = _filter_by_question(requests, "category_ranking").filter(
        F.col("start_date") <= F.col("end_date")
    )
    daily = count_orders_by_category(sales, categories, per=["order_date"])
    counts = sum_over_date_ranges(
        rank_requests.select(*keys).distinct(),
        with_order_day(daily),
        ["category"],
        "total_orders",
    )
    joined = Lookup(with_category_rank(counts, keys), *keys).join(
        rank_requests, "inner"
    )
    return joined.select("request_id", "category", "total_orders", "place")


def _filter_by_question(requests: DataFrame, question: str) -> DataFrame:
    """Filter requests to one question and add ``order_date``, the start date cast to the sales' string format."""
    filtered = requests.filter(F.col("question") == question)
    return filtered.withColumn("order_date", F.col("start_date").cast("string"))


def run_pizza_orders_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write the order counts for each requested pizza and date."""
    answers = answer_pizza_orders_requests(
        *read_tables(spark, data_dir, "question_requests", "pizza_sales")
    )
    return overwrite_dataset(
        answers, output or scratch_path(spark, "pizza_orders")
    ).rows


def run_ingredients_at_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up and write the ingredients of the pizza ordered at each requested timestamp."""
    tables = read_tables(
        spark, data_dir, "question_requests", "pizza_sales", "pizza_ingredients"
    )
    return overwrite_dataset(
        answer_ingredients_at_requests(*tables),
        output or scratch_path(spark, "contents"),
    ).rows


def run_category_ranking_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write the category ranking for each requested date range."""
    tables = read_tables(
        spark, data_dir, "question_requests", "pizza_sales", "pizza_categories"
    )
    return overwrite_dataset(
        answer_category_ranking_requests(*tables),
        output or scratch_path(spark, "rankings"),
    ).rows
