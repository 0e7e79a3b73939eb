"""Individual steps of the nightly jobs, for ad hoc analysis of the staged sales."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.dates import weekday
from ovenbook.functions.money import line_total
from ovenbook.operators import questions
from ovenbook.operators.enrich import enrich, enriched_revenue, full_menu, revenue_per
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import filter_sold_lines
from ovenbook.operators.spreading import get_task_count
from ovenbook.periods import DEFAULT_PERIOD, Period
from ovenbook.plans.analytics import DEFAULT_QUESTIONS
from ovenbook.schemas import SALES_COLUMNS, STAGED_TABLES
from ovenbook.sources.availability import open_sources
from ovenbook.sources.parquet import ParquetSource, overwrite_dataset
from ovenbook.sources.scratch import scratch_path
from ovenbook.sources.tables import read_table, read_tables, table_path


def run_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged sales, with a warning if they are empty and an error if they are missing."""
    (sales,) = open_sources(spark, ParquetSource(table_path(data_dir, "pizza_sales")))
    return sales


def run_copy_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the staged sales, overwriting any existing copy."""
    return overwrite_dataset(
        _read_sales(spark, data_dir), output or scratch_path(spark, "sales_copy")
    ).rows


def run_evened_sales(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Repartition the staged sales evenly without changing any rows. Defaults to one partition per task."""
    return _read_sales(spark, data_dir).repartition(partitions or get_task_count(spark))


def run_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged order lines."""
    return _read_sales(spark, data_dir).agg(F.count("*").alias("row_count"))


def run_latest_lines(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Preview the most recently entered order lines."""
    return (
        _read_sales(spark, data_dir)
        .orderBy(*map(F.desc_nulls_last, SALES_COLUMNS))
        .limit(count)
    )


def run_sales_extract(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = (
        "order_id",
        "pizza_name:item",
        "quantity:units",
        "price:unit_price",
    ),
) -> DataFrame:
    """Select and optionally rename staged sales columns, each given as ``name`` or ``name:new_name``."""
    column_specs = [column.partition(":") for column in columns]
    return _read_sales(spark, data_dir).select(
        *(F.col(name).alias(alias or name) for name, _, alias in column_specs)
    )


def run_sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with a positive quantity."""
    return filter_sold_lines(_read_sales(spark, data_dir))


def run_pizza_lines(
    spark: SparkSession,
    data_dir: str,
    pizzas: tuple[str, ...] = DEFAULT_QUESTIONS.pizzas,
    day: date = DEFAULT_QUESTIONS.day,
) -> DataFrame:
    """Return the order lines for the given pizzas on ``day``."""
    return questions.filter_lines_on_day(_read_sales(spark, data_dir), pizzas, day)


def run_period_lines(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the order lines dated within ``period``."""
    return _read_sales(spark, data_dir).filter(period.spans("order_date"))


def run_line_totals(
    spark: SparkSession, data_dir: str, price_basis: str = "unit"
) -> DataFrame:
    """Add each order line's total as ``total_price``."""
    return _read_sales(spark, data_dir).withColumn(
        "total_price", line_total(price_basis)
    )


def run_line_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each order line's weekday, from 1 (Sunday) to 7 (Saturday)."""
    return _read_sales(spark, data_dir).withColumn(
        "day_of_week", weekday(F.col("order_date"))
    )


def run_lines_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the order lines to the category table."""
    sales, categories = read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    return Lookup(categories, "pizza_name").join(sales)


def run_lines_with_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the order lines to their ingredient lists."""
    sales, ingredients = read_tables(
        spark, data_dir, "pizza_sales", "pizza_ingredients"
    )
    return Lookup(ingredients, "pizza_name").join(sales)


def run_enriched_lines(
    spark: SparkSession, data_dir: str, price_basis: str = "unit"
) -> DataFrame:
    """Enrich the sold lines as the transform stage does, without publishing anything."""
    sales, categories, ingredients = read_tables(spark, data_dir, *STAGED_TABLES)
    return enrich(sales, full_menu(categories, ingredients), price_basis)


def run_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by category."""
    return revenue_per(
        enriched_revenue(*read_tables(spark, data_dir, *STAGED_TABLES)), "category"
    )


def run_revenue_by_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by pizza."""
    return revenue_per(
        enriched_revenue(*read_tables(spark, data_dir, *STAGED_TABLES)), "pizza_name"
    )


def run_orders_by_category(
    spark: SparkSession, data_dir: str, measure: str = "lines"
) -> DataFrame:
    """Count all order lines or units by category, depending on ``measure``."""
    return questions.count_orders_by_category(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories"), measure
    )


def run_categories_by_orders(
    spark: SparkSession, data_dir: str, measure: str = "lines"
) -> DataFrame:
    """Return the categories in descending order of sales volume."""
    return run_orders_by_category(spark, data_dir, measure).orderBy(
        *questions.category_sort_keys()
    )


def run_top_categories(
    spark: SparkSession, data_dir: str, count: int = 1, measure: str = "lines"
) -> DataFrame:
    """Return the top ``count`` categories by sales volume."""
    return run_categories_by_orders(spark, data_dir, measure).limit(count)


def run_pizza_orders(
    spark: SparkSession,
    data_dir: str,
    pizzas: tuple[str, ...] = DEFAULT_QUESTIONS.pizzas,
    day: date = DEFAULT_QUESTIONS.day,
    measure: str = "lines",
) -> DataFrame:
    """Count the order lines or units for the given pizzas on ``day``."""
    return questions.pizza_orders(_read_sales(spark, data_dir), pizzas, day, measure)


def run_ingredients_at(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_QUESTIONS.moment
) -> DataFrame:
    """Return the ingredients of the first pizza ordered at the given timestamp."""
    return questions.ingredients_at(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_ingredients"), moment
    )


def run_ingredients_per_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredients of the first pizza ordered at each timestamp."""
    sales, ingredients = read_tables(
        spark, data_dir, "pizza_sales", "pizza_ingredients"
    )
    return questions.with_ingredient_list(
        questions.get_first_line_per_timestamp(sales), ingredients
    )


def run_category_ranking(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    measure: str = "lines",
) -> DataFrame:
    """Rank the categories by sales volume within ``period``."""
    sales, categories = read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    return questions.category_ranking(sales, categories, period, measure).orderBy(
        "place"
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pizza_sales")
