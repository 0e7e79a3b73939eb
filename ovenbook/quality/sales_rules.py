"""Data quality rules and a column profile for the staged sales."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns, total
from ovenbook.functions.dates import is_valid_time, real_day
from ovenbook.functions.money import is_positive_price, is_finite
from ovenbook.schemas import SALES_COLUMNS, SALES_TYPES, STAGED_TABLES
from ovenbook.sources.tables import read_table, read_tables


def build_quality_report(
    sales: DataFrame, categories: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return ``rule_name, failing_lines, total_lines`` for each of the ten rules; a line may fail several."""
    count_dfs = [
        _count_line_rule_failures(sales),
        _count_menu_rule_failures(sales, categories, ingredients),
        _count_duplicate_rows(sales),
        _count_order_conflicts(sales),
    ]
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    totals = counts.agg(*(total(name).alias(name) for name in counts.columns))
    report = totals.unpivot("total_lines", None, "rule_name", "failing_lines")
    return report.select("rule_name", "failing_lines", "total_lines")


def get_line_checks() -> dict[str, Column]:
    """Map each row-level rule to the predicate a line must satisfy; a null result counts as a failure."""
    return {
        "no_order_id": F.col("order_id").isNotNull(),
        "no_pizza_name": F.col("pizza_name").isNotNull(),
        "bad_date": real_day(F.col("order_date")).isNotNull(),
        "bad_time": is_valid_time(F.col("order_time")),
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": is_positive_price(F.col("price")),
    }


def _count_line_rule_failures(sales: DataFrame) -> DataFrame:
    failure_counts = {
        rule: F.count("*") - F.count_if(predicate)
        for rule, predicate in get_line_checks().items()
    }
    return sales.agg(F.count("*").alias("total_lines"), *alias_columns(failure_counts))


def _count_menu_rule_failures(
    sales: DataFrame, categories: DataFrame, ingredients: DataFrame
) -> DataFrame:
    tables_by_rule = {"no_category": categories, "no_ingredients": ingredients}
    pizza_counts = (
        sales.filter(F.col("pizza_name").isNotNull()).groupBy("pizza_name").count()
    )
    for rule, menu_table in tables_by_rule.items():
        menu_names = (
            menu_table.select("pizza_name").distinct().withColumn(rule, F.lit(0))
        )
        pizza_counts = pizza_counts.join(menu_names, "pizza_name", "left")
    return pizza_counts.agg(
        *(F.sum(F.coalesce(rule, "count")).alias(rule) for rule in tables_by_rule)
    )


def _count_duplicate_rows(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(*SALES_COLUMNS)
        .count()
        .agg(F.sum(F.col("count") - 1).alias("repeated_row"))
    )


def _count_order_conflicts(sales: DataFrame) -> DataFrame:
    """Count the lines of orders that have conflicting dates or times."""
    has_conflict = (F.min("order_date") != F.max("order_date")) | (
        F.min("order_time") != F.max("order_time")
    )
    sales_with_id = sales.filter(F.col("order_id").isNotNull())
    orders = sales_with_id.groupBy("order_id").agg(
        F.when(has_conflict, F.count("*")).alias("lines")
    )
    return orders.agg(F.sum("lines").alias("order_conflict"))


def profile_columns(sales: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count, top value frequency and range of each sales column."""
    return reduce(
        DataFrame.union,
        (
            _profile_column(sales, name, data_type)
            for name, data_type in SALES_TYPES.items()
        ),
    )


def _profile_column(sales: DataFrame, column_name: str, data_type: str) -> DataFrame:
    """Profile a single column, scanning only that column."""
    value = F.col(column_name)
    row_count = F.col("count")
    null_literal = F.lit(None)
    text_value = value if data_type == "string" else null_literal.cast("string")
    numeric_value = (null_literal if data_type == "string" else value).cast("double")
    finite_value = F.when(is_finite(numeric_value), numeric_value)
    metrics = {
        "column_name": F.lit(column_name),
        "null_count": total(F.when(value.isNull(), row_count)),
        "distinct_count": F.count(value),
        "top_count": F.zeroifnull(F.max(F.when(value.isNotNull(), row_count))),
        "min_number": F.min(finite_value),
        "max_number": F.max(finite_value),
        "min_text": F.min(text_value),
        "max_text": F.max(text_value),
        "max_length": F.max(F.length(text_value)),
    }
    return sales.groupBy(column_name).count().agg(*alias_columns(metrics))


def run_sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged order lines that fail each data quality rule."""
    return build_quality_report(*read_tables(spark, data_dir, *STAGED_TABLES))


def run_sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged sales column: nulls, distinct values, skew and range."""
    return profile_columns(read_table(spark, data_dir, "pizza_sales"))
