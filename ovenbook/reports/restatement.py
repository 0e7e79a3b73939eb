"""Reconcile the revenue published by the nightly batch with revenue corrected for known data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.dates import to_year_month
from ovenbook.functions.money import cents, is_finite
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import filter_sold_lines
from ovenbook.operators.prices import with_price_basis
from ovenbook.plans.deduplicate import deduplicate
from ovenbook.schemas import STAGED_TABLES
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_tables


def restate_revenue(
    sales: DataFrame, categories: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return each month's ``published_revenue``, three overstatement amounts and the resulting ``restated_revenue``.

    The audits measure each issue independently, so their amounts overlap. Here the corrections are applied in
    order: join fan-out from duplicate menu entries, duplicate staged lines, then prices that are already line totals.
    """
    quantity = F.col("quantity")
    price = F.col("cents")
    amount = quantity * price
    staged_count = F.col("count")
    deduplicated_count = F.col("kept")
    fanout = F.coalesce("menu_copies", F.lit(1))
    corrected_amount = F.when(F.col("price_basis") == "line", price).otherwise(amount)
    components = {
        "published_revenue": amount * staged_count * fanout,
        "from_menu_repeats": amount * staged_count * (fanout - 1),
        "from_repeated_lines": amount * (staged_count - deduplicated_count),
        "from_line_prices": (amount - corrected_amount) * deduplicated_count,
        "restated_revenue": corrected_amount * deduplicated_count,
    }
    lines = _build_menu_fanout_lookup(categories, ingredients).join(
        _count_lines_with_price_basis(sales)
    )
    return lines.groupBy("order_month").agg(
        *((F.sum(expr) / 100).alias(name) for name, expr in components.items())
    )


def _count_lines_with_price_basis(sales: DataFrame) -> DataFrame:
    """Count sold lines before and after deduplication, adding ``price_basis`` where it can be inferred."""
    lines = deduplicate(filter_sold_lines(sales).filter(is_finite(F.col("price"))))
    counts = lines.groupBy(
        "pizza_name", "order_date", "quantity", cents(F.col("price")).alias("cents")
    ).agg(F.sum("copies").alias("count"), F.count("*").alias("kept"))
    counts = checkpoint(
        counts.withColumn("order_month", to_year_month(F.col("order_date")))
    )
    can_infer = (
        F.col("pizza_name").isNotNull()
        & F.col("order_month").isNotNull()
        & (F.col("cents") > 0)
    )
    return with_price_basis(counts.filter(can_infer)).unionByName(
        counts.filter(~can_infer), allowMissingColumns=True
    )


def _build_menu_fanout_lookup(categories: DataFrame, ingredients: DataFrame) -> Lookup:
    category_counts, recipe_counts = (
        df.groupBy("pizza_name").agg(F.count("*").alias(name))
        for df, name in ((categories, "listings"), (ingredients, "lists"))
    )
    joined = category_counts.join(recipe_counts, "pizza_name", "full").fillna(1)
    fanout = joined.select(
        "pizza_name", (F.col("listings") * F.col("lists")).alias("menu_copies")
    )
    return Lookup(fanout.filter(F.col("menu_copies") > 1), "pizza_name")


def run_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much known data quality issues overstate each month's published revenue."""
    return restate_revenue(*read_tables(spark, data_dir, *STAGED_TABLES))
