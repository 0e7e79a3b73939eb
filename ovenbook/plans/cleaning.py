"""Clean staged sales by deduplicating, quarantining invalid lines, and repairing names and prices."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.functions.money import cents
from ovenbook.operators.joins import Lookup
from ovenbook.operators.prices import with_price_basis
from ovenbook.operators.spreading import repartition_by_keys
from ovenbook.plans.deduplicate import deduplicate
from ovenbook.quality.menu_audit import suggest_name_repairs
from ovenbook.quality.sales_rules import get_line_checks
from ovenbook.schemas import SALES_COLUMNS, STAGED_TABLES
from ovenbook.sources.parquet import WriteResult, overwrite_dataset
from ovenbook.sources.scratch import Workspace, scratch_path
from ovenbook.sources.tables import read_tables

log = logging.getLogger(__name__)

_COPIES_PER_TASK_ROW = 100_000


def clean_sales(
    sales: DataFrame, categories: DataFrame, ingredients: DataFrame, root: str
) -> tuple[WriteResult, WriteResult]:
    """Overwrite ``clean`` and ``set_aside`` under ``root``, routing each staged line to one with its ``outcome``.

    A quarantined line's outcome is ``copy`` for a duplicate, or else the first quality rule it fails. Valid lines also
    get a ``clean_name`` from the menu and a ``unit_price``, which is price / quantity if the price was the line total.
    """
    checks = get_line_checks()
    outcome = F.coalesce(
        *(F.when(~check.eqNullSafe(True), rule) for rule, check in checks.items()),
        F.lit("kept"),
    )
    repair_metrics = {
        "repaired_names": F.count_if(F.col("clean_name") != F.col("pizza_name")),
        "repaired_prices": F.count_if(
            F.col("unit_price") != cents(F.col("price")) / 100
        ),
    }
    rejection_metrics = {
        reason: F.count_if(F.col("outcome") == reason) for reason in ("copy", *checks)
    }
    with Workspace(sales.sparkSession) as workspace:
        validated = workspace.table(deduplicate(sales).withColumn("outcome", outcome))
        repaired = _repair_lines(
            validated.filter("outcome = 'kept'"), categories, ingredients
        )
        rejected = (
            validated.filter("outcome != 'kept'")
            .drop("copies")
            .union(_explode_duplicates(validated))
        )
        clean, quarantined = run_concurrently(
            sales.sparkSession,
            lambda: overwrite_dataset(repaired, f"{root}/clean", **repair_metrics),
            lambda: overwrite_dataset(
                rejected, f"{root}/set_aside", **rejection_metrics
            ),
        )
    log.info(
        "kept %d lines %s and set %d aside %s",
        clean.row_count,
        clean.figures,
        quarantined.row_count,
        quarantined.figures,
    )
    return clean, quarantined


def _repair_lines(
    lines: DataFrame, categories: DataFrame, ingredients: DataFrame
) -> DataFrame:
    suggestions = (
        suggest_name_repairs(lines, categories, ingredients)
        .select("pizza_name", "suggested_name")
        .dropna()
    )
    normalized = (
        Lookup(suggestions, "pizza_name")
        .join_few(lines)
        .withColumns(
            {
                "clean_name": F.coalesce("suggested_name", "pizza_name"),
                "cents": cents(F.col("price")),
            }
        )
    )
    price_keys = ("order_date", "quantity", "cents")
    price_counts = normalized.groupBy(
        F.col("clean_name").alias("pizza_name"), *price_keys
    ).count()
    line_totals = with_price_basis(price_counts).filter("price_basis = 'line'")
    divisors = line_totals.select(
        F.col("pizza_name").alias("clean_name"),
        *price_keys,
        F.col("quantity").alias("divisor"),
    )
    unit_price = (F.col("cents") / 100 / F.coalesce("divisor", F.lit(1))).alias(
        "unit_price"
    )
    return (
        Lookup(divisors, "clean_name", *price_keys)
        .join_few(normalized)
        .select(*SALES_COLUMNS, "outcome", "clean_name", unit_price)
    )


def _explode_duplicates(validated: DataFrame) -> DataFrame:
    """Return one row per duplicate, excluding the first occurrence.

    Heavily duplicated lines, such as those from a stuck POS terminal, are exploded across many tasks to avoid skew.
    """
    chunk_starts = F.sequence(F.lit(2), F.col("copies"), F.lit(_COPIES_PER_TASK_ROW))
    chunks = repartition_by_keys(
        validated.filter("copies > 1").withColumn("first", F.explode(chunk_starts)),
        *SALES_COLUMNS,
        "first",
    )
    copy_numbers = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_TASK_ROW - 1, "copies")
    )
    return chunks.withColumn("number", F.explode(copy_numbers)).select(
        *SALES_COLUMNS, F.lit("copy")
    )


def run_sales_cleaning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the staged sales and return every line with its outcome."""
    root = output or scratch_path(spark, "cleaning")
    clean, quarantined = clean_sales(
        *read_tables(spark, data_dir, *STAGED_TABLES), root
    )
    return clean.rows.unionByName(quarantined.rows, allowMissingColumns=True)
