"""Pre-run source availability report: each source is ``ok``, ``empty``, ``unreadable`` or ``missing``."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.functions.json_text import element_count, is_white_space
from ovenbook.sources.availability import Source, probe, warn_per_file
from ovenbook.sources.csv_files import file_outlines
from ovenbook.sources.database import Database, TableSource
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.parquet import ParquetSource
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_tables, table_path

_REPORT_SCHEMA = (
    "source_kind string, source_name string, status string, row_count bigint"
)


def build_source_report(
    csv_outlines: DataFrame,
    json_files: DataFrame,
    datasets: Mapping[tuple[str, str], Source],
) -> DataFrame:
    """Return the status and row count of each CSV file, JSON file and dataset, keyed by kind and name.

    Sources that are not ``ok`` log a warning but do not fail the check.
    """
    spark = csv_outlines.sparkSession
    json_text = F.col("json_text")
    json_row_count = F.when(is_white_space(json_text), 0).otherwise(
        element_count(json_text)
    )
    statuses = _get_file_statuses(csv_outlines, "csv", F.col("data_lines")).union(
        _get_file_statuses(json_files, "json", json_row_count)
    )
    file_statuses, *probe_results = run_concurrently(
        spark,
        partial(checkpoint, statuses),
        *(partial(probe, spark, source, count=True) for source in datasets.values()),
    )
    warn_per_file(
        file_statuses.filter(F.col("status") != "ok").drop("row_count"),
        "%s source %s is %s",
    )
    dataset_rows = [
        (*key, result.status, result.row_count)
        for key, result in zip(datasets, probe_results)
    ]
    return file_statuses.union(create_literal_df(spark, dataset_rows, _REPORT_SCHEMA))


def _get_file_statuses(files: DataFrame, kind: str, count_expr: Column) -> DataFrame:
    file_counts = files.select(
        F.col("file_name").alias("source_name"),
        count_expr.cast("bigint").alias("row_count"),
    )
    row_count = F.col("row_count")
    status = (
        F.when(row_count.isNull(), "unreadable")
        .when(row_count == 0, "empty")
        .otherwise("ok")
    )
    return file_counts.select(
        F.lit(kind).alias("source_kind"),
        "source_name",
        status.alias("status"),
        row_count,
    )


def run_source_availability_check(
    spark: SparkSession, data_dir: str, jdbc_url: str | None = None
) -> DataFrame:
    """Check the availability of the input files, staged sales, previous results and category table.

    The category table is read from ``jdbc_url`` if given, otherwise from its Parquet copy in ``data_dir``.
    """
    csv_lines, json_files = read_tables(
        spark, data_dir, "sales_csv_lines", "ingredient_files"
    )
    if jdbc_url:
        category_source = TableSource(
            Database.from_environment(jdbc_url), "pizza_categories"
        )
    else:
        category_source = ParquetSource(table_path(data_dir, "pizza_categories"))
    datasets = {
        ("parquet", "pizza_sales"): ParquetSource(table_path(data_dir, "pizza_sales")),
        ("parquet", "earlier_results"): ParquetSource(
            table_path(data_dir, "earlier_results")
        ),
        ("table", "pizza_categories"): category_source,
    }
    return build_source_report(file_outlines(csv_lines), json_files, datasets)
