"""Deduplication of staged order lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.operators.small_groups import aggregate_small_groups
from ovenbook.schemas import SALES_COLUMNS
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import scratch_path
from ovenbook.sources.tables import read_table

log = logging.getLogger(__name__)


def deduplicate(sales: DataFrame) -> DataFrame:
    """Return one row per distinct line, with its occurrence count in ``copies``.

    Identical lines with a null ``order_id`` may be separate sales, so they are all kept.
    """
    is_missing_id = F.col("order_id").isNull()
    deduplicated = aggregate_small_groups(
        sales.filter(~is_missing_id), SALES_COLUMNS, F.count("*").alias("copies")
    )
    return deduplicated.union(
        sales.filter(is_missing_id).select(*SALES_COLUMNS, F.lit(1))
    )


def run_sales_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated staged sales and log the number of duplicates removed."""
    deduplicated = deduplicate(read_table(spark, data_dir, "pizza_sales"))
    path = output or scratch_path(spark, "deduplicated")
    write_result = overwrite_dataset(
        deduplicated, path, removed=total(F.col("copies") - 1)
    )
    log.info("removed %d repeated lines", write_result.figures["removed"])
    return write_result.rows
