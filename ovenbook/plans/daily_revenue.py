"""Daily revenue per pizza, updated incrementally from nightly uploads without rewriting any order lines."""

import logging
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns
from ovenbook.functions.money import (
    RETRACTABLE_PARTS_SCHEMA,
    amount_from_parts,
    line_total,
    to_retractable_parts,
)
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day, filter_sold_lines
from ovenbook.operators.totals import sum_by_keys
from ovenbook.schemas import UPLOADS_SCHEMA, VERSION_COLUMNS
from ovenbook.sources.partitioned import PartitionedDataset, Partitions
from ovenbook.sources.scratch import checkpoint_with_metrics, scratch_path
from ovenbook.sources.tables import read_tables

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = f"order_day date, pizza_name string, line_count bigint, units bigint, {RETRACTABLE_PARTS_SCHEMA}, month string"


class DailyRevenue:
    """A summary of ``staged`` sales corrected by uploads, partitioned by month and stored with the applied uploads."""

    def __init__(self, staged: DataFrame, root: str) -> None:
        spark = staged.sparkSession
        self._staged = staged
        self._summary = PartitionedDataset(
            spark, f"{root}/summary", _SUMMARY_SCHEMA, "month"
        )
        self._uploads = PartitionedDataset(
            spark, f"{root}/uploads", f"{UPLOADS_SCHEMA}, refresh int", "refresh"
        )

    def start(self) -> None:
        """Build the initial summary from the staged sales, unless it has already been loaded."""
        self._summary.load_once(
            _summarise(self._staged, F.lit(1)).hint("rebalance", "month")
        )

    def refresh(self, uploads: DataFrame) -> Partitions:
        """Apply a batch of complete uploads, skipping any already applied, and return the changed months.

        Uploads are marked as applied atomically with the summary update, so an interrupted refresh is safe
        to retry.
        """
        recovered_months = self._summary.recover()
        refresh_no = next(
            n for n in count(1) if not self._summary.has_applied(f"refresh-{n}")
        )
        applied = (
            self._uploads.read().filter(F.col("refresh") < refresh_no).drop("refresh")
        )
        applied_keys = Lookup(
            applied.select("order_id", *VERSION_COLUMNS).distinct(),
            "order_id",
            *VERSION_COLUMNS,
        )
        new_uploads = self._uploads.replace_one(
            applied_keys.join(uploads.dropna(subset="order_id"), "anti"), refresh_no
        )
        if not new_uploads.row_count:
            return recovered_months

        delta = _summarise(self._signed_lines(refresh_no), F.col("sign"))
        delta, metrics = checkpoint_with_metrics(
            delta, months=F.sort_array(F.collect_set("month"))
        )
        months = metrics["months"]
        updated = sum_by_keys(
            self._summary.read(months).unionByName(delta),
            "month",
            "order_day",
            "pizza_name",
        )
        self._summary.rewrite(
            updated.filter(F.col("line_count") > 0), months, f"refresh-{refresh_no}"
        )
        log.info("refresh %d changed the months %s", refresh_no, months)
        return sorted({*recovered_months, *months})

    def read(self) -> DataFrame:
        revenue = amount_from_parts().alias("revenue")
        return self._summary.read().select(
            "order_day", "pizza_name", "line_count", "units", revenue
        )

    def _signed_lines(self, refresh_no: int) -> DataFrame:
        """Return the changelog for a refresh: new lines with ``sign`` 1 and superseded lines with ``sign`` -1."""
        version = F.struct(*VERSION_COLUMNS)
        old_version = F.col("old")
        new_version = F.col("new")
        uploads = self._uploads.read()
        versions = uploads.groupBy("order_id").agg(
            F.max(F.when(F.col("refresh") < refresh_no, version)).alias("old"),
            F.max(version).alias("new"),
        )
        changed_orders = Lookup(
            versions.filter(~old_version.eqNullSafe(new_version)), "order_id"
        )
        sign = F.when(version == new_version, 1).when(version == old_version, -1)
        uploaded = (
            changed_orders.join(uploads, "inner")
            .withColumn("sign", sign)
            .dropna(subset="sign")
        )
        staged = (
            changed_orders.join_few(self._staged, "inner")
            .filter(old_version.isNull())
            .withColumn("sign", F.lit(-1))
        )
        return uploaded.unionByName(staged, allowMissingColumns=True)


def _summarise(lines: DataFrame, sign: Column) -> DataFrame:
    metrics = {
        "line_count": sign,
        "units": sign * F.col("quantity"),
        **to_retractable_parts(line_total(), sign),
    }
    totals = sum_by_keys(
        filter_sold_lines(lines).select(
            "order_date", "pizza_name", *alias_columns(metrics)
        ),
        "order_date",
        "pizza_name",
    )
    return (
        with_order_day(totals)
        .withColumn("month", F.substring("order_date", 1, 7))
        .drop("order_date")
    )


def run_daily_revenue_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2015, 2, 15, 1),
) -> DataFrame:
    """Refresh daily revenue in two batches: uploads received before ``cutoff``, then the rest."""
    staged, uploads = read_tables(spark, data_dir, "pizza_sales", "sales_uploads")
    revenue = DailyRevenue(staged, output or scratch_path(spark, "daily_revenue"))
    revenue.start()
    is_before_cutoff = F.col("received_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    revenue.refresh(uploads.filter(is_before_cutoff))
    revenue.refresh(uploads.filter(~is_before_cutoff))
    return revenue.read()
