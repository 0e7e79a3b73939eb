"""Upsert new, late-arriving and corrected orders into the staged sales."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.operators.joins import Lookup
from ovenbook.plans.months import MonthlySales, month_folder
from ovenbook.schemas import SALES_COLUMNS, VERSION_COLUMNS
from ovenbook.sources.quarantine import set_aside
from ovenbook.sources.scratch import checkpoint_with_metrics, scratch_path
from ovenbook.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """Counts of the orders inserted, orders replaced and rows quarantined by a merge."""

    inserted_orders: int
    replaced_orders: int
    quarantined_rows: int


class OrderBook:
    """Staged sales partitioned by month. Each line stores its upload version so stale uploads cannot overwrite it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._quarantine = f"{root}/without_order_id"
        self._staged = MonthlySales.below(spark, root)
        self._lines = self._staged.lines

    def start_from(self, sales: DataFrame) -> None:
        """Run the initial load, unless staged sales already exist under the root."""
        self._staged.start_from(sales)

    def merge(self, uploads: DataFrame) -> MergeResult:
        """Upsert each order's latest upload, replacing all its lines and rewriting only the affected partitions.

        Batches may arrive out of order or be replayed, and an interrupted merge is safe to retry. If an upload spans
        several batches, each line is stored as many times as its highest count in any single batch.
        """
        self._lines.recover()
        quarantined_count = set_aside(
            uploads.filter(F.col("order_id").isNull()), self._quarantine
        )
        incoming = uploads.filter(F.col("order_id").isNotNull()).withColumn(
            "order_month", month_folder()
        )
        incoming = incoming.select(*self._lines.read().columns)
        changes = self._changed_orders(incoming)
        inserted_count, replaced_count, same_version_count, months = changes.rows.agg(
            F.count_if("is_new"),
            F.count_if(~F.col("is_new")),
            F.count_if("is_held"),
            F.flatten(F.collect_set("months")),
        ).first()
        months = sorted(set(months))

        existing = self._lines.read(months)
        updates = _filter_to_version(incoming, changes)
        merged = changes.join_few(existing, "anti").unionByName(updates)
        if same_version_count:
            log.warning(
                "%d uploads came again with other lines than are stored; both are kept",
                same_version_count,
            )
            merged = merged.unionByName(
                _filter_to_version(existing, changes).exceptAll(updates)
            )
        self._lines.rewrite(merged, months)
        result = MergeResult(inserted_count, replaced_count, quarantined_count)
        log.info("merged uploads into %s: %s", self._lines.path, result)
        return result

    def read(self) -> DataFrame:
        """Return the sales columns and ``upload_id``, which is null for lines from the initial load."""
        return self._lines.read().select(*SALES_COLUMNS, "upload_id")

    def _changed_orders(self, incoming: DataFrame) -> Lookup:
        """Return the changed orders with their incoming ``version`` and affected ``months``.

        A version that is already stored (``is_held``) counts as a change if it adds lines, or if a rerun has since
        added exported lines to the same order.
        """
        latest = Lookup(
            _get_latest_order_versions(incoming).drop("is_mixed"), "order_id"
        )
        existing = latest.join_few(self._lines.read(), "semi")
        existing_versions = _get_latest_order_versions(existing).toDF(
            "order_id", "held", "held_months", "is_mixed"
        )
        is_stale = F.col("held.upload_id").isNotNull() & (
            F.col("version") < F.col("held")
        )
        orders = (
            latest.rows.join(existing_versions, "order_id", "left")
            .filter(~is_stale)
            .select(
                "order_id",
                "version",
                F.coalesce(
                    F.array_union("months", "held_months"), F.col("months")
                ).alias("months"),
                F.col("held").isNull().alias("is_new"),
                F.col("version").eqNullSafe(F.col("held")).alias("is_held"),
                "is_mixed",
            )
        )
        is_resent = F.col("is_held") & ~F.col("is_mixed")
        orders, metrics = checkpoint_with_metrics(orders, resent=F.count_if(is_resent))
        changed = orders.filter(~is_resent)
        if metrics["resent"]:
            resent = Lookup(orders.filter(is_resent), "order_id")
            new_lines = _filter_to_version(incoming, resent).exceptAll(
                _filter_to_version(existing, resent)
            )
            changed = changed.union(
                resent.rows.join(new_lines.select("order_id").distinct(), "order_id")
            )
        return Lookup(changed, "order_id")


def _filter_to_version(lines: DataFrame, orders: Lookup) -> DataFrame:
    # Spark would treat an equality as an extra join key and shuffle on it, losing the lookup's partition sizing.
    matches_version = F.struct(*VERSION_COLUMNS).between(
        F.col("version"), F.col("version")
    )
    return orders.join(lines, "inner").filter(matches_version).select(*lines.columns)


def _get_latest_order_versions(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("version"),
        F.sort_array(F.collect_set("order_month")).alias("months"),
        (F.count("upload_id") < F.count("*")).alias("is_mixed"),
    )


def run_sales_order_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the uploads into the staged sales and return all stored lines."""
    order_book = OrderBook(spark, output or scratch_path(spark, "order_book"))
    order_book.start_from(read_table(spark, data_dir, "pizza_sales"))
    order_book.merge(read_table(spark, data_dir, "sales_uploads"))
    return order_book.read()
