"""Maintain live revenue per category as later uploads correct or cancel earlier orders.

The ``shares`` state table stores each order's current contribution to each category. A micro-batch retracts its
orders' previous contributions and adds the new ones. Order IDs increase over time and the table is range-partitioned
by them, so a batch reads only the few partitions containing its orders, however long the stream has been running.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ovenbook.functions.columns import alias_columns
from ovenbook.functions.money import (
    RETRACTABLE_PARTS_SCHEMA,
    amount_from_parts,
    line_total,
    to_retractable_parts,
)
from ovenbook.operators.joins import Lookup
from ovenbook.operators.menu import build_category_lookup
from ovenbook.operators.totals import sum_by_keys
from ovenbook.schemas import VERSION_COLUMNS
from ovenbook.sources.parquet import read_or_empty, overwrite_dataset
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_path
from ovenbook.sources.tables import read_table
from ovenbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch_writer,
)

_COUNTS_SCHEMA = "category string, order_count bigint, units bigint"
_CONTRIBUTIONS_SCHEMA = (
    "order_id bigint, category string, received_at timestamp_ntz, upload_id bigint, "
    "units bigint, revenue double, block int"
)
_ORDERS_PER_BLOCK = 2**20
# ID ranges wrap around so that outlier IDs cannot create an unbounded number of partitions.
_BLOCK_COUNT = 2**14


class LiveRevenue:
    """Maintains ``totals`` per category, per-order contributions and a snapshot of the running sums for each batch."""

    def __init__(self, categories: DataFrame, root: str) -> None:
        self._spark = categories.sparkSession
        self._root = root
        self._menu = build_category_lookup(categories)
        self._shares = PartitionedDataset(
            self._spark, f"{root}/shares", _CONTRIBUTIONS_SCHEMA, "block"
        )

    def writers(self, uploads: DataFrame) -> list[DataStreamWriter]:
        return [
            foreach_batch_writer(
                uploads.filter(F.col("order_id").isNotNull()),
                f"{self._root}/checkpoint",
                self.store,
            )
        ]

    def store(self, uploads: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently by starting from the previous snapshot and updating contributions last."""
        self._shares.recover()
        if not self._shares.has_applied(f"batch-{batch_id}"):
            self._apply(uploads, batch_id)
        totals = self._sums(batch_id).select(
            "category",
            "order_count",
            "units",
            amount_from_parts().alias("total_revenue"),
        )
        overwrite_dataset(totals, f"{self._root}/totals")

    def read(self) -> DataFrame:
        return read_or_empty(
            self._spark,
            f"{self._root}/totals",
            f"{_COUNTS_SCHEMA}, total_revenue double",
        )

    def _apply(self, uploads: DataFrame, batch_id: int) -> None:
        incoming, metrics = checkpoint_with_metrics(
            _compute_contributions(self._menu.join(uploads)),
            blocks=F.collect_set("block"),
        )
        order_ids = Lookup(incoming.select("order_id").distinct(), "order_id")
        existing = self._shares.read(metrics["blocks"])
        previous = order_ids.join(existing, "semi")
        latest = checkpoint(_filter_to_latest_version(previous.unionByName(incoming)))
        sums = sum_by_keys(
            self._sums(batch_id - 1)
            .unionByName(_to_signed_deltas(previous, -1))
            .unionByName(_to_signed_deltas(latest, 1)),
            "category",
        )
        overwrite_dataset(
            sums.filter(F.col("order_count") > 0), self._snapshot(batch_id)
        )
        self._shares.rewrite(
            order_ids.join(existing, "anti").unionByName(latest),
            metrics["blocks"],
            f"batch-{batch_id}",
        )

    def _sums(self, batch_id: int) -> DataFrame:
        return read_or_empty(
            self._spark,
            self._snapshot(batch_id),
            f"{_COUNTS_SCHEMA}, {RETRACTABLE_PARTS_SCHEMA}",
        )

    def _snapshot(self, batch_id: int) -> str:
        return f"{self._root}/snapshots/batch={batch_id}"


def _compute_contributions(lines: DataFrame) -> DataFrame:
    """Aggregate units and revenue per order version and category.

    A version with no sales is kept with zero units because it still supersedes earlier versions.
    """

    def sum_if_sold(amount: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("quantity") > 0, amount)))

    contributions = lines.groupBy("order_id", "category", *VERSION_COLUMNS).agg(
        sum_if_sold(F.col("quantity")).alias("units"),
        sum_if_sold(line_total()).alias("revenue"),
    )
    return contributions.withColumn(
        "block",
        F.pmod(
            F.floor(F.col("order_id") / _ORDERS_PER_BLOCK), F.lit(_BLOCK_COUNT)
        ).cast("int"),
    )


def _filter_to_latest_version(contributions: DataFrame) -> DataFrame:
    """Return the contributions from the latest version of each order.

    Pre-aggregate per category so the window never sorts every upload from a POS terminal that keeps resending.
    """
    version = F.struct(*VERSION_COLUMNS)
    grouped = sum_by_keys(
        contributions, "order_id", "block", "category", *VERSION_COLUMNS
    ).groupBy("order_id", "block", "category")
    latest = grouped.agg(
        F.max(F.struct(*VERSION_COLUMNS, "units", "revenue")).alias("latest")
    ).select("*", "latest.*")
    flagged = latest.withColumn(
        "is_current", version == F.max(version).over(Window.partitionBy("order_id"))
    )
    return flagged.filter("is_current").select(*contributions.columns)


def _to_signed_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    deltas = {"order_count": F.lit(sign), "units": sign * F.col("units")}
    return contributions.filter("units > 0").select(
        "category",
        *alias_columns(deltas | to_retractable_parts(F.col("revenue"), F.lit(sign))),
    )


def run_stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live revenue per category as later uploads correct or cancel earlier orders."""
    revenue = LiveRevenue(
        read_table(spark, data_dir, "pizza_categories"),
        output or scratch_path(spark, "live_revenue"),
    )
    pace.run(spark, revenue.writers(pace.read(spark, data_dir, "sales_uploads")))
    return revenue.read()
