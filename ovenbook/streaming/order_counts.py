"""Streaming distinct order counts.

The state store deduplicates orders and maintains the counts, and each micro-batch emits the updated counts.
Upserting the maximum of the existing and new count makes batch replays idempotent. No watermark is used, as it
would make the result depend on file arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ovenbook.functions.dates import (
    SECONDS_PER_DAY,
    seconds_to_timestamp_ntz,
    month_label,
    to_month_index,
)
from ovenbook.operators.lines import (
    with_order_second,
    with_order_day,
    filter_sold_lines,
)
from ovenbook.operators.ranks import top_n_per_group
from ovenbook.sources.partitioned import PartitionedDataset, Partitions
from ovenbook.sources.scratch import checkpoint_with_metrics, scratch_path
from ovenbook.streaming.combining import deduplicate_within_batches, deduplicate_stream
from ovenbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    parquet_append_writer,
    foreach_batch_writer,
)

_SLIDE_SECONDS = 15 * 60
_SLIDES_PER_WINDOW = 4
_WINDOWS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, order_count bigint, month string"
_LEADERBOARD_SCHEMA = (
    "order_day date, place int, pizza_name string, order_count bigint, month string"
)


class DemandWindows:
    """Distinct order counts over one-hour event-time windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._windows = PartitionedDataset(
            spark, f"{root}/windows", _WINDOWS_SCHEMA, "month"
        )

    def writers(self, uploads: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writers. Rows received over a day after their order go to ``late`` and are not counted."""
        lines = with_order_second(filter_sold_lines(uploads, "order_id"))
        is_late = F.col("received_at") > seconds_to_timestamp_ntz(
            F.col("order_second") + SECONDS_PER_DAY
        )
        slots = lines.filter(~is_late).withColumn(
            "slot", F.floor(F.col("order_second") / _SLIDE_SECONDS)
        )
        start_slots = F.sequence(F.col("slot") - _SLIDES_PER_WINDOW + 1, F.col("slot"))
        windowed = deduplicate_within_batches(slots, ["slot", "order_id"]).withColumn(
            "slot", F.explode(start_slots)
        )
        counts = (
            windowed.dropDuplicates()
            .groupBy("slot")
            .agg(F.count("*").alias("order_count"))
            .select(
                seconds_to_timestamp_ntz(F.col("slot") * _SLIDE_SECONDS).alias(
                    "window_start"
                ),
                seconds_to_timestamp_ntz(
                    (F.col("slot") + _SLIDES_PER_WINDOW) * _SLIDE_SECONDS
                ).alias("window_end"),
                "order_count",
            )
        )
        late_rows = lines.filter(is_late).select(*uploads.columns)
        return [
            foreach_batch_writer(counts, f"{self._root}/checkpoint", self.store),
            parquet_append_writer(
                late_rows, f"{self._root}/side_checkpoint", f"{self._root}/late"
            ),
        ]

    def store(self, counts: DataFrame, _batch_id: int) -> None:
        self._windows.rewrite(
            *_merge_counts(self._windows, counts, ["window_start", "window_end"])
        )

    def read(self) -> DataFrame:
        return self._windows.read().drop("month")


class PizzaLeaderboard:
    """Daily top-N pizzas by order count. Counts never decrease, so only the stored top N and updates need ranking."""

    def __init__(self, spark: SparkSession, root: str, top_n: int = 5) -> None:
        self._root, self._places = root, top_n
        self._board = PartitionedDataset(
            spark, f"{root}/board", _LEADERBOARD_SCHEMA, "month"
        )

    def writers(self, uploads: DataFrame) -> list[DataStreamWriter]:
        orders = deduplicate_stream(
            with_order_day(filter_sold_lines(uploads, "order_id", "pizza_name")),
            "order_day",
            "pizza_name",
            "order_id",
        )
        counts = orders.groupBy("order_day", "pizza_name").agg(
            F.count("*").alias("order_count")
        )
        return [foreach_batch_writer(counts, f"{self._root}/checkpoint", self.store)]

    def store(self, counts: DataFrame, _batch_id: int) -> None:
        candidates, months = _merge_counts(
            self._board, counts, ["order_day", "pizza_name"]
        )
        sort_order = [F.desc("order_count"), F.asc("pizza_name")]
        self._board.rewrite(
            top_n_per_group(candidates, ["order_day"], sort_order, self._places), months
        )

    def read(self) -> DataFrame:
        return self._board.read().drop("month")


def _merge_counts(
    target: PartitionedDataset, counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Partitions]:
    """Return the merged counts and the affected month partitions. The first key must be the time column."""
    target.recover()
    with_month = counts.withColumn("month", month_label(to_month_index(F.col(keys[0]))))
    updates, metrics = checkpoint_with_metrics(
        with_month, months=F.collect_set("month")
    )
    combined = target.read(metrics["months"]).select(*updates.columns).union(updates)
    return (
        combined.groupBy("month", *keys).agg(F.max("order_count").alias("order_count")),
        metrics["months"],
    )


def run_stream_demand_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count orders in sliding one-hour windows, routing rows over a day late to a side output."""
    windows = DemandWindows(spark, output or scratch_path(spark, "demand_windows"))
    pace.run(spark, windows.writers(pace.read(spark, data_dir, "sales_uploads")))
    return windows.read()


def run_stream_daily_top_pizzas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a streaming leaderboard of each day's five most ordered pizzas."""
    leaderboard = PizzaLeaderboard(spark, output or scratch_path(spark, "top_pizzas"))
    pace.run(spark, leaderboard.writers(pace.read(spark, data_dir, "sales_uploads")))
    return leaderboard.read()
