"""Sessionize each pizza's sales into runs to detect periods of inactivity.

Spark's session windows are unsuitable: they drop rows behind the watermark, and an exact distinct count would hold
all orders of a best seller's unbounded run in a single state entry.

Instead, time is bucketed into slots as long as the session gap, so all of a pizza's sales in a slot share one run.
The state store emits each distinct (pizza, order, slot) once. Their count, ``sightings``, is additive when runs
extend or merge. The few *split* orders that span several slots are stored in a table so they count once per run.
Batches never rescan historical sales, and read only the month partitions with a run that may overlap the batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ovenbook.functions.dates import (
    to_wall_clock_micros,
    seconds_to_timestamp_ntz,
    month_label,
    to_month_index,
)
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_second, filter_sold_lines
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_path
from ovenbook.streaming.combining import deduplicate_stream
from ovenbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch_writer,
)

_SPLIT_ORDERS_SCHEMA = "pizza_name string, order_id bigint, slot bigint, month string"
_RUNS_SCHEMA = (
    "pizza_name string, first_sale timestamp_ntz, last_sale timestamp_ntz, "
    "order_count bigint, sightings bigint, month string"
)


class SellingRuns:
    """Selling runs (sessions) that end after ``gap_minutes`` without a sale, partitioned by start month."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 120) -> None:
        self._root = root
        self._gap_seconds = gap_minutes * 60
        self._gap = F.make_dt_interval(mins=F.lit(gap_minutes))
        self._split_orders = PartitionedDataset(
            spark, f"{root}/split_orders", _SPLIT_ORDERS_SCHEMA, "month"
        )
        self._runs = PartitionedDataset(spark, f"{root}/runs", _RUNS_SCHEMA, "month")

    def writers(self, uploads: DataFrame) -> list[DataStreamWriter]:
        slot = F.floor(F.col("order_second") / self._gap_seconds)
        sales = with_order_second(filter_sold_lines(uploads, "pizza_name")).withColumn(
            "slot", slot
        )
        sale_times = sales.select("pizza_name", "slot", "order_second")
        updates = sale_times.unionByName(
            _collect_order_slots(sales), allowMissingColumns=True
        )
        return [foreach_batch_writer(updates, f"{self._root}/checkpoint", self.store)]

    def store(self, updates: DataFrame, batch_id: int) -> None:
        self._runs.recover()
        # Consume the batch even if it was already applied, so the state store can commit.
        updates = checkpoint(updates)
        batch_label = f"batch-{batch_id}"
        if self._runs.has_applied(batch_label):
            return
        # A replayed batch may append duplicate orders; they are deduplicated on read.
        slot_start = seconds_to_timestamp_ntz(F.col("slot") * self._gap_seconds)
        self._split_orders.append(
            updates.filter("is_split").withColumn("month", _to_month_label(slot_start))
        )

        since = F.col("first_sale") - self._gap
        until = F.col("last_sale") + self._gap
        spans, batch_metrics = checkpoint_with_metrics(
            _compute_slot_spans(updates), months=_months_spanned(since, until)
        )
        # Maps each month partition to the latest end month of its runs, for partition pruning.
        end_months = self._runs.notes(f"batch-{batch_id - 1}") or {}
        months_to_read = [
            start
            for start, end in end_months.items()
            if any(start <= month <= end for month in batch_metrics["months"])
        ]
        pizza_bounds = spans.groupBy("pizza_name").agg(
            F.min(since).alias("since"), F.max(until).alias("until")
        )
        existing_runs = Lookup(pizza_bounds, "pizza_name").join(
            self._runs.read(months_to_read)
        )
        overlaps_batch = (F.col("last_sale") >= F.col("since")) & (
            F.col("first_sale") <= F.col("until")
        )
        first_month = _to_month_label(F.col("first_sale"))
        last_month = _to_month_label(F.col("last_sale"))
        spans, span_metrics = checkpoint_with_metrics(
            spans.union(existing_runs.filter(overlaps_batch).select(*spans.columns)),
            months=F.collect_set(first_month),
        )
        month_ranges = F.collect_set(F.array(first_month, last_month))
        runs, run_metrics = checkpoint_with_metrics(
            self._joined(spans), months=_months_spanned(since, until), ends=month_ranges
        )
        for start, end in run_metrics["ends"]:
            end_months[start] = max(end_months.get(start, end), end)
        unchanged_runs = existing_runs.filter(
            F.col("month").isin(span_metrics["months"])
            & ~overlaps_batch.eqNullSafe(True)
        )
        updated_runs = self._with_order_count(runs, run_metrics["months"]).withColumn(
            "month", first_month
        )
        self._runs.rewrite(
            updated_runs.unionByName(unchanged_runs.drop("since", "until")),
            span_metrics["months"],
            batch_label,
            end_months,
        )

    def read(self) -> DataFrame:
        return self._runs.read().drop("sightings", "month")

    def _joined(self, spans: DataFrame) -> DataFrame:
        """Merge each pizza's spans that are within the session gap. A pizza has at most two spans per slot."""
        window = Window.partitionBy("pizza_name").orderBy("first_sale")
        session_end = (
            F.max("last_sale").over(window.rowsBetween(Window.unboundedPreceding, -1))
            + self._gap
        )
        flagged_spans = spans.withColumn(
            "starts_run", F.coalesce(F.col("first_sale") > session_end, F.lit(True))
        )
        runs = flagged_spans.withColumn(
            "run", F.count_if("starts_run").over(window)
        ).groupBy("pizza_name", "run")
        return runs.agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("sightings").alias("sightings"),
        )

    def _with_order_count(self, runs: DataFrame, months: list[str]) -> DataFrame:
        """Add each run's distinct order count: ``sightings`` minus the duplicates from split orders."""
        slot_bounds = (
            F.floor(to_wall_clock_micros(F.col(column)) / 1e6 / self._gap_seconds)
            for column in ("first_sale", "last_sale")
        )
        slots = runs.select(
            "pizza_name", "run", F.explode(F.sequence(*slot_bounds)).alias("slot")
        )
        split_orders = (
            Lookup(slots, "pizza_name", "slot")
            .join(self._split_orders.read(months), "inner")
            .distinct()
        )
        duplicate_counts = split_orders.groupBy("pizza_name", "run").agg(
            (F.count("*") - F.count_distinct("order_id")).alias("surplus")
        )
        joined = runs.join(duplicate_counts, ["pizza_name", "run"], "left")
        return joined.withColumn(
            "order_count", F.col("sightings") - F.zeroifnull("surplus")
        ).drop("run", "surplus")


def _collect_order_slots(sales: DataFrame) -> DataFrame:
    """Emit all known slots of each (pizza, order) that gained a slot, flagged with ``is_new`` and ``is_split``.

    An order's state holds at most one entry per time slot, however often the order is resent.
    """
    # In a streaming query this is the batch timestamp, which is stable across replays.
    batch_timestamp = F.current_timestamp()
    new_slots = deduplicate_stream(
        sales.dropna(subset="order_id"), "pizza_name", "order_id", "slot"
    ).withColumn("seen", batch_timestamp)
    orders = new_slots.groupBy("pizza_name", "order_id").agg(
        F.collect_list(F.struct("slot", "seen")).alias("slots")
    )
    order_slots = orders.select(
        "pizza_name",
        "order_id",
        (F.size("slots") > 1).alias("is_split"),
        F.inline("slots"),
    )
    return order_slots.withColumn("is_new", F.col("seen") == batch_timestamp).drop(
        "seen"
    )


def _compute_slot_spans(updates: DataFrame) -> DataFrame:
    spans = updates.groupBy("pizza_name", "slot").agg(
        seconds_to_timestamp_ntz(F.min("order_second")).alias("first_sale"),
        seconds_to_timestamp_ntz(F.max("order_second")).alias("last_sale"),
        F.count_if("is_new").alias("sightings"),
    )
    return spans.dropna().drop("slot")


def _to_month_label(timestamp: Column) -> Column:
    return month_label(to_month_index(timestamp))


def _months_spanned(since: Column, until: Column) -> Column:
    """Return an aggregate of the distinct months overlapping any row's interval from ``since`` to ``until``."""
    month_indices = F.flatten(
        F.collect_set(F.sequence(to_month_index(since), to_month_index(until)))
    )
    return F.transform(F.array_distinct(month_indices), month_label)


def run_stream_selling_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each pizza's sales into runs; a late-arriving row may merge two runs."""
    runs = SellingRuns(spark, output or scratch_path(spark, "selling_runs"))
    pace.run(spark, runs.writers(pace.read(spark, data_dir, "sales_uploads")))
    return runs.read()
