"""Completeness and timeliness checks for orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns, total, integer_divide
from ovenbook.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_wall_clock_micros,
    seconds_to_date,
    real_day,
)
from ovenbook.functions.money import line_total
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_second
from ovenbook.operators.ranks import nearest_rank, get_values_at_ranks
from ovenbook.operators.sequences import with_skew_safe_window
from ovenbook.operators.small_groups import aggregate_small_groups
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.schemas import SALES_COLUMNS
from ovenbook.sources.csv_files import sales_by_position
from ovenbook.sources.scratch import checkpoint, materialize
from ovenbook.sources.tables import read_table, read_tables

_MICROS_PER_SECOND = 1_000_000


def reconcile_export(export: DataFrame, staged: DataFrame) -> DataFrame:
    """Match exported and staged lines one-to-one and count the matched and unmatched lines on each side per day.

    Lines without a valid date are grouped under a null day. Both inputs are scanned several times.
    """
    export_dates = (
        export.select("order_date").distinct().withColumn("is_exported", F.lit(True))
    )
    can_match = F.col("is_exported").isNotNull() | F.col("order_date").isNull()
    staged = (
        Lookup(export_dates, "order_date")
        .join(staged)
        .withColumn("side", F.lit("staged"))
    )
    combined = (
        staged.filter(can_match)
        .select(*SALES_COLUMNS, "side")
        .union(export.select(*SALES_COLUMNS, F.lit("export")))
    )
    aggs = [*_side_aggregates("staged"), *_side_aggregates("export")]
    # Staged lines on dates missing from the export cannot match, so count them without shuffling individual rows.
    staged_only = staged.filter(~can_match).groupBy("order_date").agg(*aggs)
    counts = (
        aggregate_small_groups(combined, SALES_COLUMNS, *aggs)
        .select(*staged_only.columns)
        .union(staged_only)
    )
    matched = F.least("staged_lines", "export_lines")
    return counts.groupBy(real_day(F.col("order_date")).alias("order_day")).agg(
        F.sum(matched).alias("matched_lines"),
        F.sum(F.col("staged_lines") - matched).alias("only_staged"),
        F.sum(F.col("export_lines") - matched).alias("only_export"),
        F.sum("staged_revenue").alias("staged_revenue"),
        F.sum("export_revenue").alias("export_revenue"),
    )


def _side_aggregates(side: str) -> list[Column]:
    matches_side = F.col("side") == side
    revenue = F.when(matches_side & (F.col("quantity") > 0), line_total())
    return alias_columns(
        {f"{side}_lines": F.count_if(matches_side), f"{side}_revenue": total(revenue)}
    )


def find_order_id_gaps(staged: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find gaps in the staged order ID sequence and count the IDs in each gap that have since been uploaded."""
    order_id = F.col("order_id")
    prev_id = F.col("after")
    next_id = F.col("resumes_at")
    boundaries = with_skew_safe_window(
        _find_id_boundaries(staged, uploads),
        [],
        [order_id],
        previous={"after": F.when(F.col("ends_run"), order_id)},
    )
    candidate_gaps = boundaries.groupBy(prev_id).agg(
        F.min(F.when(F.col("is_staged"), order_id)).alias("resumes_at"),
        F.count_if(~F.col("is_staged")).alias("uploaded_count"),
    )
    return candidate_gaps.filter(F.try_subtract(next_id, F.lit(1)) > prev_id).select(
        (prev_id + 1).alias("first_missing"),
        (next_id - 1).alias("last_missing"),
        F.try_subtract(next_id - 1, prev_id).alias("missing_count"),
        "uploaded_count",
    )


def _find_id_boundaries(staged: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the first and last ID of each run of consecutive staged IDs, plus the IDs found only in uploads.

    IDs are packed into 64-bit bitmap words before the shuffle. Runs are split at word boundaries, which only
    produces harmless zero-length gaps.
    """
    order_id = F.col("order_id")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), order_id.bitwiseAND(63).cast("int")
    )
    word_index = F.shiftright(order_id, 6).alias("word")
    id_bits = staged.select(
        word_index, bit_mask.alias("staged"), F.lit(0).alias("uploaded")
    ).union(uploads.select(word_index, F.lit(0), bit_mask))
    bitmaps = (
        id_bits.dropna()
        .groupBy("word")
        .agg(F.bit_or("staged").alias("staged"), F.bit_or("uploaded").alias("uploaded"))
    )

    def is_bit_set(bits: Column) -> Column:
        return F.getbit(bits, F.col("offset")) == 1

    staged_bits = F.col("staged")
    is_staged = is_bit_set(staged_bits)
    starts_run = is_staged & ~is_bit_set(F.shiftleft(staged_bits, 1))
    ends_run = is_staged & ~is_bit_set(F.shiftrightunsigned(staged_bits, 1))
    return (
        bitmaps.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(starts_run | ends_run | (is_bit_set(F.col("uploaded")) & ~is_staged))
        .select(
            (F.shiftleft("word", 6) + F.col("offset")).alias("order_id"),
            is_staged.alias("is_staged"),
            ends_run.alias("ends_run"),
        )
    )


def compute_upload_latency(uploads: DataFrame, run_hour: int = 1) -> DataFrame:
    """Compute upload latency in seconds per order day, and count the orders that missed the next nightly run."""
    orders = (
        with_order_second(uploads.dropna(subset="order_id"))
        .groupBy("order_id")
        .agg(
            F.min("order_second").alias("ordered"),
            to_wall_clock_micros(F.min("received_at")).alias("arrived"),
        )
    )
    order_secs = F.col("ordered")
    arrival_micros = F.col("arrived")
    cutoff_secs = (
        order_secs
        - F.pmod(order_secs, SECONDS_PER_DAY)
        + SECONDS_PER_DAY
        + run_hour * SECONDS_PER_HOUR
    )
    delay = (
        integer_divide(
            arrival_micros - F.pmod(arrival_micros, _MICROS_PER_SECOND),
            _MICROS_PER_SECOND,
        )
        - order_secs
    )
    delay_counts = checkpoint(
        orders.groupBy(
            seconds_to_date(order_secs).alias("order_day"), delay.alias("value")
        ).agg(
            F.count("*").alias("count"),
            F.count_if(arrival_micros > cutoff_secs * _MICROS_PER_SECOND).alias(
                "missed"
            ),
        )
    )
    daily_stats = delay_counts.groupBy("order_day").agg(
        F.sum("count").alias("order_count"),
        F.sum("missed").alias("missed_run"),
        F.max("value").alias("max_delay"),
    )
    ranks = {"median_delay": nearest_rank(50), "p95_delay": nearest_rank(95)}
    return daily_stats.join(
        get_values_at_ranks(delay_counts, ["order_day"], ranks), "order_day"
    ).select("order_day", "order_count", "missed_run", *ranks, "max_delay")


def run_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV export with the staged sales by day before it replaces them."""
    csv_lines, staged = read_tables(spark, data_dir, "sales_csv_lines", "pizza_sales")
    export = materialize(
        sales_by_position(repartition_small_scan(csv_lines)).select(*SALES_COLUMNS)
    )
    return reconcile_export(export, staged)


def run_order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of order IDs missing from staging."""
    return find_order_id_gaps(
        *read_tables(spark, data_dir, "pizza_sales", "sales_uploads")
    )


def run_upload_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure upload latency and count the orders that miss the nightly run for their day."""
    return compute_upload_latency(read_table(spark, data_dir, "sales_uploads"))
