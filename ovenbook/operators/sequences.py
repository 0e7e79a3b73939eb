"""Skew-safe window functions for running totals and previous values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns
from ovenbook.operators.joins import Lookup, join_null_safe
from ovenbook.operators.spreading import get_task_count
from ovenbook.sources.scratch import checkpoint, checkpoint_with_metrics

WINDOW_SETTING = "spark.ovenbook.windowRows"
_DEFAULT_WINDOW_ROWS = 250_000


def with_skew_safe_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns over ``keys``, ascending by ``order_by``, without sending a skewed key to one task.

    Each entry in ``totals`` becomes a running sum that includes the current row. Each entry in ``previous`` becomes
    the last non-null value before the current row. ``order_by`` must be unique within a key; ``keys`` may be empty.

    Keys too large for one task to sort are range-partitioned into slices of similar size. The window is evaluated
    per slice, then combined with the carryover from earlier slices of the same key.
    """
    spark, totals, previous = df.sparkSession, dict(totals or {}), dict(previous or {})
    order_columns = {
        f"_order_{index}": _as_column(column) for index, column in enumerate(order_by)
    }
    prepared_df, metrics = checkpoint_with_metrics(
        df.withColumns({**order_columns, **totals, **previous}), rows=F.count("*")
    )

    def build_window_columns(*partition_cols: Column | str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_columns)
        running_window, preceding_window = (
            window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
        running_sums = {
            name: F.zeroifnull(F.sum(name).over(running_window)) for name in totals
        }
        return running_sums | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }

    def apply_window(unskewed_df: DataFrame) -> DataFrame:
        return unskewed_df.select(
            *df.columns, *alias_columns(build_window_columns(*keys or [F.lit(0)]))
        )

    def apply_sliced_window(skewed_df: DataFrame) -> DataFrame:
        partitioned_df = skewed_df.repartitionByRange(
            get_task_count(spark), *keys, *order_columns
        )
        sliced_df = checkpoint(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        carryover_df = _compute_slice_carryover(
            sliced_df, keys, F.struct(*order_columns), list(totals), list(previous)
        )
        results = build_window_columns("_slice", *keys)
        results |= {
            name: results[name] + F.zeroifnull(_carryover_column_name(name))
            for name in totals
        }
        results |= {
            name: F.coalesce(results[name], _carryover_column_name(name))
            for name in previous
        }
        sliced_df = join_null_safe(
            sliced_df, F.broadcast(carryover_df), ["_slice", *keys], "left"
        )
        return sliced_df.repartitionById(get_task_count(spark), "_slice").select(
            *df.columns, *alias_columns(results)
        )

    if metrics["rows"] <= _get_max_window_rows(spark):
        return apply_window(prepared_df)
    if not keys:
        return apply_sliced_window(prepared_df)
    unskewed_df, skewed_df = split_skewed_keys(prepared_df, keys)
    return (
        apply_window(unskewed_df)
        if skewed_df is None
        else apply_window(unskewed_df).union(apply_sliced_window(skewed_df))
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with unskewed keys and rows with skewed keys (``None`` if there are none).

    A key is skewed if it has too many rows for one task to sort. Detection scans only the key columns.
    """
    hashed_df = df.withColumn("_key", F.xxhash64(*keys))
    skewed_keys = Lookup(
        hashed_df.groupBy("_key")
        .count()
        .filter(F.col("count") > _get_max_window_rows(df.sparkSession)),
        "_key",
    )
    if skewed_keys.is_empty:
        return df, None
    return skewed_keys.join(hashed_df, "anti").drop("_key"), skewed_keys.join(
        hashed_df, "semi"
    ).drop("_key")


def _get_max_window_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(WINDOW_SETTING, str(_DEFAULT_WINDOW_ROWS)))


def _compute_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    totals: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute the sums and last values carried into each slice that starts mid-key: at most one row per slice."""
    summary_df = sliced_df.groupBy("_slice", *keys).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in previous
        ),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = summary_df.select(
        "_slice",
        *keys,
        F.count("*").over(preceding_window).alias("_earlier_slices"),
        *(
            F.sum(name).over(preceding_window).alias(_carryover_column_name(name))
            for name in totals
        ),
        *(
            F.last(name, True)
            .over(preceding_window)
            .alias(_carryover_column_name(name))
            for name in previous
        ),
    )
    return carryover_df.filter(F.col("_earlier_slices") > 0)


def _carryover_column_name(name: str) -> str:
    return f"_carried_{name}"


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
