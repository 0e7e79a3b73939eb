"""Order line filters and derived columns shared by most jobs. All support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.columns import with_pushdown_barrier
from ovenbook.functions.dates import (
    to_wall_clock_seconds,
    is_valid_time,
    to_month_index,
    real_day,
    second_of_day,
)
from ovenbook.periods import Period


def filter_sold_lines(lines: DataFrame, *required_cols: str) -> DataFrame:
    """Keep lines with a positive quantity (no returns or cancellations) and no nulls in ``required_cols``."""
    lines = lines.filter(F.col("quantity") > 0)
    for name in required_cols:
        lines = lines.filter(F.col(name).isNotNull())
    return lines


def with_order_day(df: DataFrame) -> DataFrame:
    """Parse ``order_date`` into ``order_day``, dropping rows with an invalid date.

    Each date has only one valid string representation, so it is safe to aggregate by the string before parsing.
    """
    return _with_non_null_column(df, "order_day", real_day(F.col("order_date")))


def by_month(df: DataFrame) -> DataFrame:
    """Add a sequential ``month`` index, dropping rows with an invalid ``order_date``."""
    return with_order_day(df).withColumn("month", to_month_index(F.col("order_day")))


def with_second_of_day(df: DataFrame) -> DataFrame:
    """Parse ``order_time`` into ``second_of_day``, dropping rows with an invalid time."""
    return _with_non_null_column(
        df, "second_of_day", second_of_day(F.col("order_time"))
    )


def with_order_hour(df: DataFrame) -> DataFrame:
    """Extract ``order_hour`` from ``order_time``, dropping rows with an invalid time."""
    order_time = F.col("order_time")
    return df.filter(is_valid_time(order_time)).withColumn(
        "order_hour", F.substring(order_time, 1, 2).try_cast("int")
    )


def with_order_second(df: DataFrame) -> DataFrame:
    """Add ``order_second`` as wall-clock seconds since 1970, dropping rows with an invalid date or time."""
    return _with_non_null_column(
        df,
        "order_second",
        to_wall_clock_seconds(F.col("order_date"), F.col("order_time")),
    )


def filter_by_period(lines: DataFrame, period: Period) -> DataFrame:
    """Keep lines with a valid date within ``period``."""
    return with_order_day(lines.filter(period.spans("order_date"))).drop("order_day")


def _with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.withColumn(name, with_pushdown_barrier(value)).filter(
        F.col(name).isNotNull()
    )
