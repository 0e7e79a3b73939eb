"""Aggregation over many date ranges at once using an equi-join.

Days are grouped into aligned blocks of 1, 2, 4, ... days (dyadic intervals). Any range is a union of at most two
blocks of each size, so a year-long range joins to about ten pre-aggregated blocks instead of 365 days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of up to 2**22 days cover every date with a four-digit year.
_LEVELS = 23
_MAX_DAY_OFFSET = 2 ** (_LEVELS - 1)


def sum_over_date_ranges(
    ranges: DataFrame, daily: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sum ``value_col`` by ``keys`` over each date range in ``ranges``.

    ``ranges`` must be distinct, with non-null, inclusive ``start_date`` and ``end_date``. ``daily`` needs ``order_day``.
    """
    block_totals = (
        daily.withColumn("level", _explode_levels())
        .groupBy("level", _block_index(F.unix_date("order_day")).alias("block"), *keys)
        .agg(F.sum(value_col).alias(value_col))
    )
    range_blocks = _covering_blocks(ranges).join(block_totals, ["level", "block"])
    return range_blocks.groupBy("start_date", "end_date", *keys).agg(
        F.sum(value_col).alias(value_col)
    )


def _covering_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each range into maximal blocks: those that fit in the range while their parent block does not."""
    start = F.greatest(F.unix_date("start_date"), F.lit(-_MAX_DAY_OFFSET))
    end = F.least(F.unix_date("end_date"), F.lit(_MAX_DAY_OFFSET - 1))
    first_block = _block_index(start - 1) + 1
    last_block = _block_index(end + 1) - 1
    boundary_blocks = F.array(
        F.when(F.pmod(first_block, 2) == 1, first_block),
        F.when(F.pmod(last_block, 2) == 0, last_block),
    )
    range_levels = ranges.withColumn("level", _explode_levels()).filter(
        first_block <= last_block
    )
    return range_levels.withColumn("block", F.explode(boundary_blocks)).filter(
        F.col("block").isNotNull()
    )


def _explode_levels() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))


def _block_index(day: Column) -> Column:
    return F.call_function("shiftright", day, F.col("level"))
