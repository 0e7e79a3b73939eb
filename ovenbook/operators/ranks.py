"""Exact ranking within groups of any size: top N rows, a fraction of the rows, or percentiles."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns, integer_divide
from ovenbook.operators.joins import join_null_safe

Rank = Callable[[Column], Column]

# Each log-scale band covers values within about 1.5% of each other.
_BANDS_PER_LOG = 64


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even a very large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def nearest_rank(percent: int) -> Rank:
    """Return a function mapping group size n to the 1-based rank ceil(n * percent / 100)."""
    return lambda size: integer_divide(size * percent + 99, 100)


def compute_band_offsets(
    df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``band_size``, preceding cumulative weight (``before``) and ``group_size`` per group and ``band``."""
    band_sizes = df.groupBy(*keys, "band").agg(F.sum(weight).alias("band_size"))
    window = Window.partitionBy(*keys)
    cumulative_size = F.sum("band_size").over(window.orderBy("band"))
    return band_sizes.withColumns(
        {
            "before": cumulative_size - F.col("band_size"),
            "group_size": F.sum("band_size").over(window),
        }
    )


def get_values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return each group's ``group_size`` and its values at the given 1-based ascending ranks.

    ``histogram`` has a numeric ``value`` and its ``count`` per group, and is scanned twice. To avoid
    sorting entire groups, values are binned into narrow bands. The band counts locate each target rank,
    and only the bands containing one are sorted.
    """
    value, offset = F.col("value"), F.col("before")
    positions = {name: rank(F.col("group_size")) for name, rank in ranks.items()}
    banded_df = histogram.withColumn(
        "band", F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG)
    )
    band_conditions = [
        position.between(offset + 1, offset + F.col("band_size"))
        for position in positions.values()
    ]
    target_bands = compute_band_offsets(banded_df, keys, F.col("count")).filter(
        reduce(or_, band_conditions)
    )

    cumulative_count = offset + F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    candidates_df = join_null_safe(banded_df, target_bands, [*keys, "band"]).withColumn(
        "through", cumulative_count
    )
    rank_values = {
        name: F.min(F.when(F.col("through") >= position, value))
        for name, position in positions.items()
    }
    return candidates_df.groupBy(*keys).agg(
        F.max("group_size").alias("group_size"), *alias_columns(rank_values)
    )
