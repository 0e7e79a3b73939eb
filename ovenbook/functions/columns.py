"""General helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse ``column`` instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of a parser. It does not push a filter through a generator that the filter depends on.
    """
    return F.explode(F.array(column))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def nulls_last_key(*columns: Column) -> Column:
    """Build a nulls-last sort key for ``min`` and ``min_by``."""
    parts = [part for column in columns for part in (column.isNull(), column)]
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, base_name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {
        column.lower() for input_df in (df, *other_dfs) for column in input_df.columns
    }
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
