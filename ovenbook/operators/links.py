"""Operators for undirected graphs stored as edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single pass. The first two columns are the endpoints."""
    source_col, target_col, *other_cols = edges.columns
    reversed_edge = F.struct(
        F.col(target_col).alias(source_col), F.col(source_col).alias(target_col)
    )
    return edges.select(
        F.inline(F.array(F.struct(source_col, target_col), reversed_edge)), *other_cols
    )
