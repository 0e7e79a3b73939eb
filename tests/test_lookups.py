import pytest
from pyspark.sql import functions as F

from ovenbook.operators.joins import BROADCAST_SETTING, Lookup
from tests.tables import settings


def test_salted_join_preserves_columns_from_both_sides(spark, as_if_large):
    fact_values = dict.fromkeys(["a.b", "_bucket", "_Pieces", "_salt"], "own")
    facts_df = spark.range(600).select(
        *(F.lit(value).alias(name) for name, value in fact_values.items()),
        F.lit(1).alias("key"),
    )
    lookup_df = spark.range(3).select(
        F.col("id").cast("int").alias("key"), F.lit("listed").alias("_salt_")
    )
    joined_rows = Lookup(lookup_df, "key").join(facts_df).collect()
    assert [row.asDict() for row in joined_rows] == [
        fact_values | {"key": 1, "_salt_": "listed"}
    ] * 600


@pytest.mark.parametrize(
    "wrapped",
    ["CAST({} AS BINARY)", "map('key', {})", "CAST({} AS VARIANT)", "array({})"],
)
def test_large_values_of_any_type_count_against_broadcast_limit(spark, wrapped):
    def is_broadcastable(length: int) -> bool:
        value = F.expr(wrapped.format(f"repeat('x', {length})"))
        return Lookup(spark.range(10).withColumn("value", value), "id").is_small

    with settings(spark, {BROADCAST_SETTING: "10000"}):
        assert is_broadcastable(10) and not is_broadcastable(2000)
