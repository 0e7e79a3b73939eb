"""Tests that joins to tables too large to broadcast scale by task count rather than task size."""

import re

import pytest
from pyspark.sql import functions as F
from ovenbook.operators.joins import Lookup
from ovenbook.plans.order_book import OrderBook
from ovenbook.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.costs import collect_execution_metrics, generate_sales_lines
from tests.tables import settings

MAX_ROWS_PER_TASK = 1000


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        "ovenbook.operators.joins._ROWS_PER_TASK", MAX_ROWS_PER_TASK, raising=False
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "own_type, listed_type", [("long", "long"), ("int", "long"), ("double", "double")]
)
def test_join_keys_of_any_type_are_shuffled_once(spark, own_type, listed_type):
    facts_df, lookup_df = (
        spark.range(5000).select(F.col("id").cast(dtype).alias("key"))
        for dtype in (own_type, listed_type)
    )
    joined_df = Lookup(lookup_df, "key").join(facts_df, "inner")
    metrics = collect_execution_metrics(
        spark, lambda: assert_same_rows(joined_df, facts_df)
    )
    assert sum(metrics.rows_sent) == 10_000


def test_merge_scales_join_partitions_with_upload_size(spark, tmp_path):
    row_count = 10_000
    order_book = OrderBook(spark, str(tmp_path))
    order_book.start_from(generate_sales_lines(spark, row_count))
    version_cols = {
        "upload_id": F.col("order_id") + 1,
        "received_at": F.lit("2015-02-01").cast("timestamp_ntz"),
    }
    uploads_df = materialize(
        generate_sales_lines(spark, row_count).withColumns(
            {**version_cols, "quantity": F.lit(2)}
        )
    )
    plans = "\n".join(
        collect_execution_metrics(spark, lambda: order_book.merge(uploads_df)).plans
    )
    assert set(re.findall(r"hashpartitioning\(.*_salt.*, (\d+)\), [A-Z]", plans)) == {
        str(2 * row_count // MAX_ROWS_PER_TASK)
    }
    assert_same_rows(order_book.read().groupBy("quantity").count(), [(2, row_count)])
