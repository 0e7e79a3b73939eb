"""Tests that rows with no match in a large lookup table are identified without being shuffled."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ovenbook.operators.joins import BROADCAST_SETTING, Lookup
from ovenbook.plans.cleaning import clean_sales
from ovenbook.plans.daily_revenue import DailyRevenue
from ovenbook.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.costs import collect_execution_metrics, generate_sales_lines
from tests.tables import create_table_df, line, settings


@pytest.mark.parametrize(
    "how, key_type",
    [
        ("left", "long"),
        ("inner", "long"),
        ("semi", "long"),
        ("anti", "long"),
        ("left", "int"),
    ],
)
def test_key_filter_false_positives_do_not_change_join_results(spark, how, key_type):
    join_key = F.nullif(F.col("id") % 4700, F.lit(5)).cast(key_type)
    facts_df = spark.range(5000).select(
        F.col("id").alias("_word"), join_key.alias("key")
    )
    lookup_df = spark.range(120).select(
        F.nullif(F.col("id") % 100 * 5, F.lit(10)).alias("key"),
        F.col("id").alias("_bits"),
    )
    with settings(spark, {BROADCAST_SETTING: "300"}):
        joined_df = Lookup(lookup_df, "key").join_few(facts_df, how)
        expected_df = facts_df.join(lookup_df, "key", how)
        assert joined_df.dtypes == expected_df.dtypes
        assert_same_rows(joined_df, expected_df)


def test_large_refresh_shuffles_only_staged_lines_of_affected_orders(spark, tmp_path):
    row_count = 30_000
    uploads = [
        (1, datetime(2015, 2, 1), *line(order_id, quantity=2))
        for order_id in range(0, row_count, 100)
    ]
    revenue = DailyRevenue(generate_sales_lines(spark, row_count), str(tmp_path))
    revenue.start()
    with settings(spark, {BROADCAST_SETTING: "5000"}):
        metrics = collect_execution_metrics(
            spark,
            lambda: revenue.refresh(create_table_df(spark, "sales_uploads", uploads)),
        )
    assert_same_rows(
        revenue.read().groupBy().sum("line_count", "units"),
        [(row_count, row_count + len(uploads))],
    )
    assert sum(metrics.rows_sent) < row_count / 5


def test_many_price_corrections_do_not_reshuffle_unaffected_lines(spark, tmp_path):
    row_count, order_id = 300_000, F.col("order_id")
    quantity = F.when(order_id < 1000, order_id + 1).otherwise(1).cast("int")
    day = F.date_add(F.lit("2010-01-01"), (order_id % 2000).cast("int")).cast("string")
    sales_df = generate_sales_lines(spark, row_count).withColumns(
        {"order_date": day, "quantity": quantity, "price": quantity * 10.0}
    )
    sales_df = materialize(sales_df)
    menu_dfs = create_table_df(
        spark, "pizza_categories", [("funghi", "classic")]
    ), create_table_df(spark, "pizza_ingredients", [])
    with settings(spark, {BROADCAST_SETTING: "20000"}):
        metrics = collect_execution_metrics(
            spark, lambda: clean_sales(sales_df, *menu_dfs, str(tmp_path))
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "clean")).groupBy("unit_price").count(),
        [(10.0, row_count)],
    )
    assert sum(metrics.rows_sent) < 1.5 * row_count
