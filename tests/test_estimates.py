"""Tests comparing sketch- and sample-based estimates with exact results."""

import math
from collections import Counter

import pytest

from ovenbook.reports.estimates import run_approx_distinct_orders
from ovenbook.reports.orders import sample_orders
from ovenbook.sources.tables import read_table
from ovenbook.statements import load_statement
from tests.compare import assert_same_rows, query_duckdb
from tests.tables import create_table_df, line


def test_approx_distinct_orders_are_within_five_percent(spark, any_dir):
    _, exact_counts = query_duckdb(
        any_dir, load_statement("ovenbook.reports", "exact_distinct_orders")
    )
    estimates = {
        row[:2]: row[2] for row in run_approx_distinct_orders(spark, any_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_stratified_sample_takes_five_percent_per_day_without_bias(spark, any_dir):
    _, orders = query_duckdb(
        any_dir, load_statement("ovenbook.reports", "dated_orders")
    )
    sample = sample_orders(read_table(spark, any_dir, "pizza_sales")).collect()
    daily_counts = Counter(order[1] for order in orders)
    sample_sizes = {day: math.ceil(count / 20) for day, count in daily_counts.items()}

    assert len({row[:4] for row in sample} & set(orders)) == len(sample)
    assert Counter(row.order_day for row in sample) == sample_sizes
    assert all(
        row.sample_weight == daily_counts[row.order_day] / sample_sizes[row.order_day]
        for row in sample
    )
    estimate = sum(row.sample_weight for row in sample if row.line_count > 1)
    error = abs(estimate - sum(order[2] > 1 for order in orders))
    assert error * math.sqrt(len(sample)) <= 1.5 * len(orders)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    sales_df = create_table_df(
        spark, "pizza_sales", [line(order_id) for order_id in range(30_000)]
    )
    sample = sample_orders(sales_df, rate=0.07, seed=1).collect()
    assert len(sample) == 2100
    assert_same_rows(sample_orders(sales_df.repartition(5), rate=0.07, seed=1), sample)
    assert (
        len(set(sample) & set(sample_orders(sales_df, rate=0.07, seed=2).collect()))
        < 250
    )
