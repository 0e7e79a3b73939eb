"""Tests that jobs grouping by entire order lines keep per-task memory bounded as the input grows."""

import math

import pytest

from ovenbook.plans.deduplicate import deduplicate
from ovenbook.quality.completeness import reconcile_export
from ovenbook.reports.restatement import restate_revenue
from tests.compare import assert_same_rows
from tests.costs import collect_execution_metrics, generate_sales_lines
from tests.tables import create_table_df, line, settings


@pytest.fixture
def memory_growth(spark):
    """Return a function measuring the growth factor of a job's peak task memory when its single split has 5x the rows."""

    def measure_peak_memory(job, row_count):
        with settings(
            spark, {"spark.sql.shuffle.partitions": str(row_count // 25_000)}
        ):
            return max(
                collect_execution_metrics(
                    spark, lambda: job(generate_sales_lines(spark, row_count)).collect()
                ).memory
            )

    return lambda job: measure_peak_memory(job, 1_000_000) / measure_peak_memory(
        job, 200_000
    )


def test_reconciliation_task_memory_is_bounded(spark, memory_growth):
    assert (
        memory_growth(
            lambda staged: reconcile_export(generate_sales_lines(spark, 3), staged)
        )
        < 1.3
    )


def test_restatement_task_memory_is_bounded(spark, memory_growth):
    menu = create_table_df(spark, "pizza_categories", []), create_table_df(
        spark, "pizza_ingredients", []
    )
    assert memory_growth(lambda sales: restate_revenue(sales, *menu)) < 1.3


def test_deduplication_task_memory_is_bounded(memory_growth):
    assert memory_growth(lambda sales: deduplicate(sales).filter("copies > 1")) < 1.3


def test_rows_per_task_are_bounded_despite_heavily_duplicated_line(spark, monkeypatch):
    monkeypatch.setattr("ovenbook.operators.small_groups._ROWS_PER_TASK", 1000)
    sales = generate_sales_lines(spark, 20_000).union(
        generate_sales_lines(spark, 1).crossJoin(spark.range(10_000)).drop("id")
    )
    group_sizes = deduplicate(sales).groupBy("copies").count()
    metrics = collect_execution_metrics(
        spark, lambda: assert_same_rows(group_sizes, [(1, 19_999), (10_001, 1)])
    )
    assert max(metrics.rows_received) <= 1000


def test_equal_prices_with_different_bit_patterns_are_duplicates(spark):
    lines = [line(1, price=0.0), line(2, price=math.nan)] * 50 + [
        line(1, price=-0.0),
        line(2, price=-math.nan),
    ]
    lines += [
        line(3, price=0.0),
        line(3, price=-0.0),
        line(4, price=None),
        line(4, price=None),
    ]
    duplicate_counts = deduplicate(create_table_df(spark, "pizza_sales", lines)).select(
        "order_id", "copies"
    )
    assert_same_rows(duplicate_counts, [(1, 51), (2, 51), (3, 2), (4, 2)])
