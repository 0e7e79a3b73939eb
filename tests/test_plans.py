"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from ovenbook.reports import basics, categories, demand, pizzas
from ovenbook.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_queries_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(basics.run_pizza_orders(spark, awkward_dir))
    assert "EqualTo(order_date,2015-01-04)" in plan
    assert "ReadSchema: struct<order_date:string,pizza_name:string>" in plan


def test_enrichment_broadcasts_small_menu_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(basics.run_enriched_lines(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "GreaterThan(quantity,0)" in plan
    assert "hashpartitioning" not in plan


def test_enrichment_with_large_menu_uses_one_salted_shuffle_per_side(
    spark, awkward_dir, as_if_large, plan_of
):
    plan = plan_of(basics.run_enriched_lines(spark, awkward_dir))
    shuffles = re.findall(r"hashpartitioning\(.*", plan)
    assert len(shuffles) == 2 and all("_salt" in shuffle for shuffle in shuffles)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(categories.run_top_pizzas_per_category(spark, awkward_dir)),
    )


def test_order_date_is_parsed_once_per_row(spark, awkward_dir, plan_of):
    assert (
        plan_of(demand.run_peak_kitchen_load(spark, awkward_dir)).count(
            "RLIKE(order_date"
        )
        == 1
    )
