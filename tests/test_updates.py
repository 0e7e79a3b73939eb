"""Tests for incremental updates to stored datasets with out-of-order, replayed or interrupted batches."""

import json
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ovenbook.operators.category_changes import category_periods
from ovenbook.plans.category_history import CategoryHistory
from ovenbook.plans.csv_staging import parse_sales_by_header, validate_and_write_lines
from ovenbook.plans.daily_revenue import DailyRevenue
from ovenbook.plans.order_book import MergeResult, OrderBook
from ovenbook.plans.recipe_files import RecipeStore
from ovenbook.sources.tables import read_tables
from ovenbook.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    list_files,
    create_table_df,
    line,
    settings,
    stop_while_overwriting,
)

RECEIVED_AT = datetime(2015, 2, 1)


def make_shuffled_batches(df, key):
    """Split rows by key hash into two batches that mix old and new records, then replay the first."""
    return [df.filter(F.pmod(F.hash(key), 2) == bucket) for bucket in (0, 1, 0)]


def test_uploads_merge_in_any_order(spark, awkward_dir, tmp_path):
    sales, uploads = read_tables(spark, awkward_dir, "pizza_sales", "sales_uploads")
    order_book = OrderBook(spark, str(tmp_path))
    for batch in make_shuffled_batches(uploads, "upload_id"):
        order_book.start_from(sales)
        order_book.merge(batch)
    assert_matches_sql(
        order_book.read(),
        awkward_dir,
        load_statement("ovenbook.plans", "merged_orders"),
    )
    quarantined = spark.read.parquet(str(tmp_path / "without_order_id")).drop("batch")
    assert_same_rows(quarantined, uploads.filter("order_id IS NULL"))


def test_merge_counts_orders_and_recovers_from_interruption(spark, tmp_path):
    order_book = OrderBook(spark, str(tmp_path))
    order_book.start_from(
        create_table_df(
            spark,
            "pizza_sales",
            [line(1, "2014-11-01"), line(2), line(3, "2014-10-01")],
        )
    )
    october_files = list_files(tmp_path / "staged_sales" / "order_month=2014-10")
    first_batch = create_table_df(
        spark,
        "sales_uploads",
        [(7, RECEIVED_AT, *line(order_id)) for order_id in (1, 4, 4, None)],
    )
    assert order_book.merge(first_batch) == MergeResult(
        inserted_orders=1, replaced_orders=1, quarantined_rows=1
    )

    second_batch = create_table_df(
        spark, "sales_uploads", [(8, RECEIVED_AT, *line(4, quantity=0))]
    )
    with stop_while_overwriting():
        order_book.merge(second_batch)
    order_book.merge(second_batch)
    expected = [
        (*line(1), 7),
        (*line(2), None),
        (*line(3, "2014-10-01"), None),
        (*line(4, quantity=0), 8),
    ]
    assert_same_rows(order_book.read(), expected)
    assert (
        list_files(tmp_path / "staged_sales" / "order_month=2014-10") == october_files
    )


def test_merges_persist_without_success_markers(spark, tmp_path):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        for order_id in (2, 3):
            order_book = OrderBook(spark, str(tmp_path))
            order_book.start_from(create_table_df(spark, "pizza_sales", [line(1)]))
            order_book.merge(
                create_table_df(
                    spark, "sales_uploads", [(order_id, RECEIVED_AT, *line(order_id))]
                )
            )
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert_same_rows(order_book.read().select("order_id"), [(1,), (2,), (3,)])


def test_upload_split_across_batches_keeps_all_lines(spark, tmp_path, caplog):
    lines = [line(1), line(1), line(1, "2014-12-01", pizza="tonno")]
    order_book = OrderBook(spark, str(tmp_path))
    order_book.start_from(
        create_table_df(spark, "pizza_sales", [line(1, pizza="replaced")])
    )
    for batch in (lines[:2], lines[2:], lines[:1], lines):
        files_before = list_files(tmp_path)
        order_book.merge(
            create_table_df(
                spark, "sales_uploads", [(7, RECEIVED_AT, *row) for row in batch]
            )
        )
    assert_same_rows(order_book.read(), [(*row, 7) for row in lines])
    assert (
        caplog.text.count("came again with other lines") == 1
        and list_files(tmp_path) == files_before
    )


def test_revenue_refreshes_in_any_order(spark, awkward_dir, tmp_path):
    sales, uploads = read_tables(spark, awkward_dir, "pizza_sales", "sales_uploads")
    revenue = DailyRevenue(sales, str(tmp_path))
    revenue.start()
    changed_months = [
        revenue.refresh(batch) for batch in make_shuffled_batches(uploads, "upload_id")
    ]
    assert changed_months[-1] == []
    assert_matches_sql(
        revenue.read(), awkward_dir, load_statement("ovenbook.plans", "daily_revenue")
    )


def test_refresh_rewrites_only_affected_months_and_recovers_from_interruption(
    spark, tmp_path
):
    revenue = DailyRevenue(
        create_table_df(
            spark, "pizza_sales", [line(1, "2014-10-01"), line(2, "2014-11-01")]
        ),
        str(tmp_path),
    )
    revenue.start()
    november_files = list_files(tmp_path / "summary" / "month=2014-11")
    correction = create_table_df(
        spark, "sales_uploads", [(7, RECEIVED_AT, *line(1, "2014-12-01", quantity=2))]
    )
    with stop_while_overwriting():
        revenue.refresh(correction)
    assert revenue.refresh(correction) == ["2014-10", "2014-12"]
    expected = [
        (date(2014, 11, 1), "funghi", 1, 1, 10.0),
        (date(2014, 12, 1), "funghi", 1, 2, 20.0),
    ]
    assert_same_rows(revenue.read(), expected)
    assert list_files(tmp_path / "summary" / "month=2014-11") == november_files


def test_recipe_files_merge_in_any_order(spark, awkward_dir, tmp_path, caplog):
    ingredients, files = read_tables(
        spark, awkward_dir, "pizza_ingredients", "ingredient_files"
    )
    store = RecipeStore(spark, str(tmp_path))
    for batch in make_shuffled_batches(files, "file_name"):
        store.start_from(ingredients)
        store.merge(batch)
    assert_matches_sql(
        store.read(), awkward_dir, load_statement("ovenbook.plans", "merged_recipes")
    )
    assert spark.read.parquet(str(tmp_path / "bad_files")).count() == 11
    assert not spark.read.parquet(str(tmp_path / "incomplete_elements")).isEmpty()
    assert "2.json has no elements" in caplog.text


def test_small_recipe_upsert_leaves_most_files_of_large_menu_unchanged(spark, tmp_path):
    menu = spark.range(200_000, numPartitions=1).selectExpr(
        "concat('p', id) AS pizza_name", "array('ham') AS ingredients"
    )
    store = RecipeStore(spark, str(tmp_path))
    store.start_from(menu)
    files_before = list_files(tmp_path)
    payload = json.dumps(
        [{"pizza_name": f"p{i}", "ingredients": []} for i in range(50)]
    )
    RecipeStore(spark, str(tmp_path)).merge(
        create_table_df(spark, "ingredient_files", [("new.json", RECEIVED_AT, payload)])
    )
    assert len(files_before & list_files(tmp_path)) > 0.55 * len(files_before)
    assert_same_rows(
        store.read().groupBy("file_name").count(), [(None, 199_950), ("new.json", 50)]
    )


def test_history_is_recomputed_only_for_loaded_pizzas(spark, tmp_path):
    history = CategoryHistory(spark, str(tmp_path))
    history.merge(
        create_table_df(
            spark,
            "category_loads",
            [(i, RECEIVED_AT, f"p{i}", "meat") for i in range(100)],
        )
    )
    with mock.patch(
        "ovenbook.plans.category_history.category_periods", wraps=category_periods
    ) as periods_spy:
        history.merge(
            create_table_df(
                spark, "category_loads", [(100, datetime(2015, 3, 1), "p7", "fish")]
            )
        )
    assert_same_rows(periods_spy.call_args.args[0].select("pizza_name"), [("p7",)] * 2)
    assert history.read().count() == 101


def test_backdated_load_splits_validity_period(spark, tmp_path):
    january, february, march = (datetime(2014, month, 1) for month in (1, 2, 3))
    history = CategoryHistory(spark, str(tmp_path))
    first_batch = [
        (1, january, "a", "meat"),
        (2, march, "a", "meat"),
        (3, march, "a", None),
    ]
    for batch in (first_batch, [(4, february, "a", "fish")], first_batch):
        history.merge(create_table_df(spark, "category_loads", batch))
    expected = [
        ("a", january, february, "meat", False),
        ("a", february, march, "fish", False),
        ("a", march, None, "meat", True),
    ]
    assert_same_rows(history.read(), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "refused")).drop("batch"), first_batch[-1:]
    )


def test_validation_routes_each_data_line_to_accepted_or_rejected(spark, tmp_path):
    # The malformed lines are synthetic test data.
    raw_lines = [
        "header",
        "1,2015-01-02,12:00:00,funghi,1,10",
        " ",
        '1,2015-01-02,12:00:00,"funghi,1,10',
        "1,x,x,,,",
    ]
    lines = create_table_df(
        spark,
        "sales_csv_lines",
        [("f", line_number, text) for line_number, text in enumerate(raw_lines, 1)],
    )
    result = validate_and_write_lines(lines, str(tmp_path))
    assert_same_rows(result.accepted.rows, [("f", 2, *line())])
    assert_same_rows(
        result.rejected.rows,
        [("f", 4, raw_lines[3], "cell_count"), ("f", 5, raw_lines[4], "order_date")],
    )
    assert (result.accepted.row_count, result.rejected.row_count) == (1, 2)


def test_parsing_by_header_warns_about_missing_columns(spark, caplog):
    lines = create_table_df(
        spark, "sales_csv_lines", [("f", 1, "PRICE, order_id,qty"), ("f", 2, "9.5,7,2")]
    )
    assert_same_rows(
        parse_sales_by_header(lines), [("f", 2, 7, None, None, None, None, 9.5)]
    )
    assert (
        "f lacks the columns order_date, order_time, pizza_name, quantity"
        in caplog.text
    )
