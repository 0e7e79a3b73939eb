"""Tests for file ingestion, nested JSON, cleaning and the star schema. All malformed rows are synthetic."""

import json
from datetime import datetime
from unittest import mock

import pytest

from ovenbook.plans import cleaning
from ovenbook.plans.intake import FileIntake
from ovenbook.plans.recipe_files import load_nested, run_ingredients_nested_load
from ovenbook.plans.star_schema import StarSchema, run_sales_star_schema
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.tables import read_table
from ovenbook.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows, query_duckdb
from tests.tables import list_files, create_table_df, line, write_tables

HEADER = "order_id,order_date,order_time,pizza_name,quantity,price"
GOOD = "1,2015-01-02,12:00:00,funghi,1,10"


def flatten_leaves(value, path=""):
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in flatten_leaves(child, f"{path}.{key}")
        ]
    if isinstance(value, list):
        return [
            leaf
            for index, child in enumerate(value, 1)
            for leaf in flatten_leaves(child, f"{path}[{index}]")
        ]
    if isinstance(value, str | bool):
        return [
            (path[1:], value if isinstance(value, str) else json.dumps(value), None)
        ]
    return [] if value is None else [(path[1:], None, float(value))]


def test_file_intake_is_idempotent_after_failure(spark, tmp_path):
    initial_files = {
        "b": [HEADER, GOOD, GOOD, "cut"],
        "c": [HEADER, " "],
        "d": [f"{HEADER},tip", GOOD],
    }
    new_files = {
        "a": initial_files["b"],
        "e": [HEADER, GOOD, "cut", GOOD],
        "f": initial_files["d"],
        "g": initial_files["c"],
    }

    def create_csv_lines_df(files):
        rows = [
            (name, *numbered_line)
            for name, lines in files.items()
            for numbered_line in enumerate(lines, 1)
        ]
        return create_table_df(spark, "sales_csv_lines", rows)

    intake = FileIntake(spark, str(tmp_path))
    intake.take(create_csv_lines_df(initial_files))
    with mock.patch.object(
        PartitionedDataset, "rewrite", side_effect=OSError
    ), pytest.raises(OSError):
        intake.take(create_csv_lines_df(initial_files | new_files))
    assert intake.staged().count() == 2
    intake.take(create_csv_lines_df(initial_files | new_files))
    stored_files = list_files(tmp_path)
    intake.take(create_csv_lines_df(initial_files | new_files))

    expected = [
        ("a", 2, "resent", "b", 3, 0, 0),
        ("b", 1, "loaded", None, 3, 2, 1),
        ("c", 1, "empty", None, 0, 0, 0),
        ("d", 1, "bad_header", None, 1, 0, 0),
        ("e", 2, "loaded", None, 3, 2, 1),
        ("f", 2, "resent", "d", 1, 0, 0),
        ("g", 2, "empty", None, 0, 0, 0),
    ]
    assert_same_rows(intake.ledger(), expected)
    assert intake.staged().count() == 4 and list_files(tmp_path) == stored_files
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("rejected", "bad_header")
    ] == [2, 2]


def test_nested_load_stores_every_value_from_valid_json_files(spark, any_dir):
    _, ingredient_lists = query_duckdb(
        any_dir, load_statement("ovenbook.plans", "received_lists")
    )
    json_by_file = dict(
        query_duckdb(any_dir, "SELECT file_name, json_text FROM ingredient_files")[1]
    )
    expected = [
        (file_name, index, *leaf)
        for file_name in {row[0] for row in ingredient_lists}
        for index, element in enumerate(json.loads(json_by_file[file_name]), 1)
        for leaf in flatten_leaves(element)
    ]
    assert_same_rows(run_ingredients_nested_load(spark, any_dir), expected)


def test_nested_load_infers_schema_and_handles_irregular_fields(spark, tmp_path):
    elements = [
        {
            "bake": {"celsius": 430, "stone": True, "none": {}},
            "grid": [[1, None], [2.5]],
            "mixed": 1,
            "huge": 10**30,
        },
        {"Pizza_Name": "x", "a.b`[": "odd", "": 1, "mixed": {"x": []}, "never": [None]},
    ]
    files = [
        ("good", datetime(2015, 2, 1), json.dumps(elements)),
        ("cut", datetime(2015, 2, 1), '[{"other": 1}'),
    ]
    records_df = load_nested(
        create_table_df(spark, "ingredient_files", files), str(tmp_path)
    )
    assert dict(records_df.select("element.*").dtypes) == {
        "pizza_name": "string",
        "ingredients": "array<string>",
        "bake": "struct<celsius:bigint,stone:boolean>",
        "grid": "array<array<double>>",
        "huge": "double",
        "mixed": "string",
        "Pizza_Name~": "string",
        "a.b`[": "string",
        "": "bigint",
    }
    assert_same_rows(
        records_df.select("element.grid", "element.mixed"),
        [([[1.0, None], [2.5]], "1"), (None, '{"x":[]}')],
    )
    assert spark.read.parquet(str(tmp_path / "bad_files")).first().file_name == "cut"


def test_cleaning_assigns_outcomes_and_corrects_accepted_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning, "_COPIES_PER_TASK_ROW", 2)
    rejected = [
        *[(line(1), "copy")] * 3,
        *[(line(None), "no_order_id")] * 2,
        *[
            (line(2, pizza=None, day=None), outcome)
            for outcome in ("no_pizza_name", "copy")
        ],
        (line(3, "2014-12-32", "7pm"), "bad_date"),
        *[(line(order_id, time=None, price=9.0), "bad_time") for order_id in (4, 5, 6)],
        (line(7, quantity=0, price=None), "bad_quantity"),
        (line(8, price=float("nan")), "bad_price"),
    ]
    accepted = [
        (line(1), "funghi", 10.0),
        (line(1, pizza=" Funghi", price=9.995), "funghi", 10.0),
        (line(9, pizza="fungi", quantity=3, price=30.0), "funghi", 10.0),
        (line(9, quantity=3, price=27.0), "funghi", 27.0),
        (line(9, "2015-01-03", quantity=3, price=30.0), "funghi", 30.0),
        (line(9, pizza="unheard_of"), "unheard_of", 10.0),
    ]
    sales = [row[0] for row in (*rejected, *accepted)]
    data_dir = write_tables(
        tmp_path, pizza_sales=sales, pizza_categories=[("funghi", "forest")]
    )
    expected = [(*row, outcome, None, None) for row, outcome in rejected]
    expected += [(*row, "kept", name, price) for row, name, price in accepted]
    assert_same_rows(cleaning.run_sales_cleaning_job(spark, data_dir), expected)


def test_cleaning_accounts_for_every_line(spark, any_dir):
    sales_df = read_table(spark, any_dir, "pizza_sales")
    assert_same_rows(
        cleaning.run_sales_cleaning_job(spark, any_dir).select(*sales_df.columns),
        sales_df,
    )


def test_star_schema_contains_all_facts_with_one_surrogate_key_per_name(spark, any_dir):
    facts_df = run_sales_star_schema(spark, any_dir)
    assert_matches_sql(
        facts_df.drop("pizza_key"),
        any_dir,
        load_statement("ovenbook.plans", "described_facts"),
    )
    name_key_pairs = facts_df.select("pizza_name", "pizza_key").distinct().collect()
    assert (
        len(name_key_pairs)
        == len(dict(name_key_pairs))
        == len({key for _, key in name_key_pairs})
    )
    assert all(key == 0 if name is None else key > 0 for name, key in name_key_pairs)


def test_repeated_loads_preserve_surrogate_keys_and_do_not_duplicate_facts(
    spark, tmp_path
):
    menu_dfs = create_table_df(
        spark, "pizza_categories", [("listed", "meat")]
    ), create_table_df(spark, "pizza_ingredients", [("tonno", ["Tuna"])])
    loads = {
        1: [line(pizza="tonno")],
        2: [line(pizza="bianca", day="n/a"), line(pizza=None)],
    }
    star_schema = StarSchema(spark, str(tmp_path))
    for load_id in (1, 2, 1):
        star_schema.load(
            load_id, create_table_df(spark, "pizza_sales", loads[load_id]), *menu_dfs
        )
    expected = [("tonno", 2, 20150102), ("bianca", 3, 0), (None, 0, 20150102)]
    assert_same_rows(
        star_schema.read().select("pizza_name", "pizza_key", "date_key"), expected
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pizza_ingredients")), [(2, "tuna")]
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("pizzas", "calendar")
    ] == [4, 2]
