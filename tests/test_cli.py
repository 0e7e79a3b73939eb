"""Tests for CLI commands that operate on raw files and relational tables."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from ovenbook.cli import discover_jobs, main
from tests.compare import assert_same_rows
from tests.tables import list_files, line, stop_while_overwriting, write_file

# Synthetic sales export with a deliberately malformed quantity.
SALES_CSV = """order_id,order_date,order_time,pizza_name,quantity,price
1,2015-01-02,12:00:00,funghi,1,10
2,2015-02-02,12:00:00,funghi,two,10
"""
SINGLE_ROOT_ARGS = "--ingredients-json @/menu.json --categories-parquet @/categories.parquet --output @/out"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command, expanding ``@`` to ``tmp_path``, and returns the result DataFrame."""
    (tmp_path / "sales.csv").write_text(SALES_CSV)
    (tmp_path / "menu.json").write_text(
        '[{"pizza_name": "funghi", "ingredients": ["cep"]}]'
    )
    write_file(
        tmp_path / "categories.parquet", "pizza_categories", [("funghi", "forest")]
    )

    def run_command(command):
        assert (
            main(
                f"{command} --save @/result --show 0".replace(
                    "@", str(tmp_path)
                ).split()
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_pipeline_stages_run_individually(run):
    assert run(f"ingest --sales-csv @/sales.csv {SINGLE_ROOT_ARGS}").count() == 2
    assert_same_rows(
        run(f"transform --partitions 2 {SINGLE_ROOT_ARGS}"), [("forest", 10.0)]
    )
    analytics_df = run(
        f"analytics --pizzas funghi --day 2015-02-02 --moment 2015-01-02T12:00 {SINGLE_ROOT_ARGS}"
    )
    expected = [
        (1, "funghi", 1, None, None),
        (2, "funghi", None, ["cep"], None),
        (3, "forest", 1, None, 1),
    ]
    assert_same_rows(analytics_df, expected)


def test_downstream_jobs_read_landed_files(run):
    run("land-csv --sales-csv @/sales.csv --data-dir @")
    validation_df = run("csv-reject-bad-rows --data-dir @").select("line_no", "verdict")
    assert_same_rows(validation_df, [(2, "accepted"), (3, "quantity")])
    run("land-json --ingredients-json @/menu.json --data-dir @")
    assert_same_rows(
        run("ingredients-json-load --data-dir @").drop("file_name"),
        [("funghi", ["cep"])],
    )


def test_restage_reloads_period_from_files(run):
    staged_df = run(
        "restage --sales-csv @/sales.csv --output @/months --period 2015-01-01..2015-01-31"
    )
    assert_same_rows(staged_df, [(*line(), "2015-01")])


def test_correction_updates_outputs_and_is_idempotent_after_failure(run, tmp_path):
    run(f"nightly --sales-csv @/sales.csv {SINGLE_ROOT_ARGS}")
    february_files = list_files(tmp_path / "out/staged_sales/order_month=2015-02")
    (tmp_path / "fresh.csv").write_text(
        "header\n1,2015-01-02,12:00:00,funghi,2,10\n3,2015-01-03,12:00:00,funghi,1,10"
    )
    write_file(
        tmp_path / "uploads.parquet",
        "sales_uploads",
        [(7, datetime(2015, 3, 1), *line(3, "2015-03-01", quantity=5))],
    )
    command = f"correct --sales-csv @/fresh.csv --uploads @/uploads.parquet --rerun 2015-01-01..2015-01-08 {SINGLE_ROOT_ARGS}"
    with stop_while_overwriting():
        assert main(command.replace("@", str(tmp_path)).split()) == 1
        raise OSError("stopped")
    for _ in range(2):
        report_df = run(command).filter(
            "report IN ('staged_month', 'category_revenue', 'category_ranking')"
        )
        months = [("staged_month", f"2015-0{month}", 1.0) for month in (1, 2, 3)]
        assert_same_rows(
            report_df,
            [
                *months,
                ("category_revenue", "forest", 70.0),
                ("category_ranking", "forest", 1.0),
            ],
        )
    assert (
        list_files(tmp_path / "out/staged_sales/order_month=2015-02") == february_files
    )


def test_read_json_includes_all_fields_when_requested(run, tmp_path):
    (tmp_path / "menu.json").write_text(
        '[{"pizza_name": "funghi", "bake": {"celsius": 430}}]'
    )
    assert_same_rows(
        run("read-json --ingredients-json @/menu.json"), [("funghi", None)]
    )
    assert (
        run("read-json --ingredients-json @/menu.json --all-fields")
        .first()
        .bake.celsius
        == 430
    )


def test_intake_skips_already_ingested_files(run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/b 1.csv").write_text(SALES_CSV)
    run("intake --landing @/landing --output @/out")
    (tmp_path / "landing/b 1.csv").write_text("changed since")
    (tmp_path / "landing/a[1].csv").write_text(SALES_CSV)
    for _ in range(2):
        ledger_df = run("intake --landing @/landing --output @/out").drop(
            "file_name", "copy_of"
        )
        assert_same_rows(ledger_df, [(1, "loaded", 2, 1, 1), (2, "resent", 2, 0, 0)])


def test_extract_table_requires_database_name(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.delenv("POSTGRES_DB", raising=False)
    assert main(["extract-table", "--table", "sales", "--output", str(tmp_path)]) == 1
    assert "POSTGRES_DB" in caplog.text


def test_every_command_is_documented_in_readme():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
