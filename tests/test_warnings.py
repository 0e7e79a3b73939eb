"""Tests for the log messages emitted by data quality checks."""

import logging
from ovenbook.plans.deduplicate import deduplicate, run_sales_deduplicate
from ovenbook.quality.source_report import run_source_availability_check
from tests.tables import line, write_tables


def test_logs_warning_for_each_failed_source(spark, awkward_dir, caplog):
    failed_sources = (
        run_source_availability_check(spark, awkward_dir)
        .filter("status <> 'ok'")
        .collect()
    )
    assert {row.status for row in failed_sources} == {"empty", "unreadable", "missing"}
    assert len(caplog.messages) == len(failed_sources)
    assert all(row.source_name in caplog.text for row in failed_sources)


def test_deduplication_logs_removed_count_and_is_idempotent(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "ovenbook")
    deduplicated = run_sales_deduplicate(
        spark, write_tables(tmp_path, pizza_sales=[line(1), line(None)] * 3)
    )
    assert "removed 2 repeated lines" in caplog.messages
    assert deduplicate(deduplicated).count() == deduplicated.count() == 4
