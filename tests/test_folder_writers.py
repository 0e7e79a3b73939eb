"""Tests that month partitions are written without sorting each task's entire input."""

from contextlib import ExitStack
from datetime import datetime

import pytest

from ovenbook.plans.corrections import run_nightly_corrections_job
from ovenbook.plans.order_book import run_sales_order_upsert
from ovenbook.sources.folder_writers import WRITERS_SETTING, file_per_folder
from tests.costs import collect_execution_metrics
from tests.tables import line, settings, write_tables


@pytest.fixture
def sorts_for_folders(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        pizza_sales=[line(1), line(2, day="2014-12-31"), line(3, day="2015-01-20")],
        sales_uploads=[(1, datetime(2015, 2, 1), *line(2))],
        sales_csv_lines=[("a.csv", 2, "1,2015-01-02,12:00:00,funghi,2,10.0")],
    )

    def has_sort_in_write_plans(job):
        plans = collect_execution_metrics(spark, lambda: job(spark, data_dir)).plans
        write_plans = [
            plan for plan in plans if "partitionOverwriteMode=dynamic" in plan
        ]
        assert len(write_plans) >= 2
        return any(") Sort" in plan for plan in write_plans)

    return has_sort_in_write_plans


def test_concurrent_writers_config_stays_set_until_last_overlapping_write_ends(spark):
    with ExitStack() as first_write, pytest.raises(OSError, match="stopped"):
        first_write.enter_context(file_per_folder(spark))
        with file_per_folder(spark):
            first_write.close()
            assert int(spark.conf.get(WRITERS_SETTING)) > 0
            raise OSError("stopped")
    assert spark.conf.get(WRITERS_SETTING, None) is None


def test_existing_concurrent_writers_config_is_preserved(spark):
    with settings(spark, {WRITERS_SETTING: "0"}):
        with file_per_folder(spark):
            assert spark.conf.get(WRITERS_SETTING) == "0"
        assert spark.conf.get(WRITERS_SETTING, None) == "0"


def test_correction_writes_partitions_without_sorting(sorts_for_folders):
    assert not sorts_for_folders(run_nightly_corrections_job)


def test_upsert_writes_partitions_without_sorting(sorts_for_folders):
    assert not sorts_for_folders(run_sales_order_upsert)
