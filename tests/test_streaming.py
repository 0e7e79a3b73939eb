"""Tests that streaming jobs match their batch results regardless of arrival order, batch size and restarts."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from ovenbook.streaming import lines, live_revenue, order_counts, selling_runs
from ovenbook.streaming.running import TriggerConfig, foreach_batch_writer
from tests.compare import assert_same_rows
from tests.tables import line, write_file, write_tables

STREAMS = {
    lines.run_stream_csv_ingest: "sales_csv_lines",
    lines.run_stream_enrich_sales: "sales_uploads",
    lines.run_stream_drop_resends: "sales_uploads",
    live_revenue.run_stream_category_revenue: "sales_uploads",
    order_counts.run_stream_demand_windows: "sales_uploads",
    order_counts.run_stream_daily_top_pizzas: "sales_uploads",
    selling_runs.run_stream_selling_runs: "sales_uploads",
}


class StreamHarness:
    """Write source files one at a time and restart a streaming job to process them."""

    def __init__(self, spark, base_dir, job, **tables):
        self.spark = spark
        self.job = job
        self.table = STREAMS[job]
        self.data = base_dir / "data"
        self.output = base_dir / "out"
        self.files = 0
        write_tables(self.data, **tables)

    def send(self, rows):
        self.files += 1
        write_file(
            self.data / f"{self.table}.parquet" / f"sent-{self.files}.parquet",
            self.table,
            rows,
        )

    def run(self, files_per_batch=1000):
        return self.job(
            self.spark, str(self.data), str(self.output), TriggerConfig(files_per_batch)
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.output / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def make_upload_row(
    upload_id, *line_args, received=datetime(2015, 1, 3), **line_kwargs
):
    return upload_id, received, *line(*line_args, **line_kwargs)


def test_each_batch_records_its_row_count(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, lines.run_stream_csv_ingest)
    for file_name, line_count in (("a", 3), ("b", 2)):
        harness.send(
            [(file_name, line_number, "1") for line_number in range(1, line_count + 1)]
        )
        harness.run()
    assert_same_rows(
        spark.read.json(str(harness.output / "batch_counts")), [(0, 2), (1, 1)]
    )


def test_rows_without_an_order_id_go_to_the_side_output(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, lines.run_stream_drop_resends)
    harness.send(
        [
            make_upload_row(1, None),
            make_upload_row(1, None),
            make_upload_row(2),
            make_upload_row(3),
        ]
    )
    assert_same_rows(harness.run(), [line()])
    assert_same_rows(
        spark.read.parquet(str(harness.output / "without_order_id")),
        [make_upload_row(1, None)] * 2,
    )


def test_row_is_late_only_after_a_full_day(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, order_counts.run_stream_demand_windows)
    late_row = make_upload_row(2, 2, received=datetime(2015, 1, 3, 12, 0, 0, 1))
    harness.send([make_upload_row(1, 1, received=datetime(2015, 1, 3, 12)), late_row])
    assert [row.order_count for row in harness.run().collect()] == [1] * 4
    assert_same_rows(spark.read.parquet(str(harness.output / "late")), [late_row])


def test_correction_retracts_infinite_price(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        live_revenue.run_stream_category_revenue,
        pizza_categories=[("tonno", "fish")],
    )
    harness.send(
        [
            make_upload_row(1, 1, price=float("inf")),
            make_upload_row(2, 2, pizza="tonno"),
            make_upload_row(3, 3, price=0.1),
        ]
    )
    assert_same_rows(harness.run(), [(None, 2, 2, float("inf")), ("fish", 1, 1, 10.0)])
    harness.send(
        [
            make_upload_row(4, 1, price=0.2),
            make_upload_row(5, 2, pizza="tonno", quantity=0),
            make_upload_row(0, 3, price=99.0),
        ]
    )
    harness.run()
    assert spark.read.parquet(str(harness.output / "totals")).collect() == [
        (None, 2, 2, 0.3)
    ]


def test_late_row_merges_selling_runs_across_month_boundary(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, selling_runs.run_stream_selling_runs)
    harness.send(
        [
            make_upload_row(1, 1, "2014-12-31", "23:00:00"),
            make_upload_row(2, 1, "2015-01-01", "03:00:00"),
        ]
    )
    assert harness.run().count() == 2
    harness.send([make_upload_row(3, 2, "2015-01-01", "01:00:00")])
    assert_same_rows(
        harness.run(),
        [("funghi", datetime(2014, 12, 31, 23), datetime(2015, 1, 1, 3), 2)],
    )


def test_order_spanning_batches_is_counted_once_per_selling_run(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, selling_runs.run_stream_selling_runs)
    for upload_id, time in enumerate(["11:00:00", "12:30:00", "12:45:00"]):
        harness.send(
            [
                make_upload_row(upload_id, 1, time=time),
                make_upload_row(upload_id, None, time=time),
            ]
        )
    expected = [("funghi", datetime(2015, 1, 2, 11), datetime(2015, 1, 2, 12, 45), 1)]
    assert_same_rows(harness.run(files_per_batch=1), expected)


def test_writer_failure_stops_all_queries(spark, awkward_dir, tmp_path):
    def fail(_batch_df, _batch_id):
        raise OSError("disk full")

    trigger = TriggerConfig(every="1 second")
    uploads = trigger.read(spark, awkward_dir, "sales_uploads")
    sinks = {"idle": lambda batch_df, _batch_id: batch_df.count(), "failing": fail}
    with pytest.raises(StreamingQueryException, match="disk full"):
        trigger.run(
            spark,
            [
                foreach_batch_writer(uploads, str(tmp_path / name), sink)
                for name, sink in sinks.items()
            ],
        )
    assert spark.streams.active == []
