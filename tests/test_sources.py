"""Tests for readers and stored datasets. The corrupt files used here are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ovenbook.sources import scratch
from ovenbook.sources.files import Folder
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.partitioned import PartitionedDataset
from tests.compare import assert_same_rows
from tests.tables import list_files, settings, stop_while_overwriting

HEADER = "order_id,order_date,order_time,pizza_name,quantity,price"


@pytest.fixture
def dataset(spark, tmp_path):
    partitioned = PartitionedDataset(
        spark, str(tmp_path / "data"), "value int, part string", "part"
    )
    partitioned.replace_all(
        create_literal_df(spark, [(1, "a"), (2, "b"), (3, "c")], partitioned.schema)
    )
    return partitioned


def test_rewrite_clears_target_partitions_without_rows_and_preserves_others(dataset):
    untouched_files = list_files(Path(dataset.path, "part=c"))
    dataset.rewrite(
        dataset.read(["a"]).withColumn("value", F.col("value") + 10), ["a", "b"]
    )
    assert_same_rows(dataset.read(), [(11, "a"), (3, "c")])
    assert list_files(Path(dataset.path, "part=c")) == untouched_files
    assert not list_files(Path(dataset.path, "_pending"))


def test_interrupted_rewrite_is_recovered_exactly_once(dataset):
    with stop_while_overwriting():
        dataset.rewrite(dataset.read(["a"]).withColumn("value", F.lit(11)), ["a"])
    assert dataset.read(["a"]).isEmpty()
    dataset.recover()
    dataset.rewrite(dataset.read(["a"]).withColumn("value", F.col("value") + 1), ["a"])
    dataset.recover()
    assert_same_rows(dataset.read(), [(12, "a"), (2, "b"), (3, "c")])


@pytest.mark.parametrize("is_flat", [False, True])
def test_failed_write_preserves_existing_rows(spark, dataset, is_flat):
    existing_rows = dataset.read().collect()
    if is_flat:
        create_literal_df(spark, existing_rows, dataset.schema).write.parquet(
            dataset.path, mode="overwrite"
        )
    failing_col = (
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("disk full"))
        .alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        dataset.replace_all(
            spark.range(100).select(failing_col, F.lit("a").alias("part"))
        )
    assert_same_rows(dataset.read(), existing_rows)
    assert (
        dataset.replace_all(create_literal_df(spark, [(9, "b")], dataset.schema)) == 1
    )
    assert_same_rows(spark.read.parquet(dataset.path), [(9, "b")])


def test_workspace_deletes_its_tables_on_exit(spark):
    with scratch.Workspace(spark) as workspace:
        assert (
            workspace.table(spark.range(3).repartition(2)).count() == 3
            and workspace.folder.exists()
        )
    assert not workspace.folder.exists()


def test_control_files_are_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_json("state.json", {"name": "é"})
    with pytest.raises(OSError, match="another run"):
        folder.add_json("state.json", {})
    assert folder.read_json("state.json") == {"name": "é"}


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            df = scratch.materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "table")
