"""Intermediate results in the folder that the cluster shares, ``spark.checkpoint.dir``.

They outlive the executors that computed them. Each application writes its tables to a folder of its own,
which is removed when the application ends.
"""

import re
import tempfile
import threading
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ovenbook.functions.columns import alias_columns
from ovenbook.sources.files import ManagedFolder

_application_folders: dict[tuple[str, str], str] = {}
_setup_lock = threading.Lock()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager for a computation's intermediate tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.folder = ManagedFolder(spark, _get_application_folder(spark), "work")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder.discard()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a Parquet table and clean up its shuffle files, which are no longer needed."""
        spark = rows.sparkSession
        path = f"{self.folder.path}/{uuid.uuid4().hex}"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            rows.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
        return spark.read.schema(rows.schema).parquet(path)

    def table_measuring(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``table``, but also return aggregate ``metrics`` collected in the same pass."""
        observation = Observation()
        return (
            self.table(rows.observe(observation, *alias_columns(metrics))),
            observation.get,
        )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to every executor, valid until the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, using ``reader_session`` if given.

    Useful when downstream steps read only part of the data, and in loops because it resets the size estimates.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return (reader_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``rows``. This is faster than ``materialize`` for data that is read in full."""
    sc = rows.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate ``metrics`` collected in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint``, but also return aggregate ``metrics`` collected in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        folder = ManagedFolder(spark, shared_dir, "ovenbook")
        folder.discard_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"
