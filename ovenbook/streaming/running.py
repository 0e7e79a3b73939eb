"""Helpers for running streaming queries. A job is a list of writers with checkpoints stored next to its outputs."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ovenbook.operators.spreading import get_task_count
from ovenbook.sources.scratch import is_single_process
from ovenbook.sources.tables import stream_table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available data and stops; the next run resumes from the checkpoint.
    Set ``every`` to a processing-time interval, such as ``"1 minute"``, to keep it running.
    """

    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def run(self, spark: SparkSession, writers: Sequence[DataStreamWriter]) -> None:
        """Run the writers concurrently until all queries terminate. If one fails, stop the others."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            with _start_lock, _state_store_defaults(spark):
                for writer in writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


AVAILABLE_NOW = TriggerConfig()


def foreach_batch_writer(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Pass each micro-batch of new or updated rows to ``write_batch``. A restart may replay the last batch."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )


def parquet_append_writer(
    stream: DataFrame, checkpoint_dir: str, path: str
) -> DataStreamWriter:
    """Append each row to a Parquet dataset exactly once."""
    return (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", path)
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default unset configs to one RocksDB store per task. State never expires, so it is kept on disk."""
    defaults = {
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_single_process(spark):
        # On a local file system, the default checkpoint file manager spawns several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _CHECKPOINT_FILE_MANAGER
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
