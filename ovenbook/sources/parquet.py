"""Read and fully overwrite Parquet datasets, collecting metrics during the write."""

import logging
import time
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import alias_columns
from ovenbook.sources.availability import require_path
from ovenbook.sources.files import Folder
from ovenbook.sources.literals import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet dataset written by an upstream job."""

    kind: ClassVar[str] = "parquet"
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        require_path(spark, self.name)
        return spark.read.parquet(self.name)


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: a DataFrame over the written data, and the write metrics."""

    path: str
    rows: DataFrame
    row_count: int
    seconds: float
    figures: dict[str, Any]


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job-managed dataset, or return an empty DataFrame if it has not been written yet."""
    if not Folder(spark, path).exists():
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_dataset(rows: DataFrame, path: str, **metrics: Column) -> WriteResult:
    """Overwrite the dataset at ``path``, collecting the row count and any other ``metrics`` in the same pass."""
    start_time = time.monotonic()
    observation = Observation()
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *alias_columns(metrics)
    )
    observed_df.write.parquet(path, mode="overwrite")
    stats = observation.get
    row_count = stats.pop("row_count")
    seconds = time.monotonic() - start_time
    log.info("wrote %d rows to %s in %.2f s", row_count, path, seconds)
    return WriteResult(
        path,
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        row_count,
        seconds,
        stats,
    )
