"""Check source availability before a job writes any output."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ovenbook.concurrency import run_concurrently
from ovenbook.sources.files import Folder
from ovenbook.sources.scratch import checkpoint

log = logging.getLogger(__name__)


class Source(Protocol):
    """A data source readable as a DataFrame: CSV, JSON or Parquet files, or a relational table."""

    kind: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame: ...


class SourceUnavailable(RuntimeError):
    """A job cannot run because a source is missing or unreadable."""


class MissingSource(SourceUnavailable):
    """The source does not exist at the expected location."""


class UnreadableSource(SourceUnavailable):
    """The source exists but cannot be read."""


class CachedSource:
    """A source that is checkpointed on first read, so all stages of a run see the same rows."""

    def __init__(self, source: Source) -> None:
        self.kind, self.name = source.kind, source.name
        self._source = source
        self._rows: DataFrame | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self._rows is None:
            self._rows = checkpoint(self._source.read(spark))
        return self._rows


@dataclass(frozen=True)
class SourceStatus:
    """The result of probing a source: ``ok``, ``empty``, ``missing`` or ``unreadable``."""

    source: Source
    status: str
    rows: DataFrame | None = None
    row_count: int | None = None

    @property
    def usable(self) -> bool:
        """Whether the source could be read. An empty source is valid input."""
        return self.rows is not None


def require_path(spark: SparkSession, pattern: str) -> None:
    if not Folder(spark, pattern).matches_anything():
        raise MissingSource(f"nothing matches {pattern}")


def probe(spark: SparkSession, source: Source, count: bool = False) -> SourceStatus:
    """Return a source's status, logging problems as warnings instead of raising. Only ``count`` forces a full scan."""
    try:
        df = source.read(spark)
        row_count = df.count() if count else None
        is_empty = row_count == 0 if count else df.isEmpty()
    except (SourceUnavailable, PySparkException, Py4JJavaError) as error:
        status = "missing" if _is_missing(error) else "unreadable"
        log.warning(
            "%s source %s is %s: %s",
            source.kind,
            source.name,
            status,
            get_error_summary(error),
        )
        return SourceStatus(source, status)
    if is_empty:
        log.warning("%s source %s is empty", source.kind, source.name)
    return SourceStatus(source, "empty" if is_empty else "ok", df, row_count)


def open_sources(spark: SparkSession, *sources: Source) -> list[DataFrame]:
    """Return a DataFrame for each source, or raise ``SourceUnavailable`` listing all that cannot be read."""
    results = run_concurrently(
        spark, *(partial(probe, spark, source) for source in sources)
    )
    failures = [
        f"{result.source.name} is {result.status}"
        for result in results
        if not result.usable
    ]
    if failures:
        raise SourceUnavailable("; ".join(failures))
    return [result.rows for result in results]


def warn_per_file(findings: DataFrame, message: str) -> None:
    """Log ``message`` for each row of a report that has at most one row per input file."""
    for finding in findings.toLocalIterator(prefetchPartitions=True):
        log.warning(message, *finding)


def get_error_summary(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def _is_missing(error: Exception) -> bool:
    """Return whether the source is missing. A directory with no data files, as left by a failed write, also counts."""
    if isinstance(error, PySparkException):
        return error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
    return isinstance(error, MissingSource)
