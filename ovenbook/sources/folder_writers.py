"""Use concurrent output writers to avoid the sort in partitioned writes.

By default a task sorts its rows by partition value so that it needs only one open file. The sort uses memory over
ten times the size of the Parquet input. With one open file per partition, a task buffers only compressed pages.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# At this many output partitions, a task falls back to sorting its remaining rows, spilling to disk if needed.
_MAX_OPEN_FILES = 32

_running_writes: Counter = Counter()
_running_writes_lock = threading.Lock()


def has_too_many_folders(df: DataFrame, partition_col: str) -> bool:
    """Return whether a task writing ``df`` could hit the open file limit. Scans ``partition_col`` without a shuffle."""
    observation = Observation()
    observed_df = df.select(partition_col).observe(
        observation, F.size(F.collect_set(partition_col)).alias("folders")
    )
    observed_df.write.save(format="noop", mode="append")
    return observation.get["folders"] >= int(
        df.sparkSession.conf.get(WRITERS_SETTING, str(_MAX_OPEN_FILES))
    )


@contextmanager
def file_per_folder(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the session already configures ``WRITERS_SETTING``.

    A write planned without a sort needs the setting until it completes, so overlapping contexts are
    reference-counted and the last one to exit unsets it.
    """
    jvm_session = spark._jsparkSession
    with _running_writes_lock:
        owns_setting = (
            jvm_session in _running_writes
            or spark.conf.get(WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(WRITERS_SETTING, _MAX_OPEN_FILES)
            _running_writes[jvm_session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _running_writes_lock:
                _running_writes[jvm_session] -= 1
                if not _running_writes[jvm_session]:
                    del _running_writes[jvm_session]
                    spark.conf.unset(WRITERS_SETTING)
