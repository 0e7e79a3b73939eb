"""Key distribution statistics for detecting data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.operators.spreading import get_task_count

_MIN_BUCKETS = 2**16
_BUCKETS_PER_TASK = 16
# A bucket is hot if it holds at least 1/N of all rows.
_HOT_KEY_ONE_IN = 1000


@dataclass(frozen=True)
class KeyShares:
    """Row ``counts`` for a key's largest hash buckets, including null keys, out of ``total`` rows.

    Counting by bucket instead of by key keeps the shuffle tiny regardless of key cardinality.
    """

    bucket: Column
    counts: dict[int, int]
    total: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeyShares":
        num_tasks = get_task_count(df.sparkSession)
        bucket = F.pmod(
            F.xxhash64(*keys), max(_MIN_BUCKETS, _BUCKETS_PER_TASK * num_tasks)
        )
        counts_df = (
            df.select(bucket.alias("bucket"))
            .rollup("bucket")
            .count()
            .orderBy(F.desc("count"))
        )
        # The limit covers the grand total, every hot bucket, and any other bucket that needs splitting.
        counts = dict(counts_df.take(1 + _HOT_KEY_ONE_IN + 2 * num_tasks))
        total = counts.pop(None, 0)
        return cls(bucket, counts, total)

    def few_hold_most(self) -> bool:
        return 2 * sum(self._common().values()) > self.total

    def is_common(self) -> Column:
        return self.bucket.isin(list(self._common()))

    def without_common(self) -> "KeyShares":
        hot_counts = self._common()
        cold_counts = {
            bucket_id: count
            for bucket_id, count in self.counts.items()
            if bucket_id not in hot_counts
        }
        return KeyShares(
            self.bucket, cold_counts, self.total - sum(hot_counts.values())
        )

    def pieces(self, num_tasks: int) -> dict[int, int]:
        """Return the number of splits for each skewed bucket, targeting half the average task size.

        Fewer than ``2 * num_tasks`` buckets can exceed that target.
        """
        split_size = max(1.0, self.total / (2 * num_tasks))
        return {
            bucket_id: math.ceil(count / split_size)
            for bucket_id, count in self.counts.items()
            if count > split_size
        }

    def is_overfull(self, num_tasks: int) -> Column:
        """Return whether a row belongs to a skewed bucket that needs splitting."""
        return self.bucket.isin(list(self.pieces(num_tasks)))

    def _common(self) -> dict[int, int]:
        return {
            bucket_id: count
            for bucket_id, count in self.counts.items()
            if count * _HOT_KEY_ONE_IN >= self.total
        }
