"""Skew-aware joins between a fact table and a lookup table of unknown size.

The menu grows with the business, so it is not always safe to broadcast, and one pizza may be on a third of all
lines, so a plain shuffle join can be heavily skewed. A ``Lookup`` measures its size first and then picks the
cheapest safe join strategy:

1. If the lookup table is small, broadcast it.
2. If a few hot keys cover most fact rows, broadcast their lookup rows and shuffle only the remaining rows.
3. For a shuffle join, derive the task count from the row count and salt any keys that would overload a task.

When few rows are expected to match, ``join_few`` applies a Bloom filter first to avoid shuffling the rest.
"""

import copy
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from ovenbook.functions.columns import alias_columns, quoted, unique_column_name
from ovenbook.operators.key_shares import KeyShares
from ovenbook.operators.key_sieve import KeySieve
from ovenbook.operators.spreading import get_task_count_for_rows
from ovenbook.operators.totals import sum_by_keys
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.scratch import checkpoint_with_metrics

BROADCAST_SETTING = "spark.ovenbook.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 16
_ROWS_PER_TASK = 500_000


class Lookup:
    """A lookup table that is checkpointed and measured once, then reused for joins on ``keys``."""

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        self.keys = list(keys)
        integral_keys = [
            key for key in keys if isinstance(rows.schema[key].dataType, IntegralType)
        ]
        range_metrics = {key: F.array(F.min(key), F.max(key)) for key in integral_keys}
        size_metrics = {
            "_bytes": F.sum(_estimate_row_bytes(rows.schema)),
            "_rows": F.count("*"),
        }
        self.rows, metrics = checkpoint_with_metrics(
            rows, **size_metrics, **range_metrics
        )
        self._row_count = metrics["_rows"]
        self._key_ranges = {key: metrics[key] for key in integral_keys}
        self.is_empty = metrics["_bytes"] is None
        self.is_small = self.is_empty or metrics["_bytes"] <= _get_broadcast_threshold(
            rows.sparkSession
        )

    def renamed(self, **renames: str) -> "Lookup":
        """Return a copy with renamed columns, e.g. to join the same table to both sides of a pair."""
        lookup = copy.copy(self)
        lookup.rows = self.rows.toDF(
            *(renames.get(name, name) for name in self.rows.columns)
        )
        lookup.keys = [renames.get(key, key) for key in self.keys]
        lookup._key_ranges = {
            renames.get(key, key): bounds for key, bounds in self._key_ranges.items()
        }
        return lookup

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

        If the table is too large to broadcast, detecting hot keys costs an extra scan of the keys of ``facts``.
        """
        if how not in ("left", "inner", "semi", "anti"):
            raise ValueError(f"a lookup cannot be joined {how!r}")
        if how in ("inner", "semi"):
            # Order ids increase over time, so a range filter lets the scan skip most files.
            for key, (min_value, max_value) in self._key_ranges.items():
                facts = facts.filter(F.col(key).between(min_value, max_value))
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)

        key_stats = KeyShares.of(facts, self.keys)
        if (
            key_stats.few_hold_most()
            and _get_broadcast_threshold(facts.sparkSession) > 0
        ):
            is_hot_key = key_stats.is_common()
            hot_lookup = Lookup(self.rows.filter(is_hot_key), *self.keys)
            if hot_lookup.is_small:
                cold_joined_df = self._join_salted(
                    facts.filter(~is_hot_key), key_stats.without_common(), how
                )
                return hot_lookup.join(facts.filter(is_hot_key), how).union(
                    cold_joined_df
                )
        return self._join_salted(facts, key_stats, how)

    def join_few(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` with a low match rate. Rows rejected by the Bloom filter are rescanned, not shuffled."""
        if (
            self.is_small
            or not self._hashes_like(facts)
            or _get_broadcast_threshold(facts.sparkSession) <= 0
        ):
            return self.join(facts, how)
        candidates_df, unmatched_df = self._sieve.split(facts, self.keys)
        joined_df = self.join(candidates_df, how)
        if how in ("inner", "semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def totals(
        self,
        facts: DataFrame,
        group_by: Sequence[str],
        measures: Mapping[str, Column],
        how: str = "left",
        times: Column | int = 1,
    ) -> DataFrame:
        """Sum ``measures`` over ``facts`` by columns from either side, weighted by the lookup's ``times``.

        If the join needs a shuffle, the facts are pre-aggregated by join key. This removes skew as long as
        the fact-side grouping columns have low cardinality, as dates do.
        """
        fact_group_cols = [
            name for name in group_by if name in facts.columns and name not in self.keys
        ]
        facts = facts.select(*self.keys, *fact_group_cols, *alias_columns(measures))
        if self.is_small:
            joined_df = self.join(facts, how)
        else:
            joined_df = sum_by_keys(facts, *self.keys, *fact_group_cols).join(
                self.rows.hint("merge"), self.keys, how
            )
        return sum_by_keys(
            joined_df.select(
                *group_by, *((F.col(name) * times).alias(name) for name in measures)
            ),
            *group_by,
        )

    @cached_property
    def _sieve(self) -> KeySieve:
        return KeySieve.of(
            self.rows,
            self.keys,
            self._row_count,
            _get_broadcast_threshold(self.rows.sparkSession),
        )

    def _hashes_like(self, facts: DataFrame) -> bool:
        return facts.select(*self.keys).dtypes == self.rows.select(*self.keys).dtypes

    def _has_float_key(self) -> bool:
        return any(
            "float" in dtype or "double" in dtype
            for _, dtype in self.rows.select(*self.keys).dtypes
        )

    def _join_salted(
        self, facts: DataFrame, key_stats: KeyShares, how: str
    ) -> DataFrame:
        """Run a salted join: spread each skewed key's facts across tasks and replicate its lookup rows per salt.

        The task count is based on row count. Adaptive query execution sizes partitions by compressed bytes,
        which would leave a single task sorting millions of narrow rows.
        """
        spark = facts.sparkSession
        num_tasks = get_task_count_for_rows(
            spark, key_stats.total + self._row_count, _ROWS_PER_TASK
        )
        bucket_col, count_col, salt_col = (
            unique_column_name(facts, name, self.rows)
            for name in ("bucket", "pieces", "salt")
        )
        skew_df = F.broadcast(
            create_literal_df(
                spark, key_stats.pieces(num_tasks).items(), "bucket bigint, pieces int"
            )
        )
        num_salts = F.coalesce(F.col(count_col), F.lit(1))

        def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
            bucketed_df = rows.withColumn(bucket_col, key_stats.bucket).join(
                skew_df.toDF(bucket_col, count_col), bucket_col, "left"
            )
            return bucketed_df.withColumn(salt_col, salt).drop(bucket_col, count_col)

        salted_facts = with_salt(
            facts, F.pmod(_deterministic_salt(facts.drop(*self.keys).schema), num_salts)
        )
        salted_lookup = with_salt(
            self.rows, F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
        )
        # Spark normalizes floats and casts mismatched join keys before hashing, so these would be shuffled twice.
        if self._hashes_like(facts) and not self._has_float_key():
            salted_facts, salted_lookup = (
                df.repartition(num_tasks, *map(quoted, self.keys), salt_col)
                for df in (salted_facts, salted_lookup)
            )
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, salt_col], how
        ).drop(salt_col)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    renamed_right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys]
    return left.join(renamed_right, condition, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def _deterministic_salt(non_key_schema: StructType) -> Column:
    """Return a salt that varies within a key but, unlike a random salt, is stable across task retries."""
    candidate_cols = [
        field.name
        for field in non_key_schema
        if isinstance(field.dataType, IntegralType | StringType | DateType)
    ]
    return (
        F.hash(*map(quoted, candidate_cols[:1]), F.lit(0)).cast("bigint")
        + F.spark_partition_id()
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size, which is many times its compressed size on disk."""
    size = F.lit(_BYTES_PER_VALUE * (len(schema) + 1)).cast("bigint")
    for field in schema:
        value = quoted(field.name)
        if isinstance(
            field.dataType,
            StringType | BinaryType | ArrayType | MapType | StructType | VariantType,
        ):
            size += F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
        if isinstance(field.dataType, ArrayType | MapType):
            size += F.greatest(F.size(value), F.lit(0)) * _BYTES_PER_VALUE
    return size


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))
