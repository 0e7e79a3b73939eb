"""Pizza category history, stored as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession

from ovenbook.operators.category_changes import category_periods
from ovenbook.operators.joins import Lookup
from ovenbook.operators.menu import fits_category_table
from ovenbook.schemas import TABLE_SCHEMAS
from ovenbook.sources.buckets import name_bucket
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.quarantine import set_aside
from ovenbook.sources.scratch import scratch_path
from ovenbook.sources.tables import read_table

_LOADS_SCHEMA = f"{TABLE_SCHEMAS['category_loads']}, bucket int"
_PERIODS_SCHEMA = (
    "pizza_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "category string, is_current boolean, bucket int"
)


class CategoryHistory:
    """Category validity periods, stored alongside their source loads.

    All loads are retained because a load that repeats the previous category can become a real change once a
    backdated load is inserted before it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._quarantine = f"{root}/refused"
        self._loads = PartitionedDataset(
            spark, f"{root}/loads", _LOADS_SCHEMA, "bucket"
        )
        self._periods = PartitionedDataset(
            spark, f"{root}/history", _PERIODS_SCHEMA, "bucket"
        )

    def merge(self, loads: DataFrame) -> None:
        """Append new or backdated loads and recompute the validity periods of the affected pizzas.

        Duplicate loads count only once, so reruns are idempotent.
        """
        self._periods.recover()
        set_aside(loads.filter(~fits_category_table()), self._quarantine)
        valid_loads = loads.filter(fits_category_table())
        bucket = name_bucket(self._loads, valid_loads)
        buckets = self._loads.append(valid_loads.withColumn("bucket", bucket))
        affected_pizzas = Lookup(
            valid_loads.select("pizza_name").distinct(), "pizza_name"
        )
        periods = category_periods(
            affected_pizzas.join(self._loads.read(buckets), "semi")
        ).withColumn("bucket", bucket)
        self._periods.rewrite(
            affected_pizzas.join(self._periods.read(buckets), "anti").unionByName(
                periods
            ),
            buckets,
        )

    def read(self) -> DataFrame:
        return self._periods.read().drop("bucket")


def run_category_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the category loads into the history table and return its validity periods."""
    history = CategoryHistory(spark, output or scratch_path(spark, "category_history"))
    history.merge(read_table(spark, data_dir, "category_loads"))
    return history.read()
