"""Hash partitioning for datasets that have no date column to partition by."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenbook.sources.files import Folder
from ovenbook.sources.partitioned import PartitionedDataset

_BUCKET_COUNT_FILE = "_buckets"
# Legacy datasets, which have data but no stored bucket count, were written with this fixed count.
_DEFAULT_BUCKET_COUNT = 8


def name_bucket(dataset: PartitionedDataset, initial_df: DataFrame) -> Column:
    """Return the hash bucket expression for ``pizza_name``.

    The bucket count is derived once from ``initial_df`` and stored with the dataset. It grows with the square root
    of the row count, which avoids small files while a given number of names touches a smaller share of a larger table.
    """
    folder = Folder(dataset.spark, dataset.path)
    if not folder.holds(_BUCKET_COUNT_FILE):
        folder.add_json(
            _BUCKET_COUNT_FILE,
            (
                _DEFAULT_BUCKET_COUNT
                if dataset.partitions()
                else 1 + math.isqrt(initial_df.count()) // 4
            ),
        )
    return F.pmod(
        F.xxhash64("pizza_name"), F.lit(folder.read_json(_BUCKET_COUNT_FILE))
    ).cast("int")
