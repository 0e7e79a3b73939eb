"""Count the shingles unique to each text in a collection, giving an upper bound on its similarity to any other."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.llm.batches import iter_batch_slices, run_start_mask
from ovenbook.llm.odd_sketches import distinct_hashes
from ovenbook.operators.spreading import get_task_count

_SHARED = -1
_SHINGLES_PER_PARTITION = 2_000_000


def count_unshared_shingles(
    texts: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return ``n_private``, the number of shingles unique to each ``node``, omitting nodes that have none.

    ``texts`` has ``node`` and ``text`` columns and contains ``total_shingles`` shingles. Shingles are deduplicated
    map-side and packed by hash range before the shuffle, so a common shingle does not become a hot key.
    """
    n_partitions = max(
        get_task_count(texts.sparkSession),
        math.ceil(total_shingles / _SHINGLES_PER_PARTITION),
    )

    def pack_by_hash_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], 4 * 2**20):
                sets = [
                    distinct_hashes(text, shingle_words)
                    for text in batch["text"][row_slice].to_pylist()
                ]
                hashes, owners = _merged(
                    np.concatenate(sets),
                    np.repeat(batch["node"][row_slice], list(map(len, sets))),
                )
                partition_ids = ((hashes >> 32) * np.uint64(n_partitions) >> 32).astype(
                    np.int32
                )
                offsets = np.append(
                    np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
                ).astype(np.int32)
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, values.view(np.int64))
                    for values in (hashes, owners)
                )
                yield pa.record_batch(
                    [partition_ids[offsets[:-1]], *list_arrays],
                    ["part", "hashes", "owners"],
                )

    def count_partition(partition: pa.Table) -> pa.Table:
        _, owners = _merged(
            *(
                partition[name].combine_chunks().flatten().to_numpy()
                for name in ("hashes", "owners")
            )
        )
        nodes, counts = np.unique(owners[owners != _SHARED], return_counts=True)
        return pa.table({"node": nodes, "n_private": counts})

    packed = texts.mapInArrow(
        pack_by_hash_range, "part int, hashes array<bigint>, owners array<bigint>"
    )
    partial_counts = (
        packed.repartitionById(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(count_partition, "node bigint, n_private bigint")
    )
    return partial_counts.groupBy("node").agg(F.sum("n_private").alias("n_private"))


def _merged(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return unique_hashes, np.where(counts == 1, owners[first_indices], _SHARED)
