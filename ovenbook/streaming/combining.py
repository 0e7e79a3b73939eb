"""Map-side combining for stateful operators that lack it.

Spark shuffles every row for a key to the task that holds its state. A POS terminal that keeps resending an order
would create a hot key and overload that task, so rows are deduplicated before the shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` within each Arrow batch."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                list(columns), use_threads=False
            ).aggregate([]).to_batches()

    projected_df = stream.select(*columns)
    return projected_df.mapInArrow(
        deduplicate_batches, projected_df.schema.toNullable()
    )


def deduplicate_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, regardless of how late duplicates arrive."""
    return deduplicate_within_batches(stream, columns).dropDuplicates()
