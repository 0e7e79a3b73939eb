"""Helpers for building small test inputs."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ovenbook.operators.sequences import WINDOW_SETTING
from ovenbook.schemas import TABLE_SCHEMAS
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.partitioned import PartitionedDataset

# Force small inputs through the large-table code paths: no broadcast joins, and multiple tasks.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    WINDOW_SETTING: "0",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def line(
    order_id=1,
    day="2015-01-02",
    time="12:00:00",
    pizza="funghi",
    quantity=1,
    price=10.0,
) -> tuple:
    return order_id, day, time, pizza, quantity, price


def create_table_df(
    spark: SparkSession, table: str, rows: Sequence[tuple]
) -> DataFrame:
    return create_literal_df(spark, rows, TABLE_SCHEMAS[table])


def write_file(path: Path, table: str, rows: Sequence[tuple]) -> None:
    fields = [field.split() for field in TABLE_SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables to Parquet and return the directory. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_file(
            data_dir / f"{table}.parquet" / "part-0.parquet",
            table,
            tables.get(table, []),
        )
    return str(data_dir)


def list_files(directory: Path) -> set[Path]:
    """List Parquet paths recursively. Spark writes unique file names, so equal sets mean nothing was rewritten."""
    return set(directory.rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_while_overwriting() -> Iterator[None]:
    """Simulate a worst-case overwrite failure: after old partitions are deleted, before new ones are written."""

    def clear_partitions_and_fail(
        dataset: PartitionedDataset, df: DataFrame, partitions: Sequence
    ) -> None:
        for value in partitions:
            dataset.replace_one(df.drop(dataset.column).limit(0), value)
        raise OSError("stopped")

    with mock.patch.object(
        PartitionedDataset, "_overwrite", clear_partitions_and_fail
    ), pytest.raises(OSError, match="stopped"):
        yield
