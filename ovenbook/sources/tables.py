"""Read the tables in ``ovenbook.schemas`` from a data directory with one ``<table>.parquet`` file or directory each."""

from pyspark.sql import DataFrame, SparkSession

from ovenbook.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int
) -> DataFrame:
    """Read a table as a streaming file source."""
    # The file source requires a directory or a glob pattern. Use a glob so that single-file tables also work.
    pattern = f"{data_dir}/{{{table}}}.parquet"
    # The default maxFileAge would skip files moved in with a modification time more than a week old.
    options = {"maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .parquet(pattern)
    )
