"""Streaming jobs that stage, enrich or deduplicate order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ovenbook.operators.enrich import enrich, full_menu
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.schemas import SALES_SCHEMA, SALES_COLUMNS
from ovenbook.sources.csv_files import sales_by_position
from ovenbook.sources.files import Folder
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.scratch import scratch_path
from ovenbook.sources.tables import read_tables
from ovenbook.streaming.combining import deduplicate_stream
from ovenbook.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    parquet_append_writer,
    foreach_batch_writer,
)

_STAGED_SCHEMA = f"file_name string, line_no bigint, {SALES_SCHEMA}, batch bigint"
_ENRICHED_SCHEMA = (
    f"upload_id bigint, {SALES_SCHEMA}, category string, ingredients array<string>, "
    "total_price double, day_of_week int, batch bigint"
)


class StagedLines:
    """Stages incoming CSV lines. Each micro-batch overwrites its own partition, so retries are idempotent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._lines = PartitionedDataset(
            spark, f"{root}/staged", _STAGED_SCHEMA, "batch"
        )
        self._counts = Folder(spark, f"{root}/batch_counts")

    def writers(self, csv_lines: DataFrame) -> list[DataStreamWriter]:
        return [foreach_batch_writer(csv_lines, f"{self._root}/checkpoint", self.store)]

    def store(self, csv_lines: DataFrame, batch_id: int) -> None:
        result = self._lines.replace_one(
            sales_by_position(repartition_small_scan(csv_lines)), batch_id
        )
        if not self._counts.holds(f"{batch_id}.json"):
            self._counts.add_json(
                f"{batch_id}.json", {"batch": batch_id, "row_count": result.row_count}
            )

    def read(self) -> DataFrame:
        return self._lines.read().drop("batch")


class EnrichedLines:
    """Joins uploaded lines to a snapshot of the menu taken when the stream starts."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._lines = PartitionedDataset(
            spark, f"{root}/enriched", _ENRICHED_SCHEMA, "batch"
        )

    def writers(
        self, uploads: DataFrame, categories: DataFrame, ingredients: DataFrame
    ) -> list[DataStreamWriter]:
        menu = full_menu(categories, ingredients)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._lines.replace_one(
                enrich(repartition_small_scan(batch_df), menu), batch_id
            )

        return [
            foreach_batch_writer(
                uploads.drop("received_at"), f"{self._root}/checkpoint", write_batch
            )
        ]

    def read(self) -> DataFrame:
        return self._lines.read().drop("batch")


class DistinctLines:
    """Deduplicates uploaded lines, emitting the first occurrence of each."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root

    def writers(self, uploads: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writers. Rows with a null order ID cannot be deduplicated and go to ``without_order_id``."""
        root = self._root
        is_null_id = F.col("order_id").isNull()
        # The state store compares raw bytes, so add zero to normalize -0.0 to 0.0.
        lines = deduplicate_stream(
            uploads.filter(~is_null_id).withColumn("price", F.col("price") + 0.0),
            *SALES_COLUMNS,
        )
        return [
            parquet_append_writer(lines, f"{root}/checkpoint", f"{root}/lines"),
            parquet_append_writer(
                uploads.filter(is_null_id),
                f"{root}/side_checkpoint",
                f"{root}/without_order_id",
            ),
        ]

    def read(self) -> DataFrame:
        return self._spark.read.schema(SALES_SCHEMA).parquet(f"{self._root}/lines")


def run_stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stage incoming CSV order lines exactly once."""
    staged = StagedLines(spark, output or scratch_path(spark, "staged_lines"))
    pace.run(spark, staged.writers(pace.read(spark, data_dir, "sales_csv_lines")))
    return staged.read()


def run_stream_enrich_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich uploaded lines with category, ingredients, total price and weekday as they arrive."""
    enriched = EnrichedLines(spark, output or scratch_path(spark, "enriched_lines"))
    menu_tables = read_tables(spark, data_dir, "pizza_categories", "pizza_ingredients")
    pace.run(
        spark,
        enriched.writers(pace.read(spark, data_dir, "sales_uploads"), *menu_tables),
    )
    return enriched.read()


def run_stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate uploaded order lines that POS terminals send more than once."""
    distinct = DistinctLines(spark, output or scratch_path(spark, "distinct_lines"))
    pace.run(spark, distinct.writers(pace.read(spark, data_dir, "sales_uploads")))
    return distinct.read()
