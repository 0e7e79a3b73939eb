"""Ingest JSON files and upsert their ingredient lists into the ingredient table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.operators.joins import Lookup
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.schemas import INGREDIENTS_SCHEMA
from ovenbook.sources.availability import warn_per_file
from ovenbook.sources.buckets import name_bucket
from ovenbook.sources.json_files import (
    LIST_VERSION,
    element_rows,
    is_complete,
    parse_menu_files,
    with_all_fields,
)
from ovenbook.sources.json_types import leaves
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.partitioned import PartitionedDataset
from ovenbook.sources.quarantine import set_aside
from ovenbook.sources.scratch import materialize, scratch_path
from ovenbook.sources.tables import read_table


def quarantine_invalid_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the name and full contents of each invalid file and return the ``element_rows`` of the valid ones."""
    is_invalid = F.col("elements").isNull()
    parsed = parse_menu_files(repartition_small_scan(files))
    parsed = materialize(
        parsed.withColumn("json_text", F.when(is_invalid, F.col("json_text")))
    )
    run_concurrently(
        files.sparkSession,
        lambda: set_aside(parsed.filter(is_invalid).drop("elements"), quarantine_path),
        lambda: warn_per_file(
            parsed.filter(F.size("elements") == 0).select("file_name"),
            "%s has no elements",
        ),
    )
    return element_rows(parsed)


def load_nested(files: DataFrame, root: str) -> DataFrame:
    """Write each ``element`` of the valid files to ``records`` with all fields; quarantine the rest in ``bad_files``."""
    validated = parse_menu_files(repartition_small_scan(files)).select(
        *files.columns, F.col("elements").isNotNull().alias("is_good")
    )
    validated = materialize(validated)
    set_aside(validated.filter("NOT is_good").drop("is_good"), f"{root}/bad_files")
    records = with_all_fields(validated.filter("is_good")).select(
        "file_name", F.posexplode("elements")
    )
    records = records.select(
        "file_name",
        (F.col("pos") + 1).alias("element_no"),
        F.col("col").alias("element"),
    )
    return overwrite_dataset(records, f"{root}/records").rows


class RecipeStore:
    """Persisted ingredient lists. Each row records its source file so that an older file cannot overwrite it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = f"{INGREDIENTS_SCHEMA}, received_at timestamp_ntz, file_name string, position int, bucket int"
        self._root = root
        self._lists = PartitionedDataset(spark, f"{root}/ingredients", schema, "bucket")

    def start_from(self, ingredients: DataFrame) -> None:
        """Load the initial ingredient lists, unless they are already loaded."""
        null_version = dict.fromkeys(LIST_VERSION, F.lit(None))
        self._lists.load_once(
            ingredients.withColumns(
                {**null_version, "bucket": name_bucket(self._lists, ingredients)}
            )
        )

    def merge(self, files: DataFrame) -> None:
        """Upsert each pizza's latest list, replacing all its rows. Files may arrive out of order or be replayed."""
        self._lists.recover()
        elements = quarantine_invalid_files(files, f"{self._root}/bad_files")
        set_aside(elements.filter(~is_complete()), f"{self._root}/incomplete_elements")

        latest = F.max_by(
            F.struct("ingredients", *LIST_VERSION), _version_struct()
        ).alias("latest")
        incoming = elements.filter(is_complete()).groupBy("pizza_name").agg(latest)
        incoming = incoming.select(
            "pizza_name", "latest.*", name_bucket(self._lists, incoming).alias("bucket")
        )
        versioned_rows = self._lists.read(self._lists.partitions_of(incoming)).filter(
            F.col("file_name").isNotNull()
        )
        existing = versioned_rows.groupBy("pizza_name").agg(
            F.max(_version_struct()).alias("held")
        )
        is_newer = F.col("held").isNull() | (_version_struct() > F.col("held"))
        updates = Lookup(
            incoming.join(existing, "pizza_name", "left").filter(is_newer).drop("held"),
            "pizza_name",
        )

        buckets = self._lists.partitions_of(updates.rows)
        unchanged = updates.join(self._lists.read(buckets), "anti")
        self._lists.rewrite(unchanged.unionByName(updates.rows), buckets)

    def read(self) -> DataFrame:
        """Return ``pizza_name, ingredients, file_name``; ``file_name`` is null for rows from the initial load."""
        return self._lists.read().select("pizza_name", "ingredients", "file_name")


def _version_struct() -> Column:
    return F.struct(*LIST_VERSION)


def run_ingredients_json_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ingredient lists from the JSON files as Parquet; a malformed file does not fail the batch."""
    root = output or scratch_path(spark, "ingredient_lists")
    elements = quarantine_invalid_files(
        read_table(spark, data_dir, "ingredient_files"), f"{root}/bad_files"
    )
    return overwrite_dataset(
        elements.select("file_name", "pizza_name", "ingredients"), f"{root}/lists"
    ).rows


def run_ingredients_nested_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON files with all their nested fields and return one row per stored leaf value."""
    records = load_nested(
        read_table(spark, data_dir, "ingredient_files"),
        output or scratch_path(spark, "nested"),
    )
    leaf_values = leaves(F.col("element"), records.schema["element"].dataType)
    return records.select("file_name", "element_no", F.inline(leaf_values))


def run_recipe_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the received JSON files into the ingredient table and return the table."""
    store = RecipeStore(spark, output or scratch_path(spark, "recipe_book"))
    store.start_from(read_table(spark, data_dir, "pizza_ingredients"))
    store.merge(read_table(spark, data_dir, "ingredient_files"))
    return store.read()
