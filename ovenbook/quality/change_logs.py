"""Change logs for order uploads and received ingredient lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.functions.fingerprints import rows_fingerprint
from ovenbook.functions.text import normalize_distinct
from ovenbook.operators.joins import Lookup
from ovenbook.operators.menu import build_recipes
from ovenbook.operators.sequences import with_skew_safe_window
from ovenbook.operators.spreading import repartition_small_scan
from ovenbook.schemas import VERSION_COLUMNS
from ovenbook.sources.json_files import (
    LIST_VERSION,
    element_rows,
    is_complete,
    parse_menu_files,
)
from ovenbook.sources.tables import read_tables


def build_order_change_log(staged: DataFrame, uploads: DataFrame) -> DataFrame:
    """Classify each uploaded order version as ``new``, ``changed`` or ``same`` relative to the previous version.

    An order's staged lines are the baseline for its first upload. Versions are compared by fingerprint.
    """
    fingerprint = rows_fingerprint(
        "order_date", "order_time", "pizza_name", "quantity", "price"
    )
    content = F.struct(
        fingerprint.alias("lines"), total("quantity").alias("units")
    ).alias("content")
    uploads_with_id = uploads.dropna(subset="order_id")
    uploaded_orders = Lookup(uploads_with_id.select("order_id").distinct(), "order_id")
    # Staged lines have null version columns, which sort first.
    history = uploads_with_id.unionByName(
        uploaded_orders.join_few(staged, "semi"), allowMissingColumns=True
    )
    is_upload = F.col("upload_id").isNotNull()
    versions = with_skew_safe_window(
        history.groupBy("order_id", *VERSION_COLUMNS).agg(content),
        ["order_id"],
        VERSION_COLUMNS,
        totals={"version_no": is_upload.cast("int")},
        previous={"before": F.col("content")},
    )
    is_same = F.col("before.lines") == F.col("content.lines")
    return versions.filter(is_upload).select(
        "order_id",
        F.col("version_no").cast("int"),
        "upload_id",
        "received_at",
        F.when(F.col("before").isNull(), "new")
        .when(is_same, "same")
        .otherwise("changed")
        .alias("change_kind"),
        (F.col("content.units") - F.zeroifnull("before.units")).alias("units_delta"),
    )


def build_recipe_change_log(ingredients: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ingredients ``added`` or ``removed`` by each received list, with current recipes as the baseline."""
    elements = element_rows(parse_menu_files(repartition_small_scan(files))).filter(
        is_complete()
    )
    incoming = elements.select(
        "pizza_name",
        *LIST_VERSION,
        normalize_distinct(F.col("ingredients")).alias("recipe")
    )
    is_incoming = F.col("file_name").isNotNull()
    # Current recipes have null version columns, which sort first.
    versions = with_skew_safe_window(
        incoming.unionByName(build_recipes(ingredients), allowMissingColumns=True),
        ["pizza_name"],
        LIST_VERSION,
        totals={"version_no": is_incoming.cast("int")},
        previous={"before": F.col("recipe")},
    )
    recipe = F.col("recipe")
    previous_recipe = F.coalesce("before", F.array().cast("array<string>"))
    differences = F.concat(
        F.array_except(recipe, previous_recipe), F.array_except(previous_recipe, recipe)
    )
    changes = versions.filter(is_incoming).withColumn(
        "ingredient", F.explode(differences)
    )
    change_kind = F.when(
        F.array_contains(recipe, F.col("ingredient")), "added"
    ).otherwise("removed")
    return changes.select(
        "pizza_name",
        F.col("version_no").cast("int"),
        "ingredient",
        change_kind.alias("change_kind"),
        "file_name",
    )


def run_order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload as a new order, an update or an unchanged resend."""
    return build_order_change_log(
        *read_tables(spark, data_dir, "pizza_sales", "sales_uploads")
    )


def run_recipe_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which ingredients each received list adds to or removes from a pizza."""
    return build_recipe_change_log(
        *read_tables(spark, data_dir, "pizza_ingredients", "ingredient_files")
    )
