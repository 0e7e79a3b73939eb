"""Pizza category history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenbook.functions.dates import to_wall_clock_micros
from ovenbook.operators.menu import fits_category_table
from ovenbook.operators.sequences import with_skew_safe_window


def effective_loads(loads: DataFrame) -> DataFrame:
    """Deduplicate valid loads to one ``category`` per ``pizza_name, loaded_at``, keeping the highest ``load_id``."""
    valid_loads = loads.filter(fits_category_table())
    return valid_loads.groupBy("pizza_name", "loaded_at").agg(
        F.max_by("category", "load_id").alias("category")
    )


def category_periods(loads: DataFrame) -> DataFrame:
    """Build contiguous category periods per pizza. ``valid_to`` is exclusive, and null for the current period."""
    with_previous = with_skew_safe_window(
        effective_loads(loads),
        ["pizza_name"],
        ["loaded_at"],
        previous={"was": F.col("category")},
    )
    changes = with_previous.filter(~F.col("category").eqNullSafe(F.col("was")))
    loaded_at_desc = -to_wall_clock_micros(F.col("loaded_at"))
    periods = with_skew_safe_window(
        changes,
        ["pizza_name"],
        [loaded_at_desc],
        previous={"valid_to": F.col("loaded_at")},
    )
    return periods.select(
        "pizza_name",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        "category",
        F.col("valid_to").isNull().alias("is_current"),
    )
