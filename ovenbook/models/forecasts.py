"""Four-week demand forecasts, trained on the data before a cutoff date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.functions.columns import total
from ovenbook.models.holdout import DEFAULT_CUTOFF, EvaluationResult
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_hour, with_order_day, filter_sold_lines
from ovenbook.operators.menu import build_recipes
from ovenbook.operators.totals import build_hour_grid, global_aggregate, sum_by_keys
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_path
from ovenbook.sources.tables import read_table, read_tables

_WEEKS_AHEAD = 4
# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.75
_LEVEL_WEEKS = 8
_RECENT_DAYS = 28


def weekly_pizza_forecast(sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast weekly units per pizza for four weeks, with actuals and the last training week as a baseline.

    The forecast is the pizza's exponentially smoothed share of order lines since launch, times the median line
    count of recent weeks, times the mean units per line. This makes it robust to bulk orders and one-off events.
    """
    return _forecast_weekly_units(sales, cutoff).dropna(subset="forecast_units")


def _forecast_weekly_units(sales: DataFrame, cutoff: date) -> DataFrame:
    """Compute the weekly forecast, leaving it null for pizzas launched after the cutoff."""
    week, units = F.col("week"), F.col("units")
    lines = with_order_day(filter_sold_lines(sales, "pizza_name")).withColumn(
        "week", F.floor(_days_since_cutoff(cutoff) / 7)
    )
    weekly_sales = checkpoint(
        lines.groupBy("pizza_name", week).agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("units")
        )
    )
    weekly_totals = Lookup(
        sum_by_keys(weekly_sales.drop("pizza_name"), "week").toDF(
            "week", "all_lines", "all_units"
        ),
        "week",
    )
    median_lines = F.median(F.when(week >= -_LEVEL_WEEKS, F.col("all_lines")))
    level = global_aggregate(
        weekly_totals.rows.filter(week < 0),
        median_lines * F.sum("all_units") / F.sum("all_lines"),
    )

    def sum_week_units(week_offset: int) -> Column:
        return total(F.when(week == week_offset, units))

    weight = F.when(week < 0, F.pow(F.lit(_WEEKLY_DECAY), -1 - week))
    weight_since_launch = (1 - F.pow(F.lit(_WEEKLY_DECAY), -F.min(week))) / (
        1 - _WEEKLY_DECAY
    )
    share = F.try_divide(
        F.sum(weight * F.col("lines") / F.col("all_lines")), weight_since_launch
    )
    pizza_stats = (
        weekly_totals.join(weekly_sales)
        .groupBy("pizza_name")
        .agg(
            share.alias("share"),
            sum_week_units(-1).alias("baseline_units"),
            F.array(*map(sum_week_units, range(_WEEKS_AHEAD))).alias("actual"),
        )
    )
    horizon = pizza_stats.select(
        "*", F.posexplode("actual").alias("week", "actual_units")
    )
    return horizon.select(
        "pizza_name",
        F.date_add(F.lit(cutoff), week * 7).alias("week_start"),
        "actual_units",
        "baseline_units",
        (F.col("share") * F.zeroifnull(level)).alias("forecast_units"),
    )


def forecast_weekly_ingredients(
    sales: DataFrame, ingredients: DataFrame, cutoff: date
) -> DataFrame:
    """Convert the pizza forecast into actual, baseline and forecast portions per ingredient and week."""
    pizza_forecast = (
        _forecast_weekly_units(sales, cutoff)
        .fillna(0)
        .join(build_recipes(ingredients), "pizza_name")
    )
    portions = [
        F.col(f"{prefix}_units").alias(f"{prefix}_portions")
        for prefix in ("actual", "baseline", "forecast")
    ]
    ingredient_usage = pizza_forecast.select(
        F.explode("recipe").alias("ingredient"), "week_start", *portions
    )
    return sum_by_keys(ingredient_usage, "ingredient", "week_start")


def hourly_order_forecast(sales: DataFrame, cutoff: date) -> DataFrame:
    """Forecast hourly orders for four weeks, with actuals and each hour's historical mean as a baseline.

    The forecast is the hour's mean share of its weekday, times the weekday's median orders, times the ratio of
    recent days to their weekday medians. Using medians makes it robust to holidays and one-off events.
    """
    day = F.col("day")
    lines = with_order_hour(filter_sold_lines(sales, "order_id"))
    counts = lines.groupBy("order_date", "order_hour").agg(
        F.count_distinct("order_id").alias("orders")
    )
    hourly_orders, metrics = checkpoint_with_metrics(
        with_order_day(counts).select(
            _days_since_cutoff(cutoff).alias("day"), "order_hour", "orders"
        ),
        first=F.min(day),
    )
    history_days = max(-(metrics["first"] or 0), 1)
    horizon = (
        build_hour_grid(sales.sparkSession, _WEEKS_AHEAD * 7)
        .withColumn("weekday", day % 7)
        .join(hourly_orders, ["day", "order_hour"], "left")
        .join(
            _build_weekly_profile(hourly_orders.filter(day < 0)),
            ["weekday", "order_hour"],
            "left",
        )
    )
    hour_window = Window.partitionBy("order_hour", F.floor(day / 7))
    baseline = F.zeroifnull(F.sum("past_orders").over(hour_window)) / history_days
    weekday_count = F.floor((F.col("weekday") + history_days) / 7)
    return horizon.select(
        F.date_add(F.lit(cutoff), day).alias("order_day"),
        "order_hour",
        F.zeroifnull("orders").alias("actual_orders"),
        baseline.alias("baseline_orders"),
        F.coalesce(
            F.try_divide(F.zeroifnull("levelled_orders"), weekday_count), baseline
        ).alias("forecast_orders"),
    )


def _build_weekly_profile(training: DataFrame) -> DataFrame:
    """Sum orders per weekday and hour, both raw (``past_orders``) and with each day scaled to recent demand."""
    daily = (
        training.groupBy("day")
        .agg(F.sum("orders").alias("day_orders"))
        .withColumn("weekday", F.pmod("day", 7))
    )
    daily = daily.withColumn(
        "busyness",
        F.col("day_orders")
        / F.median("day_orders").over(Window.partitionBy("weekday")),
    )
    recent_level = F.coalesce(
        global_aggregate(
            daily.filter(F.col("day") >= -_RECENT_DAYS), F.median("busyness")
        ),
        F.lit(1.0),
    )
    scaled = training.join(daily, "day").withColumn(
        "levelled", F.col("orders") / F.col("busyness") * recent_level
    )
    return scaled.groupBy("weekday", "order_hour").agg(
        F.sum("orders").alias("past_orders"), F.sum("levelled").alias("levelled_orders")
    )


def _days_since_cutoff(cutoff: date) -> Column:
    return F.datediff("order_day", F.lit(cutoff))


def save_forecast(
    forecast: DataFrame, path: str, target: str, power: int
) -> EvaluationResult:
    """Write a forecast of ``target`` (e.g. units) and sum its and the baseline's absolute errors raised to ``power``."""
    errors = {
        prefix: total(
            F.pow(
                F.abs(F.col(f"{prefix}_{target}") - F.col(f"actual_{target}")),
                F.lit(power),
            )
        )
        for prefix in ("forecast", "baseline")
    }
    write_result = overwrite_dataset(forecast, path, **errors)
    metric_name = f"{'absolute' if power == 1 else 'squared'} error in {target}"
    return EvaluationResult(
        write_result.rows,
        metric_name,
        write_result.figures["forecast"],
        write_result.figures["baseline"],
    )


def run_pizza_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast weekly units per pizza four weeks ahead and evaluate on the holdout set."""
    forecast = weekly_pizza_forecast(read_table(spark, data_dir, "pizza_sales"), cutoff)
    return save_forecast(
        forecast, output or scratch_path(spark, "pizza_forecast"), "units", power=1
    ).report()


def run_ingredient_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast weekly portions per ingredient four weeks ahead for purchasing and evaluate on the holdout set."""
    forecast = forecast_weekly_ingredients(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_ingredients"), cutoff
    )
    return save_forecast(
        forecast, output or scratch_path(spark, "purchases"), "portions", power=1
    ).report()


def run_hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast orders per hour four weeks ahead for shift planning and evaluate on the holdout set."""
    forecast = hourly_order_forecast(read_table(spark, data_dir, "pizza_sales"), cutoff)
    return save_forecast(
        forecast, output or scratch_path(spark, "hourly_forecast"), "orders", power=2
    ).report()
