"""Estimate how much promotional uplift is cannibalized from other pizzas.

The signal is too weak to measure for a single promotion, so all days are pooled: the less a category, or the whole
menu, grows on days with high uplift, the more of that uplift was cannibalized from within it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.operators.totals import sum_by_keys

BASELINE_WINDOW_DAYS = 28


@dataclass(frozen=True)
class Diversion:
    """Shares of total uplift cannibalized from other pizzas; the remainder is new demand."""

    from_category: float
    from_others: float


def measure_diversion(daily_category_sales: DataFrame) -> Diversion:
    """Estimate the cannibalization shares from one row per ``order_day`` and ``category_key``.

    Each row has its ``category_units``, the day's ``menu_units``, the actual unit uplift of its promotions
    (``extra``), and the average uplift for discounts of that depth (``planned``). The regression uses ``planned``,
    because random noise raises both the actual uplift and the totals.
    """
    daily_menu_sales = sum_by_keys(
        daily_category_sales.select("order_day", "menu_units", "extra", "planned"),
        "order_day",
        "menu_units",
    )
    # Normalize each category by the other categories to control for the day's overall demand.
    other_category_units = F.nullifzero(F.col("menu_units") - F.col("category_units"))
    new_to_category, new_to_menu = run_concurrently(
        daily_category_sales.sparkSession,
        lambda: _fit_new_demand_share(
            daily_category_sales,
            ["category_key"],
            F.col("category_units"),
            other_category_units,
        ),
        lambda: _fit_new_demand_share(
            daily_menu_sales, [], F.col("menu_units"), F.lit(1)
        ),
    )
    return Diversion(1 - new_to_category, max(new_to_category - new_to_menu, 0.0))


def _fit_new_demand_share(
    daily_sales: DataFrame, keys: Sequence[str], units: Column, scale: Column
) -> float:
    """Regress a group's growth on the growth implied by its ``planned`` uplift and return the slope, clipped to [0, 1].

    Both variables are in log space and centred on their mean for the same weekday in nearby weeks.
    """
    weekday_window = Window.partitionBy(*keys, F.dayofweek("order_day")).orderBy(
        F.unix_date("order_day")
    )
    baseline_window = weekday_window.rangeBetween(
        -BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS
    )
    log_terms = {
        "growth": F.log(units / scale),
        "push": F.log1p(F.try_divide("planned", units - F.col("extra"))),
    }
    centred = daily_sales.select(
        units.alias("weight"),
        *(
            (value - F.avg(value).over(baseline_window)).alias(name)
            for name, value in log_terms.items()
        )
    )
    weighted_uplift = F.col("weight") * F.col("push")
    moments = F.sum(weighted_uplift * F.col("growth")), F.sum(
        weighted_uplift * F.col("push")
    )
    (slope,) = centred.dropna().agg(F.try_divide(*moments)).first()
    return 1.0 if slope is None else min(max(slope, 0.0), 1.0)
