"""Revenue uplift of temporary price cuts, net of cannibalization of other pizzas.

There is no offers table, so offers are inferred from the prices charged. Uplift is then estimated in three steps:

1. Assume that, without the offer, a pizza's sales ratio to the rest of the menu would match that of nearby days.
   Sales above this baseline are its incremental (extra) units.
2. Use ``measure_diversion`` to estimate the shares of incremental units diverted from other pizzas.
3. Value the diverted units at the mean price of the cannibalized pizzas on the same days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.functions.columns import total
from ovenbook.functions.money import is_positive_price, line_total
from ovenbook.models.diversion import BASELINE_WINDOW_DAYS, Diversion, measure_diversion
from ovenbook.operators.joins import Lookup
from ovenbook.operators.lines import with_order_day, filter_sold_lines
from ovenbook.operators.menu import build_category_lookup
from ovenbook.operators.prices import get_daily_list_prices, build_price_periods
from ovenbook.operators.totals import global_aggregate, sum_by_keys
from ovenbook.sources.scratch import checkpoint
from ovenbook.sources.tables import read_tables

_CATEGORY_DAY_KEYS = ["order_day", "category_key"]
_OFFER_COLUMNS = (
    "pizza_name",
    "first_day",
    "last_day",
    "regular_price",
    "offer_price",
    "depth",
    "priced_days",
)


def find_offers(sales: DataFrame) -> DataFrame:
    """Return ``pizza_name, first_day, last_day, regular_price, offer_price`` for each temporary price cut.

    An offer is a period, of any length or discount, priced below both adjacent periods; the lower adjacent price
    is its regular price. A period also qualifies if a higher price was charged both before and after it, which
    detects back-to-back offers. A one-off discount to a day's only customer looks the same, so each offer includes
    supporting evidence: the discount ``depth`` and the ``priced_days`` on which it was observed.
    """
    price = F.col("list_cents")
    day = F.col("first_day")
    pizza_window = Window.partitionBy("pizza_name")
    price_window = Window.partitionBy("pizza_name", "list_cents")
    ordered_window = pizza_window.orderBy(day)
    price_span = F.struct(
        price,
        F.min(day).over(price_window).alias("first"),
        F.max(day).over(price_window).alias("last"),
    )
    periods = build_price_periods(get_daily_list_prices(sales)).withColumn(
        "charged", price_span
    )
    periods = periods.withColumn(
        "all_charged", F.collect_set("charged").over(pizza_window)
    )

    min_adjacent_price = F.least(
        F.lag(price, default=0).over(ordered_window),
        F.lead(price, default=0).over(ordered_window),
    )
    enclosing_spans = F.filter(
        "all_charged",
        lambda span: (span.list_cents > price) & day.between(span.first, span.last),
    )
    regular_cents = F.coalesce(
        F.array_min(enclosing_spans.list_cents),
        F.when(min_adjacent_price > price, min_adjacent_price),
    )
    candidates = periods.withColumns(
        {"regular_price": regular_cents / 100, "offer_price": price / 100}
    )
    depth = 1 - F.col("offer_price") / F.col("regular_price")
    return (
        candidates.dropna(subset="regular_price")
        .withColumn("depth", depth)
        .select(*_OFFER_COLUMNS)
    )


def estimate_offer_uplift(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each offer with its actual ``units``, baseline ``expected_units`` and revenue uplift.

    ``net_uplift`` is ``gross_uplift`` minus ``taken_from_category`` and ``taken_from_others``.
    """
    spark = sales.sparkSession
    category_lookup = build_category_lookup(categories)
    offers, daily = run_concurrently(
        spark,
        lambda: checkpoint(find_offers(sales)),
        lambda: _aggregate_daily_sales(sales, category_lookup),
    )
    menu_totals = _build_totals_lookup(daily, ["order_day"], "menu")
    category_totals = _build_totals_lookup(daily, _CATEGORY_DAY_KEYS, "category")
    offer_days = _build_offer_days(
        category_lookup.join(offers).withColumn("category_key", _category_key()),
        daily,
        menu_totals,
    )
    offer_days = checkpoint(
        category_totals.join(offer_days).fillna(
            0, ["category_units", "category_revenue"]
        )
    )
    category_days = menu_totals.join(category_totals.rows).join(
        _aggregate_extra_units(offer_days), _CATEGORY_DAY_KEYS, "left"
    )
    return _aggregate_offer_revenue(
        offer_days,
        measure_diversion(checkpoint(category_days.fillna(0, ["extra", "planned"]))),
    )


def _category_key() -> Column:
    """Build a null-safe category join key, so that uncategorized pizzas match each other."""
    return F.struct("category")


def _aggregate_daily_sales(sales: DataFrame, category_lookup: Lookup) -> DataFrame:
    revenue = F.when(is_positive_price(F.col("price")), line_total())
    measures = {
        "own_lines": F.lit(1),
        "own_units": F.col("quantity"),
        "own_revenue": revenue,
    }
    daily = with_order_day(
        category_lookup.totals(
            filter_sold_lines(sales, "pizza_name"),
            ["pizza_name", "category", "order_date"],
            measures,
        )
    )
    return checkpoint(
        daily.select(
            "pizza_name", "order_day", _category_key().alias("category_key"), *measures
        )
    )


def _build_totals_lookup(daily: DataFrame, keys: Sequence[str], level: str) -> Lookup:
    agg_exprs = [
        total(f"own_{name}").alias(f"{level}_{name}") for name in ("units", "revenue")
    ]
    return Lookup(daily.groupBy(*keys).agg(*agg_exprs), *keys)


def _build_offer_days(
    offers: DataFrame, daily: DataFrame, menu_totals: Lookup
) -> DataFrame:
    """Return one row per offer and trading day, with the pizza's ``expected_units`` at its regular price."""
    day = F.col("order_day")
    join_keys = ["pizza_name", "order_day"]
    discounted_days = offers.select(
        "pizza_name", F.explode(F.sequence("first_day", "last_day")).alias("order_day")
    )
    padded_dates = F.sequence(
        F.date_sub("first_day", BASELINE_WINDOW_DAYS),
        F.date_add("last_day", BASELINE_WINDOW_DAYS),
    )
    days = (
        menu_totals.join(
            offers.withColumn("order_day", F.explode(padded_dates)), "inner"
        )
        .join(daily.drop("category_key"), join_keys, "left")
        .join(discounted_days.withColumn("is_cut", F.lit(True)), join_keys, "left")
        .fillna({"own_units": 0, "own_revenue": 0.0, "is_cut": False})
    )
    offer_window = Window.partitionBy("pizza_name", "first_day")
    sale_day = F.when(F.col("own_units") > 0, day)
    is_available = day.between(
        F.min(sale_day).over(offer_window), F.max(sale_day).over(offer_window)
    )
    days = days.withColumn("is_usual", is_available & ~F.col("is_cut"))

    other_units = F.col("menu_units") - F.col("own_units")
    baseline_totals = [
        F.sum(F.when(F.col("is_usual"), units)).over(offer_window)
        for units in (F.col("own_units"), other_units)
    ]
    rate = F.col("rate")
    # An offer is only observed from its first sale to its last, so condition those two days on at least one sale.
    zero_truncated_mean = F.coalesce(F.try_divide(rate, -F.expm1(-rate)), F.lit(1.0))
    is_boundary_day = (day == F.col("first_day")) | (day == F.col("last_day"))
    return (
        days.withColumn(
            "rate",
            F.coalesce(F.try_divide(*baseline_totals) * other_units, "own_units"),
        )
        .filter(day.between(F.col("first_day"), F.col("last_day")))
        .withColumn(
            "expected_units",
            F.when(is_boundary_day, zero_truncated_mean).otherwise(rate),
        )
    )


def _aggregate_extra_units(offer_days: DataFrame) -> DataFrame:
    """Sum incremental units per day and category: observed (``extra``) and predicted from discount depth (``planned``)."""
    extra = F.col("own_units") - F.col("expected_units")
    weighted_discount = F.col("expected_units") * (
        1 - F.col("offer_price") / F.col("regular_price")
    )
    predicted = weighted_discount * global_aggregate(
        offer_days, F.try_divide(F.sum(extra), F.sum(weighted_discount))
    )
    return sum_by_keys(
        offer_days.select(
            *_CATEGORY_DAY_KEYS, extra.alias("extra"), predicted.alias("planned")
        ),
        *_CATEGORY_DAY_KEYS,
    )


def _aggregate_offer_revenue(offer_days: DataFrame, diversion: Diversion) -> DataFrame:
    units = F.sum("own_units")
    expected_units = F.sum("expected_units")
    gross_uplift = units * F.col("offer_price") - expected_units * F.col(
        "regular_price"
    )
    from_category = (
        (units - expected_units)
        * diversion.from_category
        * _mean_price("category", without="own")
    )
    from_others = (
        (units - expected_units)
        * diversion.from_others
        * _mean_price("menu", without="category")
    )
    return offer_days.groupBy(*_OFFER_COLUMNS, "category").agg(
        total("own_lines").alias("line_count"),
        units.alias("units"),
        expected_units.alias("expected_units"),
        gross_uplift.alias("gross_uplift"),
        from_category.alias("taken_from_category"),
        from_others.alias("taken_from_others"),
        (gross_uplift - from_category - from_others).alias("net_uplift"),
    )


def _mean_price(level: str, without: str) -> Column:
    """Compute the mean unit price over an offer's days from the ``level`` totals minus the ``without`` totals."""
    revenue, units = (
        F.sum(F.col(f"{level}_{name}") - F.col(f"{without}_{name}"))
        for name in ("revenue", "units")
    )
    return F.zeroifnull(F.try_divide(revenue, units))


def run_offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue uplift of each temporary price cut, net of cannibalization."""
    return estimate_offer_uplift(
        *read_tables(spark, data_dir, "pizza_sales", "pizza_categories")
    )
