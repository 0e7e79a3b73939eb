"""Tests for reports and audits on small synthetic datasets with ties, nulls, boundaries and hand-computed results."""

from datetime import date, datetime
from math import inf, nan

import pytest

from ovenbook.quality import change_logs, completeness, price_audit
from ovenbook.reports import categories, demand, orders, pizzas, pricing, restatement
from tests.compare import assert_same_rows
from tests.tables import line, write_tables

NOON = datetime(2015, 1, 2, 12)


@pytest.fixture
def gives(spark, tmp_path):
    def assert_job_output(job, expected, **tables):
        assert_same_rows(job(spark, write_tables(tmp_path, **tables)), expected)

    return assert_job_output


def test_restatement_removes_overstatements_sequentially(gives):
    # Duplicate staged rows, a line total stored as the unit price and duplicate category rows:
    # 3 * 30 is counted four times in published revenue.
    sales = [
        line(1),
        *[line(2, quantity=3, price=30.0)] * 2,
        *[line(None, "n/a", pizza=None)] * 2,
    ]
    sales += [line(3, quantity=0), line(4, price=None), line(5, price=inf)]
    expected = [
        ("2015-01", 380.0, 190.0, 90.0, 60.0, 40.0),
        (None, 20.0, 0.0, 0.0, 0.0, 20.0),
    ]
    gives(
        restatement.run_revenue_restatement,
        expected,
        pizza_sales=sales,
        pizza_categories=[("funghi", "a")] * 2,
    )


def test_price_volume_bridge_rounds_half_cents_away_from_zero_and_spans_year_boundary(
    gives,
):
    december_sales = [line(day="2014-12-31", price=price) for price in (10.0, 10.01)]
    sales = [
        *december_sales,
        line(day="2015-01-01", price=12.0),
        line(day="2015-03-01", pizza="tonno", price=4.995),
    ]
    expected = [
        ("funghi", "2015-01", "kept", -8.01, -10.01, 2.0),
        ("funghi", "2015-02", "gone", -12.0, -12.0, 0.0),
        ("tonno", "2015-03", "new", 5.0, 5.0, 0.0),
    ]
    gives(
        pricing.run_price_volume_bridge,
        expected,
        pizza_sales=[*sales, line(price=nan), line(pizza=None)],
    )


def test_category_as_of_join_is_inclusive_and_breaks_ties_by_latest_load(gives):
    sales = [
        line(time="11:59:59"),
        line(quantity=2),
        line(day="2015-02-01", price=None),
        line(pizza=None),
        line(time="7pm"),
    ]
    loads = [
        (2, NOON, "funghi", "new"),
        (1, NOON, "funghi", "tied"),
        (3, NOON, "funghi", "x" * 51),
        (4, NOON, None, "none"),
    ]
    expected_january = [
        ("2015-01", "first", 1, 10.0),
        ("2015-01", "new", 1, 20.0),
        ("2015-01", None, 1, 10.0),
    ]
    category_rows = [("funghi", "second"), ("funghi", "first")]
    tables = {
        "pizza_sales": sales,
        "category_loads": loads,
        "pizza_categories": category_rows,
    }
    gives(
        categories.run_revenue_by_category_as_sold,
        [*expected_january, ("2015-02", "new", 1, 0.0)],
        **tables,
    )


def test_reconciliation_matches_exported_and_staged_lines_one_to_one_with_null_safe_equality(
    gives,
):
    staged = [
        *[line()] * 3,
        line(2, pizza="Funghi"),
        (3, None, None, None, None, None),
        line(4, "2014-12-32", quantity=-1),
    ]
    csv_lines = [
        "header",
        *[f"{order},2015-01-02,12:00:00,funghi,1,10.00" for order in (1, 1, 2)],
        " ",
        "3,,,,two",
    ]
    exported = [
        ("export.csv", line_no, text) for line_no, text in enumerate(csv_lines, 1)
    ]
    expected = [(date(2015, 1, 2), 2, 2, 1, 40.0, 30.0), (None, 1, 1, 0, 0.0, 0.0)]
    gives(
        completeness.run_export_reconciliation,
        expected,
        pizza_sales=staged,
        sales_csv_lines=exported,
    )


def test_order_id_gaps_count_uploads_at_both_boundaries(gives):
    sales = [line(order_id) for order_id in (1, 2, 2, None, 6, 8)]
    uploads = [(1, NOON, *line(order_id)) for order_id in (0, 2, 3, 5, 5, 6, 9, None)]
    gives(
        completeness.run_order_id_gaps,
        [(3, 5, 3, 2), (7, 7, 1, 0)],
        pizza_sales=sales,
        sales_uploads=uploads,
    )


def test_order_is_late_only_after_1am_cutoff(gives):
    cutoff = datetime(2015, 1, 3, 1)
    arrivals = [
        (1, cutoff),
        (1, datetime(2015, 2, 1)),
        (2, cutoff.replace(microsecond=1)),
        (None, cutoff),
    ]
    arrivals.append((3, datetime(2015, 1, 2, 11, 59, 59, 500_000)))
    uploads = [
        (upload_id, received_at, *line(order_id))
        for upload_id, (order_id, received_at) in enumerate(arrivals)
    ]
    gives(
        completeness.run_upload_lateness,
        [(date(2015, 1, 2), 3, 1, 46_800, 46_800, 46_800)],
        sales_uploads=uploads,
    )


def test_change_log_detects_change_in_duplicate_line_count(gives):
    null_qty = line(1, quantity=None)
    uploads = [
        (5, NOON, *null_qty),
        (6, NOON, *null_qty),
        (6, NOON, *null_qty),
        (7, NOON, *line(2, quantity=-2)),
    ]
    expected = [
        (1, 1, 5, NOON, "same", 0),
        (1, 2, 6, NOON, "changed", 0),
        (2, 1, 7, NOON, "new", -2),
    ]
    gives(
        change_logs.run_order_change_log,
        expected,
        pizza_sales=[null_qty],
        sales_uploads=uploads,
    )


def test_price_at_threshold_is_not_an_outlier(gives):
    sales = [
        line(price=price) for price in (0.0, 1.99, 2.0, 10.0, 11.0, 50.0, 50.01, nan)
    ]
    small_sample = [line(pizza="tonno", price=price) for price in (1.0, 1.0, 1.0, 99.0)]
    expected = [
        (*line(price=price), 10.0, label)
        for price, label in [(0.0, "low"), (1.99, "low"), (50.01, "high")]
    ]
    gives(
        price_audit.run_price_outlier_lines, expected, pizza_sales=sales + small_sample
    )


def test_abc_class_cumulative_share_thresholds_are_inclusive(gives):
    revenues = {
        "b": 40.0,
        "a": 40.0,
        "c": 15.0,
        "d": 5.0,
        "free": 0.0,
        "unpriced": None,
        None: 99.0,
    }
    expected = [
        ("a", 40.0, 1, 0.4, "A"),
        ("b", 40.0, 2, 0.8, "A"),
        ("c", 15.0, 3, 0.95, "B"),
        ("d", 5.0, 4, 1.0, "C"),
    ]
    sales = [line(pizza=name, price=price) for name, price in revenues.items()]
    gives(pizzas.run_pizza_abc_classes, expected, pizza_sales=sales)


def test_sales_gaps_count_only_trading_days(gives):
    sale_days = {
        "always": range(1, 20, 2),
        "six": (1, 15, 19),
        "seven": (1, 17, 19),
        "retired": (5,),
    }
    sales = [
        line(day=f"2015-01-{day:02d}", pizza=name)
        for name, days in sale_days.items()
        for day in days
    ]
    expected = [
        ("seven", date(2015, 1, 3), date(2015, 1, 15), 7, False),
        ("retired", date(2015, 1, 7), date(2015, 1, 19), 7, True),
    ]
    gives(pizzas.run_pizza_sales_gaps, expected, pizza_sales=sales)


def test_peak_load_window_is_end_exclusive_and_can_span_midnight(gives):
    next_day = [
        line(day="2015-01-03", time=time, quantity=2)
        for time in ("00:04:59", "00:19:59", "09:00:00")
    ]
    expected = [
        (date(2015, 1, 2), datetime(2015, 1, 2, 23, 50), 3, 2),
        (date(2015, 1, 3), datetime(2015, 1, 3, 0, 4, 59), 2, 1),
    ]
    gives(
        demand.run_peak_kitchen_load,
        expected,
        pizza_sales=[line(quantity=2), line(time="23:50:00"), *next_day],
    )


def test_daily_summary_fills_missing_dates_and_resets_running_total_monthly(gives):
    sales = [
        line(1, "2014-12-30"),
        line(1, "2014-12-30", price=None),
        line(None, "2015-01-01"),
        line(2, quantity=-3),
    ]
    expected = [
        (date(2014, 12, 30), 1, 2, 2, 0, 10.0, 10.0),
        (date(2014, 12, 31), 0, 0, 0, 0, 0.0, 10.0),
        (date(2015, 1, 1), 0, 1, 1, 0, 10.0, 10.0),
        (date(2015, 1, 2), 0, 0, 0, 3, 0.0, 10.0),
    ]
    gives(demand.run_daily_sales_summary, expected, pizza_sales=sales)


def test_percentiles_interpolate_between_tied_and_negative_values(gives):
    sales = [
        line(1, price=-10.0),
        line(2),
        line(3),
        line(4, quantity=2),
        line(4),
        line(5, price=nan),
        line(None),
    ]
    gives(
        orders.run_order_value_percentiles,
        [("2015-01", 4, 10.0, 10.0, 24.0, 29.4, 30.0)],
        pizza_sales=sales,
    )
