"""Tests for column expressions. All malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ovenbook.functions import dates, money, text
from ovenbook.periods import Period
from ovenbook.sources.literals import create_literal_df
from tests.tables import settings


def assert_column_results(spark, column_fn, expected, data_type="string"):
    input_df = create_literal_df(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert [
        row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
    ] == list(expected.values())


def test_parses_only_valid_dates_in_strict_format(spark):
    invalid = [
        "2015-02-29",
        "2015-1-02",
        " 2015-01-02",
        "2015-01-02\n",
        "2015-01-02T1",
        "2015",
        "0000-01-01",
        None,
    ]
    assert_column_results(
        spark,
        dates.real_day,
        {"2016-02-29": date(2016, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parses_only_valid_times_in_strict_format(spark):
    invalid = ["24:00:00", "12:60:00", "1:00:00", "12:00", "12:00:00.5", None]
    assert_column_results(
        spark,
        dates.second_of_day,
        {"00:00:00": 0, "23:59:59": 86_399, **dict.fromkeys(invalid)},
    )


def test_timestamps_are_unaffected_by_dst_gap(spark):
    def to_timestamp(time_col):
        return dates.seconds_to_timestamp_ntz(
            dates.to_wall_clock_seconds(F.lit("2014-03-30"), time_col)
        )

    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_column_results(
            spark, to_timestamp, {"02:30:00": datetime(2014, 3, 30, 2, 30)}
        )


def test_half_cents_round_away_from_zero(spark):
    expected = {16.95: 1695, 1.005: 101, -1.005: -101, 0.125: 13, 0.004: 0, 1e20: 1e22}
    assert_column_results(
        spark,
        money.cents,
        {**expected, math.nan: None, math.inf: None, None: None},
        "double",
    )


def test_prorating_is_exact_beyond_bigint_range(spark):
    def prorate_half(amount):
        return money.prorate_cents(amount, F.lit(10**15), F.lit(2 * 10**15))

    assert_column_results(
        spark, prorate_half, {5.0: 3, -5.0: -3, 4.0: 2, 1e15 + 1: 5e14 + 1}, "double"
    )


def test_name_normalization_preserves_accents(spark):
    assert_column_results(
        spark, text.plain_name, {"\xa0 Volcán Rojo ": "volcán_rojo", "a\xa0b": "a\xa0b"}
    )


def test_periods():
    period = Period.parse("2014-11-30..2015-01-01")
    assert period.months() == ["2014-11", "2014-12", "2015-01"]
    assert Period.parse(str(period)) == period
    with pytest.raises(ValueError, match="before it starts"):
        Period(period.last_day, period.first_day)
