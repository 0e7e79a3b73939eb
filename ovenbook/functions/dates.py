"""Date and time parsing that is independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Accept only yyyy-MM-dd and HH:mm:ss, zero-padded and with no surrounding characters.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def real_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for other formats or nonexistent dates."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_valid_time(text: Column) -> Column:
    """Return whether the text is a valid HH:mm:ss time; false for null."""
    return F.coalesce(text.rlike(_TIME_PATTERN), F.lit(False))


def second_of_day(text: Column) -> Column:
    """Convert an HH:mm:ss time to seconds since midnight, or null if invalid."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        is_valid_time(text), hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )


def to_wall_clock_seconds(date_text: Column, time_text: Column) -> Column:
    """Convert date and time strings to wall-clock seconds since the Unix epoch, or null if either is invalid."""
    return F.unix_date(real_day(date_text)).cast(
        "bigint"
    ) * SECONDS_PER_DAY + second_of_day(time_text)


def to_wall_clock_micros(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to wall-clock microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), timestamp)


def seconds_to_timestamp_ntz(epoch_seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a timestamp without time zone."""
    return F.timestamp_add("SECOND", epoch_seconds, _epoch_ntz())


def seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def weekday(date_text: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday), or null for an invalid date."""
    return F.dayofweek(real_day(date_text))


def to_year_month(date_text: Column) -> Column:
    """Extract yyyy-MM from a date string, or null if the date is invalid."""
    return F.when(real_day(date_text).isNotNull(), F.substring(date_text, 1, 7))


def to_month_index(date: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(number: Column) -> Column:
    """Format a ``to_month_index`` value as yyyy-MM."""
    year = F.floor(number / 12)
    month = number % 12 + 1
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(month.cast("string"), 2, "0"),
    )


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
