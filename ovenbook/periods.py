"""Date ranges used as job parameters."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the period ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def __str__(self) -> str:
        return f"{self.first_day}..{self.last_day}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """A period written as ``2015-01-01..2015-01-08``."""
        start, end = text.split("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def spans(self, date_col: str) -> Column:
        """Test whether a yyyy-MM-dd string column is lexically within the period. Supports Parquet predicate pushdown."""
        return F.col(date_col).between(
            self.first_day.isoformat(), self.last_day.isoformat()
        )

    def months(self) -> list[str]:
        """Return the months that overlap the period, formatted as yyyy-MM."""
        start, end = (
            day.year * 12 + day.month - 1 for day in (self.first_day, self.last_day)
        )
        return [
            f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
            for month_index in range(start, end + 1)
        ]


# Reporting period used when the caller does not specify one.
DEFAULT_PERIOD = Period(date(2015, 1, 1), date(2015, 1, 8))
