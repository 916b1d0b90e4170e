"""Date ranges and the warehouse's default trading period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a date range such as ``2019-01-01..2019-03-30``."""
        first, last = text.split("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def day_after(self) -> date:
        return self.last + timedelta(days=1)

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.day_count)]

    def month_starts(self) -> list[date]:
        return [day for day in self.days() if day.day == 1]

    def split_off(self, trailing_days: int) -> tuple[Period, Period]:
        """Split into two periods, the second covering the last ``trailing_days`` days."""
        earlier = Period(self.first, self.last - timedelta(days=trailing_days))
        return earlier, Period(earlier.day_after, self.last)


TRADING_PERIOD = Period(date(2019, 1, 1), date(2019, 3, 30))

# The run date that closes the trading period: all sales in the period precede it.
CLOSING_DATE = TRADING_PERIOD.day_after

# Official holidays, as yyyyMMdd.
HOLIDAYS = (
    20190101,
    20190104,
    20190106,
    20190212,
    20190302,
    20190304,
    20190320,
    20130327,
)
