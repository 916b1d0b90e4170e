"""Column expressions for sale timestamps, dates and date keys, always in UTC."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.periods import Period

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Tills write dates as M/d/yyyy and times as HH:mm.
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def parse_sale_timestamp(
    date_col: str = "sale_date", time_col: str = "sale_time"
) -> Column:
    """Parse till date and time strings into a timestamp; null for a bad format or invalid date."""
    iso_date = (
        f"concat(substring_index({date_col}, '/', -1), '-',"
        f" replace(substring_index({date_col}, '/', 2), '/', '-'))"
    )
    return F.expr(f"""
        CASE WHEN {date_col} RLIKE r'{_DATE_PATTERN}' AND {time_col} RLIKE r'{_TIME_PATTERN}'
        THEN timestamp_seconds(
            unix_date(try_cast({iso_date} AS date)) * {DAY_SECONDS}L
            + try_cast(substring({time_col}, 1, 2) AS int) * {HOUR_SECONDS}
            + try_cast(substring({time_col}, 4, 2) AS int) * 60)
        END""")


def time_bucket_index(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.expr(f"floor(unix_seconds({timestamp_col}) / {bucket_seconds})")


def utc_day(timestamp_col: str = "dt") -> Column:
    return F.date_from_unix_date(
        time_bucket_index(timestamp_col, DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp_col: str = "dt") -> Column:
    return F.pmod(time_bucket_index(timestamp_col, HOUR_SECONDS), 24).cast("int")


def time_bucket_start(timestamp_col: str, bucket_seconds: int) -> Column:
    """Truncate the timestamp to the start of its bucket (see ``time_bucket_index``)."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp_col, bucket_seconds) * bucket_seconds
    )


def month_key(date_col: Column | str) -> Column:
    """Return the date's month as a yyyyMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def iso_year(date_col: Column | str) -> Column:
    """Return the date's ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), date_col)


def classify_day(date_col: Column | str, holidays: Sequence[int]) -> Column:
    """Return ``holiday`` if the date key is in ``holidays``, else ``weekend`` or ``work_day``."""
    return (
        F.when(date_key(date_col).isin(list(holidays)), "holiday")
        .when(iso_weekday(date_col) > 5, "weekend")
        .otherwise("work_day")
    )


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given day."""
    return F.expr(f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'")


def is_in_period(period: Period, timestamp_col: str = "dt") -> Column:
    """Return whether the timestamp is in the period, in a form that allows predicate pushdown."""
    timestamp = F.col(timestamp_col)
    return (timestamp >= start_of_day(period.first)) & (
        timestamp < start_of_day(period.day_after)
    )
