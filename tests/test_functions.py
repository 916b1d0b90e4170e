from datetime import date, datetime
from decimal import Decimal

from tests.support import collect_sorted_rows
from tillhouse.functions.text import count_csv_fields, parse_strict_number
from tillhouse.functions.times import (
    date_key,
    parse_sale_timestamp,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from tillhouse.operators.frames import literal_rows
from tillhouse.periods import TRADING_PERIOD, Period


def evaluate(spark, expression, inputs) -> dict:
    df = literal_rows(spark, {"text": "string"}, [(text,) for text in inputs])
    return dict(collect_sorted_rows(df.select("text", expression.alias("value"))))


def test_only_strictly_valid_dates_and_times_are_parsed(spark):
    expected = {
        ("1/5/2019", "13:08"): datetime(2019, 1, 5, 13, 8),
        ("02/29/2020", "00:00"): datetime(2020, 2, 29),
        ("3/10/2019", "02:30"): datetime(2019, 3, 10, 2, 30),
        ("1/1/0001", "23:59"): datetime(1, 1, 1, 23, 59),
        ("2/29/2019", "13:08"): None,
        ("13/5/2019", "13:08"): None,
        ("1/5/19", "13:08"): None,
        ("1/5/2019\n", "13:08"): None,
        ("１/5/2019", "13:08"): None,
        ("1/5/2019", "9:08"): None,
        ("1/5/2019", "24:00"): None,
        ("1/5/2019", "13:08:00"): None,
        ("1/5/2019", None): None,
    }
    df = literal_rows(
        spark, {"sale_date": "string", "sale_time": "string"}, list(expected)
    )
    parsed = collect_sorted_rows(df.withColumn("dt", parse_sale_timestamp()))
    assert {(day, time): dt for day, time, dt in parsed} == expected


def test_utc_date_parts_handle_pre_epoch_timestamps(spark):
    df = literal_rows(spark, {"dt": "timestamp"}, [("1969-12-31T23:59:59.5Z",)])
    result_df = df.select(
        date_key(utc_day()), utc_hour(), time_bucket_start("dt", 3600)
    )
    assert collect_sorted_rows(result_df) == [
        (19691231, 23, datetime(1969, 12, 31, 23))
    ]


def test_decimal_parsing_rounds_half_away_from_zero_and_overflows_to_null(spark):
    expected = {
        "9.15": Decimal("9.2"),
        "-9.15": Decimal("-9.2"),
        "+.5": Decimal("0.5"),
        "7.": Decimal("7.0"),
        **dict.fromkeys(["99.95", " 7", "7 pcs", ".", ""]),
    }
    assert (
        evaluate(spark, parse_strict_number("text", "decimal(3,1)"), expected)
        == expected
    )


def test_integer_parsing_rejects_decimals_whitespace_and_overflow(spark):
    expected = {"+7": 7, "-007": -7, **dict.fromkeys(["7.0", "7 ", "2147483648"])}
    assert evaluate(spark, parse_strict_number("text", "int"), expected) == expected


def test_csv_field_count_ignores_quoted_commas(spark):
    expected = {"": 1, "a,b": 2, '"a,b",c': 2, 'a,"b,c': 2, '"a""b,",ü,': 3}
    assert evaluate(spark, count_csv_fields("text"), expected) == expected


def test_period_arithmetic():
    assert TRADING_PERIOD.day_count == 89
    assert TRADING_PERIOD.month_starts() == [
        date(2019, month, 1) for month in (1, 2, 3)
    ]
    assert TRADING_PERIOD.split_off(14)[1] == Period(
        date(2019, 3, 17), date(2019, 3, 30)
    )
