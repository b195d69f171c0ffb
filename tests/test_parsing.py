import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.functions.dates import date_key, monday_week_label
from shopledger.functions.parsing import MISSING_TOKENS, null_if_missing, parse_date, parse_money, parse_quantity, parse_whole


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_become_null_and_near_misses_stay(spark):
    values = list(MISSING_TOKENS) + [" NA", "na", "none", "0", None]
    out = _one(spark, null_if_missing, values)
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NA", "na", "none", "0", None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("310", Decimal("310.00")),
        ("27.90", Decimal("27.90")),
        (" 12.5 ", Decimal("12.50")),
        ("1e3", Decimal("1000.00")),
        ("+3", Decimal("3.00")),
        ("-150.00", Decimal("-150.00")),
        ("0.005", Decimal("0.01")),
        ("0.004", Decimal("0.00")),
        (".5", Decimal("0.50")),
        ("5.", Decimal("5.00")),
        ("1,250.00", None),
        ("Rs. 300", None),
        ("abc", None),
        ("two", None),
        ("1..5", None),
        ("5%", None),
        ("inf", None),
        ("NaN", None),
        ("1e400", None),
        ("", None),
        (None, None),
    ],
)
def test_money(spark, text, expected):
    assert _one(spark, parse_money, [text]) == [expected]


def test_quantity_keeps_three_places_and_rounds_half_up(spark):
    assert _one(spark, parse_quantity, ["2.5", "0.25", "2.0005", "1.2344"]) == [
        Decimal("2.500"), Decimal("0.250"), Decimal("2.001"), Decimal("1.234"),
    ]


def test_whole_numbers(spark):
    assert _one(spark, parse_whole, [" 18 ", "-2", "+7", "2.0", "1e3", "abc", "", None]) == [
        18, -2, 7, None, None, None, None, None,
    ]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-01-05", dt.date(2025, 1, 5)),
        ("2025-06-15 18:22:05", dt.date(2025, 6, 15)),
        ("2025-07-07T10:15:00", dt.date(2025, 7, 7)),
        ("2025-02-30", None),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("31/12/2025", None),
        ("20250105", None),
        ("yesterday", None),
        ("2025-06-15 25:00:00", None),
        (" 2025-01-05", None),
        ("", None),
        (None, None),
    ],
)
def test_dates(spark, text, expected):
    assert _one(spark, parse_date, [text]) == [expected]


def test_date_key_and_monday_weeks(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 1, 1),), (dt.date(2026, 1, 5),), (dt.date(2027, 1, 1),), (dt.date(2026, 12, 31),)], "d date"
    )
    rows = df.select(date_key("d"), monday_week_label("d")).collect()
    assert [tuple(r) for r in rows] == [
        (20260101, "2026-00"), (20260105, "2026-01"), (20270101, "2027-00"), (20261231, "2026-52"),
    ]


def test_monday_weeks_match_strftime_for_every_day_of_several_years(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2019-01-01', DATE'2031-12-31')) AS d")
    got = {r[0]: r[1] for r in days.select("d", monday_week_label("d")).collect()}
    for d, label in got.items():
        assert label == d.strftime("%Y-%W")
