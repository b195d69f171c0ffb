"""Calendar expressions shared by the warehouse and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """The integer key ``yyyymmdd`` of a date (2026-01-05 -> 20260105)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def monday_week_label(c: Column | str) -> Column:
    """``yyyy-WW`` where weeks start on Monday and days before the first Monday are week 00.

    ``weekday`` is 0 for Monday, so ``(day_of_year + 6 - weekday) div 7`` counts the Mondays
    on or before the date within its year.
    """
    d = _col(c)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(c), "yyyy-MM")
