"""The Spark parsers against a plain-Python statement of the same rules, on random text."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from shopledger.functions.parsing import parse_date, parse_money, parse_whole

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?")


def money_by_hand(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMERAL.fullmatch(t):
        return None
    try:
        value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


def whole_by_hand(text):
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def date_by_hand(text):
    if not ISO.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _random_numbers(rng, n):
    pieces = ["1", "2", "0", "9", "5", ".", "e", "E", "-", "+", " ", "a", ",", "00", "125", "99.995", "1e3", "Rs", "\n", "\r"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(n)]


def _random_dates(rng, n):
    out = []
    for _ in range(n):
        y, m, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        base = f"{y:04d}-{m:02d}-{d:02d}"
        suffix = rng.choice(["", " 10:15:00", "T23:59:59", " 24:00:00", "x", " 1:2:3", "\n", "\r\n"])
        form = rng.choice([base + suffix, f"{d:02d}/{m:02d}/{y}", base.replace("-", ""), " " + base])
        out.append(form)
    return out


def test_money_and_whole_numbers_agree_with_python(spark):
    rng = random.Random(11)
    # Made-up text: random mixes of digits, signs, separators, letters and spaces.
    values = _random_numbers(rng, 3000)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_money(F.col("v")).alias("m"), parse_whole(F.col("v")).alias("w")).collect()
    for r in rows:
        assert r.m == money_by_hand(r.v), r.v
        assert r.w == whole_by_hand(r.v), r.v


def test_dates_agree_with_python(spark):
    rng = random.Random(12)
    values = _random_dates(rng, 3000)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", parse_date(F.col("v")).alias("d"), parse_date("v").alias("d2")).collect():
        assert r.d == date_by_hand(r.v), r.v
        assert r.d2 == r.d
