"""Daily demand forecast per product from a year of sales, weekdays and festivals.

A day's demand for a product is its base rate times two factors that all products share: one
for the weekday, and one for the eight days up to a festival's start. Both are measured on
whole days of the history: weekdays on days without a festival, the festival factor on festivals
whose eight days all lie in the history. The base rate divides a product's units by the
days of the history, each weighed with its factors, so units sold at a festival don't raise
the rate of ordinary days. Most products sell rarely, and a year of sales tells their
rate better than the last weeks do.

Sales are reduced to units per product and day once; everything else comes from that table and
from a calendar of at most ``history_days + horizon_days`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.analysis import attach_scalars

HISTORY_DAYS = 364
HORIZON_DAYS = 28
#: A festival raises demand from so many days before its start up to the start itself.
FESTIVAL_DAYS_BEFORE = 7


def daily_units(fact_sales: DataFrame) -> DataFrame:
    """Units per product and day."""
    known = fact_sales.where(F.col("quantity").isNotNull())
    return known.groupBy("product_id", "sale_date").agg(F.sum("quantity").cast("double").alias("units"))


def day_factors(daily: DataFrame, festivals: DataFrame, bounds: DataFrame, horizon_days: int) -> DataFrame:
    """Every day of history and horizon with its weekday and festival factor (``is_past``: in the history).

    ``bounds`` is one row with the ``first`` and ``last`` day of the history.
    """
    ahead = F.date_add("last", horizon_days)
    days = bounds.where("first is not null").select("first", "last", F.explode(F.sequence("first", ahead)).alias("day"))
    starts = festivals.where(F.col("start_date").isNotNull())
    window = F.sequence(F.date_sub("start_date", FESTIVAL_DAYS_BEFORE), "start_date")
    near = starts.select("start_date", F.explode(window).alias("day")).groupBy("day").agg(F.max("start_date").alias("_start"))
    sold = daily.groupBy(F.col("sale_date").alias("day")).agg(F.sum("units").alias("_units"))
    table = days.join(sold, "day", "left").join(near, "day", "left").select(
        "day", (F.col("day") <= F.col("last")).alias("is_past"), F.coalesce("_units", F.lit(0.0)).alias("_units"),
        F.col("_start").isNotNull().alias("_near"),
        ((F.date_sub("_start", FESTIVAL_DAYS_BEFORE) >= F.col("first")) & (F.col("_start") <= F.col("last"))).alias("_whole"),
    )
    everything = Window.partitionBy(F.lit(0))
    ordinary = F.when(F.col("is_past") & ~F.col("_near"), F.col("_units"))
    share = lambda part, of: F.when((of > 0) & (part > 0), part / of).otherwise(1.0)
    usual = F.avg(ordinary).over(everything)
    table = table.withColumn("_usual", usual).withColumn(
        "weekday_factor", share(F.avg(ordinary).over(Window.partitionBy(F.weekday("day"))), F.col("_usual"))
    )
    raised = F.avg(F.when(F.col("is_past") & F.col("_whole"), F.col("_units") / F.col("weekday_factor"))).over(everything)
    lift = F.when(F.col("_near"), share(raised, F.col("_usual"))).otherwise(1.0)
    return table.select("day", "is_past", "weekday_factor", lift.alias("festival_factor"))


def forecast_daily(
    daily: DataFrame,
    products: DataFrame,
    festivals: DataFrame,
    as_of: dt.date | None = None,
    history_days: int = HISTORY_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """The forecast from units per product and day (see :func:`daily_units`).

    One row per product of the master and day of the ``horizon_days`` after ``as_of``, which is
    the last day with a sale if it isn't given; later sales are not looked at. Without any sale
    there is no forecast.
    """
    if as_of is not None:
        daily = daily.where(F.col("sale_date") <= F.lit(as_of))
    last = F.max("sale_date") if as_of is None else F.when(F.count("sale_date") > 0, F.lit(as_of))
    bounds = daily.agg(F.greatest(F.min("sale_date"), F.date_sub(last, history_days - 1)).alias("first"), last.alias("last"))
    factor = F.col("weekday_factor") * F.col("festival_factor")
    ahead = F.when(~F.col("is_past"), F.struct(F.col("day").alias("forecast_date"), "weekday_factor", "festival_factor"))
    plan = day_factors(daily, festivals, bounds, horizon_days).agg(
        F.sum(F.when(F.col("is_past"), factor)).alias("weight"), F.sort_array(F.collect_list(ahead)).alias("ahead")
    )
    history = attach_scalars(daily, bounds).where(F.col("sale_date") >= F.col("first"))
    sold = history.groupBy("product_id").agg(F.sum("units").alias("units"))
    base = products.where(F.col("product_id").isNotNull()).select("product_id").join(sold, "product_id", "left")
    rate = F.coalesce("units", F.lit(0.0)) / F.col("weight")
    out = attach_scalars(base, plan).select("product_id", rate.alias("base_daily_units"), F.inline("ahead"))
    return out.select(
        "product_id", "forecast_date", (F.col("base_daily_units") * factor).alias("forecast_units"),
        "base_daily_units", "weekday_factor", "festival_factor",
    )


def demand_forecast(fact_sales: DataFrame, products: DataFrame, festivals: DataFrame, **settings) -> DataFrame:
    """:func:`forecast_daily` straight from sales."""
    return forecast_daily(daily_units(fact_sales), products, festivals, **settings)
