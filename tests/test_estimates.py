"""Approximate statistics against exact brute-force answers, and models on made-up data."""

import datetime as dt
import math
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.operators import estimates, forecast, reorder
from shopledger.plans.warehouse import Shop


def test_estimates_within_promised_bounds_on_landed_tables(spark, data_root):
    shop = Shop.from_dir(spark, os.path.join(data_root, "sf0.01"))
    facts = shop.fact_sales
    exact = {
        r.sale_date: r.n
        for r in facts.groupBy("sale_date").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    approx = {r.sale_date: r.approx_customers for r in estimates.approx_distinct_customers_daily(facts).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        tolerance = 2 if n < 40 else 0.05 * n
        assert abs(approx[day] - n) <= tolerance

    total = facts.count()
    shares = {r.product_id: r.n / total for r in facts.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    listed = {r.product_id: r.est_share for r in estimates.frequent_products(facts).collect()}
    for pid, share in shares.items():
        if share > 0.01:
            assert pid in listed
        if share < 0.005:
            assert pid not in listed
    for pid, est in listed.items():
        assert abs(est - shares[pid]) <= 0.001

    enriched = shop.sales_enriched.where(F.col("sales_amount").isNotNull())
    groups = {}
    for r in enriched.select("category", "sales_amount").collect():
        groups.setdefault(r.category, []).append(r.sales_amount)
    for r in estimates.sales_amount_quantiles(shop.sales_enriched).collect():
        values = sorted(groups[r.category])
        n = len(values)
        assert r.sales == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(0.01 * n, 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_forecast_recovers_a_weekday_pattern(spark):
    # Made-up history: 10 units on weekdays, 20 on Saturdays and Sundays, for 20 weeks.
    start = dt.date(2025, 1, 6)
    rows = []
    for i in range(140):
        d = start + dt.timedelta(days=i)
        rows.append((f"s{i}", d, "P1", Decimal(20 if d.weekday() >= 5 else 10)))
    facts = spark.createDataFrame(rows, "sale_id string, sale_date date, product_id string, quantity decimal(18,3)")
    products = spark.createDataFrame([("P1",), ("P2",)], "product_id string")
    festivals = spark.createDataFrame([], "festival_id string, festival_name string, start_date date, end_date date")
    out = forecast.demand_forecast(facts, products, festivals, history_days=56, horizon_days=14).collect()
    p1 = {r.forecast_date: r.forecast_units for r in out if r.product_id == "P1"}
    assert len(p1) == 14
    for d, units in p1.items():
        assert abs(units - (20 if d.weekday() >= 5 else 10)) < 1e-6
    assert all(r.forecast_units == 0 for r in out if r.product_id == "P2")


def test_forecast_beats_a_zero_forecast_on_held_out_weeks(spark, data_root):
    shop = Shop.from_dir(spark, os.path.join(data_root, "sf0.01"))
    facts = shop.fact_sales.where(F.col("quantity").isNotNull())
    last = facts.agg(F.max("sale_date")).first()[0]
    cutoff = last - dt.timedelta(days=28)
    train = facts.where(F.col("sale_date") <= F.lit(cutoff))
    predicted = forecast.demand_forecast(train, shop.products, shop.festivals, horizon_days=28)
    actual = (
        facts.where(F.col("sale_date") > F.lit(cutoff))
        .groupBy("product_id", F.col("sale_date").alias("forecast_date"))
        .agg(F.sum("quantity").cast("double").alias("actual"))
    )
    # Purchases are planned on the units of the whole horizon, so score per-product totals.
    totals = (
        predicted.join(actual, ["product_id", "forecast_date"], "left")
        .fillna(0.0, ["actual"])
        .groupBy("product_id")
        .agg(F.sum("forecast_units").alias("predicted"), F.sum("actual").alias("actual"))
    )
    recent = (
        train.where(F.col("sale_date") > F.lit(cutoff - dt.timedelta(days=28)))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("last_weeks"))
    )
    scored = totals.join(recent, "product_id", "left").fillna(0.0, ["last_weeks"])
    errors = scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("actual"))).alias("zero"),
        F.avg(F.abs(F.col("last_weeks") - F.col("actual"))).alias("repeat"),
    ).first()
    # The model must clearly beat forecasting nothing as well as repeating the last four weeks.
    assert errors.model < errors.zero
    assert errors.model < 0.8 * errors.repeat


def test_festival_sales_raise_only_festival_days(spark):
    # Made-up sales: 10 units a day, 30 in the eight days up to each festival's start.
    first, starts = dt.date(2025, 1, 1), [dt.date(2025, 1, 3), dt.date(2025, 2, 20), dt.date(2025, 5, 4)]
    near = {s - dt.timedelta(days=k) for s in starts for k in range(8)}
    days = [first + dt.timedelta(days=i) for i in range(119)]  # up to April 29th: only one festival is covered whole
    rows = [(f"s{i}", d, "P1", Decimal(30 if d in near else 10)) for i, d in enumerate(days)]
    facts = spark.createDataFrame(rows, "sale_id string, sale_date date, product_id string, quantity decimal(18,3)")
    products = spark.createDataFrame([("P1",)], "product_id string")
    festivals = spark.createDataFrame([(s,) for s in starts], "start_date date")
    for as_of in (None, dt.date(2025, 4, 20)):
        out = forecast.demand_forecast(facts, products, festivals, as_of=as_of, horizon_days=14).collect()
        start = as_of or days[-1]
        assert sorted(r.forecast_date for r in out) == [start + dt.timedelta(days=k) for k in range(1, 15)]
        assert all(abs(r.forecast_units - (30 if r.forecast_date in near else 10)) < 1e-6 for r in out)


def test_orders_go_to_the_cheapest_supplier(spark):
    stock = spark.createDataFrame(
        [("A", Decimal(3), 5), ("B", Decimal(90), 5), ("C", Decimal(0), 2), (None, Decimal(0), 1)],
        "product_id string, current_stock_estimate decimal(28,3), reorder_level bigint",
    )
    expected = spark.createDataFrame([("A", 4.1), ("A", 2.0), ("B", 1.0)], "product_id string, forecast_units double")
    day = dt.date(2025, 3, 1)
    bought = spark.createDataFrame(
        [("p1", day, "A", "U1", Decimal("2.50")), ("p2", day, "A", "U1", Decimal("4.00")), ("p3", day, "A", "U1", None),
         ("p1", day, "A", "U2", Decimal("3.00")), ("p1", day, "A", "U0", None), ("p4", day, "B", "U1", Decimal("1.00")),
         ("p5", day, "C", None, Decimal("1.00"))],
        "purchase_id string, purchase_date date, product_id string, supplier_id string, unit_cost decimal(18,2)",
    )
    got = {(r.product_id, r.supplier_id): (r.recent_unit_cost, r.order_units, r.order_cost) for r in reorder.stock_reorder_plan(stock, expected, bought).collect()}
    assert got == {
        ("A", "U0"): (None, 0, None), ("A", "U1"): (4, 0, 0), ("A", "U2"): (3, 9, 27),
        ("B", "U1"): (1, 0, 0), ("C", None): (None, 2, None),
    }
