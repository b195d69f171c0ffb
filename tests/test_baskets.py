"""Products bought together, on rows made up for the test."""

import datetime as dt

import pytest

from shopledger.operators.baskets import basket_products, products_bought_together


def test_pairs_and_lift(spark):
    one, two = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [
        ("c1", one, "tea"), ("c1", one, "tea"), ("c1", one, "milk"), ("c1", one, "Tea"),
        ("c1", two, "milk"), ("c2", one, "tea"), ("c2", one, "milk"), ("c3", one, "rice"),
        (None, one, "rice"), (None, one, "tea"),
    ]
    sales = spark.createDataFrame(rows, "customer_id string, sale_date date, product_id string")
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in products_bought_together(basket_products(sales)).collect()}
    assert got == {
        ("milk", "tea"): (2, 3, 2, pytest.approx(2 * 4 / 6)),
        ("Tea", "milk"): (1, 1, 3, pytest.approx(4 / 3)),
        ("Tea", "tea"): (1, 1, 2, pytest.approx(2)),
    }
    assert products_bought_together(basket_products(sales.limit(0))).count() == 0


def test_hot_customer_with_many_products(spark):
    lines = spark.range(300).selectExpr("'c' as customer_id", "date'2025-01-01' as sale_date", "cast(id as string) as product_id")
    pairs = products_bought_together(basket_products(lines.union(lines)))
    assert pairs.count() == 300 * 299 // 2 == pairs.where("baskets = 1 and lift = 1").count()
