import datetime as dt
from decimal import Decimal

from shopledger.operators import analysis, reports


def _totals(spark, rows):
    return spark.createDataFrame(rows, "product_id string, units_purchased decimal(28,3), units_sold decimal(28,3)")


def _products(spark, rows):
    return spark.createDataFrame(rows, "product_id string, product_name string, category string, reorder_level bigint")


def test_inventory_thresholds_and_status_order(spark):
    # (bought, sold, reorder level) -> stock, cover and status, with 10 sales days.
    cases = [
        ("a", 5, 10, 0, 0, 0.0, "CRITICAL"),
        ("b", 13, 10, 0, 3, 3.0, "CRITICAL"),
        ("c", 17, 10, 20, 7, 7.0, "LOW"),
        ("d", 18, 10, 8, 8, 8.0, "REORDER"),
        ("e", 18, 10, 7, 8, 8.0, "HEALTHY"),
        ("f", 0, 0, 0, 0, 9999.0, "REORDER"),
        ("g", 50, 0, 10, 50, 9999.0, "HEALTHY"),
        ("h", 0, 0, None, 0, 9999.0, "REORDER"),
    ]
    products = _products(spark, [(c[0], c[0].upper(), "x", c[3]) for c in cases])
    totals = _totals(spark, [(c[0], Decimal(c[1]), Decimal(c[2])) for c in cases])
    span = spark.createDataFrame([(10,)], "sales_days int")
    got = {r.product_id: r for r in analysis.inventory_from_totals(products, totals, span).collect()}
    for pid, _, _, _, stock, cover, status in cases:
        assert got[pid].current_stock_estimate == Decimal(stock)
        assert got[pid].estimated_days_remaining == cover
        assert got[pid].stock_status == status
    assert got["h"].reorder_level == 0


def test_inventory_cover_is_computed_in_double_order(spark):
    products = _products(spark, [("p", "P", "x", 0)])
    totals = _totals(spark, [("p", Decimal(34), Decimal(17))])
    span = spark.createDataFrame([(7,)], "sales_days int")
    row = analysis.inventory_from_totals(products, totals, span).collect()[0]
    assert row.estimated_days_remaining == 17 / (17 / 7)
    assert row.stock_status == "HEALTHY"


def _facts(spark, rows):
    return spark.createDataFrame(
        rows, "sale_id string, sale_date date, product_id string, quantity decimal(18,3), revenue decimal(18,2), "
        "payment_method string",
    )


def _payments(spark, rows):
    return spark.createDataFrame(rows, "transaction_date date, amount decimal(18,2)")


def test_reconciliation_tolerance_sides_and_credit(spark):
    d = dt.date
    sales = _facts(spark, [
        ("1", d(2025, 1, 1), "a", Decimal(1), Decimal("100"), "CASH"),
        ("2", d(2025, 1, 2), "a", Decimal(1), Decimal("100"), None),
        ("3", d(2025, 1, 4), "a", Decimal(1), Decimal("70"), "CREDIT"),
        ("4", d(2025, 1, 5), "a", Decimal(1), Decimal("10"), " CREDIT"),
    ])
    pays = _payments(spark, [(d(2025, 1, 1), Decimal("99")), (d(2025, 1, 2), Decimal("98.99")),
                             (d(2025, 1, 3), Decimal("25"))])
    got = {r.date: r for r in analysis.payment_reconciliation(sales, pays).collect()}
    assert set(got) == {d(2025, 1, 1), d(2025, 1, 2), d(2025, 1, 3), d(2025, 1, 5)}
    assert got[d(2025, 1, 1)].status == "RECONCILED"
    assert got[d(2025, 1, 2)].status == "MISMATCH"
    assert got[d(2025, 1, 3)].difference == Decimal("-25.00") and got[d(2025, 1, 3)].sales_total == Decimal("0.00")
    assert got[d(2025, 1, 5)].sales_total == Decimal("10.00")


def _festivals(spark, rows):
    return spark.createDataFrame(rows, "festival_id string, festival_name string, start_date date, end_date date")


def test_festival_windows_are_eight_against_seven_days(spark):
    start = dt.date(2025, 6, 20)
    sales = _facts(spark, [
        (str(i), start + dt.timedelta(days=i), "a", Decimal(1), Decimal(1), "CASH") for i in range(-15, 2)
    ])
    products = spark.createDataFrame([("a",), ("b",)], "product_id string")
    fest = _festivals(spark, [("F1", "Fair", start, start), (None, "No id", start, start), ("F2", "Undated", None, None)])
    rows = analysis.festival_demand(fest, products, sales).collect()
    got = {(r.festival_id, r.product_id): r for r in rows}
    assert len(rows) == 6
    a = got[("F1", "a")]
    assert (a.baseline_units, a.festival_window_units, a.demand_change_pct) == (Decimal(7), Decimal(8), 14.29)
    assert got[(None, "a")].demand_change_pct == 14.29
    b = got[("F1", "b")]
    assert (b.baseline_units, b.festival_window_units, b.demand_change_pct) == (Decimal(0), Decimal(0), None)
    assert got[("F2", "a")].baseline_units == Decimal(0)


def test_festival_rounding_ties_to_even_and_edges(spark):
    start = dt.date(2025, 6, 20)

    def units(pid, base, window):
        return [
            (f"{pid}b", start - dt.timedelta(days=10), pid, Decimal(base), Decimal(1), "CASH"),
            (f"{pid}w", start - dt.timedelta(days=2), pid, Decimal(window), Decimal(1), "CASH"),
        ]

    sales = _facts(spark, units("x", 32, 33) + units("y", 0, 5) + units("z", 5, 0))
    products = spark.createDataFrame([("x",), ("y",), ("z",)], "product_id string")
    fest = _festivals(spark, [("F1", "Fair", start, start)])
    got = {r.product_id: r.demand_change_pct for r in analysis.festival_demand(fest, products, sales).collect()}
    assert got == {"x": 3.12, "y": None, "z": -100.0}


def test_reports_ties_nulls_and_aging(spark):
    d = dt.date
    recon = spark.createDataFrame(
        [(d(2025, 1, i), Decimal(0), Decimal(20), Decimal(-20), "MISMATCH") for i in range(20, 0, -1)],
        "date date, sales_total decimal(28,2), payment_total decimal(28,2), difference decimal(29,2), status string",
    )
    top = [r.date.day for r in reports.largest_differences(recon).collect()]
    assert top == list(range(1, 16))
    credit = spark.createDataFrame(
        [("C1", d(2027, 2, 1), Decimal("5.00")), ("C1", d(2026, 12, 1), Decimal("5.00")), ("C2", d(2026, 1, 1), Decimal("0.00"))],
        "customer_id string, credit_date date, outstanding_amount decimal(19,2)",
    )
    aging = reports.credit_aging(credit, "2026-12-31").collect()
    assert [(r.customer_id, r.outstanding, r.max_days) for r in aging] == [("C1", Decimal("10.00"), 30)]


def test_weekly_null_revenue_stays_null_but_daily_is_zero(spark):
    facts = spark.createDataFrame(
        [("1", dt.date(2026, 1, 1), None, None)],
        "sale_id string, sale_date date, revenue decimal(18,2), gross_profit decimal(28,5)",
    )
    weekly = reports.weekly_revenue_profit(facts).collect()[0]
    assert weekly.year_week == "2026-00" and weekly.revenue is None
    assert reports.daily_revenue(facts).collect()[0].revenue == Decimal("0.00")
