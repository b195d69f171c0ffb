"""Payments of unknown sales against a plain loop, and months whose sales land late (values are made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

from shopledger.operators.consistency import unclaimed_payments
from shopledger.operators.restatement import monthly_revenue_restatement


def test_likely_sales_by_looping(spark):
    r = random.Random(11)
    day = lambda: dt.date(2025, 4, r.randint(1, 3))
    amount = lambda: r.choice([None] + [Decimal(r.randint(900, 1600)) / 100] * 9 + [Decimal(10)] * 5)
    sales = [(f"s{i:03}", day(), amount(), r.choice(["CASH", "UPI", "CREDIT", None])) for i in range(200)]
    paid = [(f"t{i:03}", r.choice(["s%03d" % r.randint(0, 199), f"x{i}", f"x{i}"]), day(), amount(), r.choice(["SUCCESS", "SUCCESS", "FAILED"])) for i in range(250)]
    known, good = {s[0] for s in sales}, [p for p in paid if p[4] == "SUCCESS"]
    settled = {p[1] for p in good}
    unpaid = [s for s in sales if s[0] not in settled and s[2] is not None and s[3] != "CREDIT"]
    want = {}
    for t, sale, on, a, _ in good:
        if sale not in known:
            near = sorted((abs(s[2] - a), s[0]) for s in unpaid if a is not None and s[1] == on and abs(s[2] - a) <= 1)
            want[t] = (len(near), near[0][1] if near else None)
    likely = [sale for _, sale in want.values() if sale]
    assert len(likely) > len(set(likely)) > 5
    got = unclaimed_payments(
        spark.createDataFrame(sales, "sale_id string, sale_date date, sales_amount decimal(18,2), payment_method string"),
        spark.createDataFrame(paid, "transaction_id string, sale_id string, transaction_date date, amount decimal(18,2), status string"),
    ).collect()
    assert {g.transaction_id: (g.candidates, g.likely_sale_id, g.claims) for g in got} == {
        t: (n, sale, likely.count(sale) if sale else 0) for t, (n, sale) in want.items()
    }


def test_late_line_moves_a_sale_to_another_month(spark):
    jan, feb = dt.date(2025, 1, 9), dt.date(2025, 2, 9)
    at = lambda month: dt.datetime(2025, month, 28, 12)
    rows = [
        ("a", jan, Decimal(5), 10, False, at(1)), ("a", feb, Decimal(7), 2, False, at(3)), ("a", jan, Decimal(9), 11, False, at(2)),
        ("b", jan, None, 3, False, at(2)), ("b", jan, None, 3, False, at(2)), (None, jan, Decimal(1), 1, True, at(4)),
    ]
    lines = spark.createDataFrame(rows, "sale_id string, sale_date date, sales_amount decimal(18,2), line_no long, is_invalid boolean, received_at timestamp")
    got = {(r.sale_month, r.known_at.month): (r.sales, r.revenue) for r in monthly_revenue_restatement(lines).collect()}
    assert got == {
        ("2025-01", 1): (1, 5), ("2025-01", 2): (2, 5), ("2025-01", 3): (1, 0), ("2025-01", 4): (1, 0),
        ("2025-02", 2): (0, 0), ("2025-02", 3): (1, 7), ("2025-02", 4): (1, 7),
    }
    assert monthly_revenue_restatement(lines.limit(0)).count() == 0
