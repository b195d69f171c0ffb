"""The stock ledger and first-in-first-out costs against plain loops over single units' ranges."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shopledger.operators.stock import fifo_sales_profit, stock_ledger

SALES = "sale_id string, sale_date date, product_id string, quantity decimal(18,3), revenue decimal(18,2)"
PURCHASES = "purchase_id string, purchase_date date, product_id string, quantity decimal(18,3), unit_cost decimal(18,2)"


def made_up(spark):
    import datetime as dt

    r = random.Random(7)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(r.randint(0, 20))
    units = lambda: r.choice([None, Decimal(r.randint(0, 9)), Decimal(r.randint(1, 9000)) / 1000])
    product = lambda: r.choice(["HOT"] * 6 + ["B", "C", "D", "E"])
    sales = [(f"s{i}", day(), product(), units(), r.choice([None, Decimal(r.randint(1, 99))] + [Decimal(9)] * 5)) for i in range(500)]
    bought = [(f"p{i}", day(), r.choice(["HOT"] * 6 + ["B", "C", "F"]), units(), r.choice([None] + [Decimal(r.randint(1, 900)) / 100] * 6)) for i in range(400)]
    return sales, bought, spark.createDataFrame(sales, SALES), spark.createDataFrame(bought, PURCHASES)


def cost_by_looping(sales, bought):
    stock = defaultdict(list)
    for _, _, product, quantity, cost in sorted(bought, key=lambda b: (b[1], b[0])):
        stock[product].append([quantity or Decimal(0), cost])
    out = {}
    for sale, _, product, quantity, revenue in sorted(sales, key=lambda s: (s[1], s[0])):
        left, spent, uncosted = quantity or Decimal(0), Decimal(0), Decimal(0)
        while left:
            if not stock[product]:
                uncosted, left = uncosted + left, Decimal(0)
                break
            lot = stock[product][0]
            taken = min(left, lot[0])
            spent, uncosted = (spent + taken * lot[1], uncosted) if lot[1] is not None else (spent, uncosted + taken)
            left, lot[0] = left - taken, lot[0] - taken
            if not lot[0]:
                stock[product].pop(0)
        known = quantity is not None and revenue is not None and not uncosted
        out[sale] = (spent, uncosted, revenue - spent if known else None)
    return out


@pytest.mark.parametrize("chunk_rows", [200_000, 25])
def test_units_cost_what_they_were_bought_for(spark, chunk_rows):
    sales, bought, s, p = made_up(spark)
    got = {r.sale_id: (r.fifo_cost, r.uncosted_units, r.fifo_profit) for r in fifo_sales_profit(s, p, chunk_rows).collect()}
    assert got == cost_by_looping(sales, bought)


def test_ledger_follows_balance_and_shortage(spark):
    sales, bought, s, p = made_up(spark)
    moves = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for side, rows in ((0, bought), (1, sales)):
        for _, day, product, quantity, _ in rows:
            moves[product, day][side] += quantity or 0
    want, balance, since = [], defaultdict(Decimal), {}
    for (product, day), (units_in, units_out) in sorted(moves.items()):
        balance[product] += units_in - units_out
        since[product] = None if balance[product] > 0 else since.get(product) or day
        want.append((product, day, units_in, units_out, balance[product], since[product]))
    assert sorted(map(tuple, stock_ledger(s, p).collect())) == want


def test_no_sales_or_purchases(spark):
    _, _, s, p = made_up(spark)
    none = fifo_sales_profit(s, p.limit(0)).collect()
    assert len(none) == 500 and all(r.fifo_cost == 0 for r in none)
    assert fifo_sales_profit(s.limit(0), p).count() == 0
