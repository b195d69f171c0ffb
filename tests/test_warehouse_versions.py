"""Publishing and loading by version: readers never see half a change, and stopped runs can be repeated."""

import datetime as dt
import random
import threading
from decimal import Decimal

import pytest
from rows import landed

from shopledger.plans import dashboard, jobs, warehouse_load
from shopledger.plans import queries as q
from shopledger.plans.warehouse import WAREHOUSE_TABLES, Shop
from shopledger.session import TABLES_AT_ONCE, at_once
from shopledger.sources import versions
from shopledger.sources.feeds import CREDIT, CUSTOMERS, FESTIVALS, PAYMENTS, PRODUCTS, PURCHASES, SALES, SUPPLIERS
from shopledger.sources.versions import MissingTableError, current_version, read_current, read_version

TRANSACTIONS = (SALES, PAYMENTS, PURCHASES, CREDIT)


def masters(spark):
    return {
        PRODUCTS.table: landed(spark, PRODUCTS, [("A", "Rice", "Food", "10", "12", "5"), ("B", "Soap", "Home", "3", "5", "5")]),
        CUSTOMERS.table: landed(spark, CUSTOMERS, [("C1", "Made-up name", None, "Regular")]),
        SUPPLIERS.table: landed(spark, SUPPLIERS, [("U1", "Made-up supplier")]),
        FESTIVALS.table: landed(spark, FESTIVALS, [("F1", "Fair", "2025-03-08", "2025-03-09")]),
    }


def made_up_rows(seed):
    """Landed rows of each transaction feed; ids repeat with other contents, and some are invalid."""
    r = random.Random(seed)
    day = lambda: f"2025-03-{r.randint(1, 12):02d}"
    out = {f.table: [] for f in TRANSACTIONS}
    for _ in range(60):
        out[SALES.table].append((f"S{r.randint(0, 30)}", day(), r.choice("AB"), "C1", str(r.randint(0, 4)), "0", str(r.randint(1, 50)), r.choice(["CASH", "CREDIT"])))
        out[PAYMENTS.table].append((f"T{r.randint(0, 30)}", f"S{r.randint(0, 30)}", day(), str(r.randint(1, 50)), "SUCCESS"))
        out[PURCHASES.table].append((f"O{r.randint(0, 30)}", day(), "U1", r.choice("AB"), str(r.randint(1, 9)), r.choice(["4", None]), "1"))
        out[CREDIT.table].append((f"K{r.randint(0, 30)}", "C1", day(), None, str(r.randint(1, 50)), "1"))
    return out


def numbered(spark, rows, lines):
    """The given lines (from 1) of every feed, as one landed batch."""
    return {
        f.table: landed(spark, f, rows[f.table]).where(f"line_no in ({', '.join(map(str, lines))})") for f in TRANSACTIONS
    }


def contents(tables):
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_loads_equal_a_full_build_whatever_order_batches_come_in(spark, scratch, monkeypatch):
    rows = made_up_rows(1)
    batches = [range(20, 41), range(1, 25), range(41, 61)]  # the second holds earlier lines, and some again
    landed_so_far = set()
    for i, lines in enumerate(batches):
        load = lambda: warehouse_load.load_batch(spark, scratch, masters(spark), numbered(spark, rows, lines), f"b{i}")
        if i == 1:  # stopped just before the new version becomes current
            before = contents(read_current(spark, scratch, WAREHOUSE_TABLES))
            with monkeypatch.context() as m:
                m.setattr(warehouse_load, "make_current", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    load()
            assert contents(read_current(spark, scratch, WAREHOUSE_TABLES)) == before
        load()
        landed_so_far |= set(lines)
        whole = Shop({**masters(spark), **numbered(spark, rows, sorted(landed_so_far))})
        got = contents(read_current(spark, scratch, WAREHOUSE_TABLES))
        assert got == contents(whole.warehouse())
    version = current_version(spark, scratch)
    assert version.replaced["fact_sales"] and version.loaded == ["b0", "b1", "b2"]
    again = warehouse_load.load_batch(spark, scratch, masters(spark), numbered(spark, rows, batches[0]), "b0")
    assert again == version == current_version(spark, scratch)


def test_a_stopped_refresh_leaves_the_old_version_whole(spark, scratch, monkeypatch):
    old = Shop({**masters(spark), **numbered(spark, made_up_rows(2), range(1, 30))})
    new = Shop({**masters(spark), **numbered(spark, made_up_rows(3), range(1, 61))})
    first = jobs.publish_warehouse(spark, old, scratch)
    before = contents(read_current(spark, scratch, WAREHOUSE_TABLES))
    written = []

    def stop_after_six(df, root, version, folder, name, replace=True):
        if len(written) == 6:
            raise RuntimeError("stopped")
        written.append(name)
        versions.add_part(df, root, version, folder, name, replace)

    with monkeypatch.context() as m:
        m.setattr(jobs, "add_part", stop_after_six)
        with pytest.raises(RuntimeError):
            jobs.publish_warehouse(spark, new, scratch)
    assert contents(read_current(spark, scratch, WAREHOUSE_TABLES)) == before
    second = jobs.publish_warehouse(spark, new, scratch)
    # a reader that started on the old version can finish on it
    assert contents(read_version(spark, scratch, first, WAREHOUSE_TABLES)) == before
    assert contents(read_current(spark, scratch, WAREHOUSE_TABLES)) == contents(new.warehouse())

    changes = {r.table_name: r for r in warehouse_load.warehouse_changes(spark, (scratch, first), (scratch, second), f"{scratch}/diff").collect()}
    a, b = (read_version(spark, scratch, v, WAREHOUSE_TABLES) for v in (first, second))
    for name in WAREHOUSE_TABLES:
        added, removed = b[name].exceptAll(a[name]).count(), a[name].exceptAll(b[name]).count()
        assert tuple(changes[name])[1:] == (added, removed, b[name].count() - added)
    assert changes["fact_sales"].rows_added and not changes["dim_product"].rows_added


def test_independent_tables_are_stored_side_by_side(spark, scratch, monkeypatch):
    both = threading.Barrier(2)

    def wait_for_the_other(df, root, version, folder, name, replace=True):
        if name in ("fact_sales", "fact_payments", "inventory_snapshot", "festival_demand"):
            both.wait(timeout=60)  # an error if the other table is only begun after this one
        versions.add_part(df, root, version, folder, name, replace)

    monkeypatch.setattr(jobs, "add_part", wait_for_the_other)
    shop = Shop({**masters(spark), **numbered(spark, made_up_rows(4), range(1, 61))})
    jobs.publish_warehouse(spark, shop, scratch)
    assert contents(read_current(spark, scratch, WAREHOUSE_TABLES)) == contents(shop.warehouse())


def test_work_done_at_once_keeps_its_order_and_stops_at_an_error(spark):
    assert at_once(spark, lambda n: spark.range(n).count(), range(9)) == list(range(9))
    begun, failed = [], threading.Event()

    def work(n):
        begun.append(n)
        if n == 0:
            failed.set()
            raise ValueError("made-up failure")
        failed.wait(60)
        threading.Event().wait(0.5)

    with pytest.raises(ValueError, match="made-up failure"):
        at_once(spark, work, range(100))
    assert len(begun) <= 2 * TABLES_AT_ONCE


def test_states_are_compared_after_one_shuffle_of_whole_rows(spark):
    earlier, later = (spark.createDataFrame(rows, "a string, b int") for rows in ([("x", 1), ("x", 1), (None, 2)], [("x", 1), (None, 2), ("y", None)]))
    compared = versions.changed_rows(earlier, later)
    assert sorted(map(tuple, compared.collect()), key=str) == [("x", 1, 2, 1), ("y", None, 0, 1), (None, 2, 1, 1)]
    plan = compared._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")  # nothing is added up before it


def test_dashboard_shows_every_panel_from_stored_tables(spark, scratch, data_root):
    source = f"{data_root}/odd"
    with pytest.raises(MissingTableError, match="fact_sales"):
        dashboard.dashboard_refresh(spark, scratch, q.DEFAULT_AGING_AS_OF)
    jobs.publish_warehouse(spark, Shop.from_dir(spark, source), scratch)
    got = {tuple(r)[:4]: r.value for r in dashboard.dashboard_refresh(spark, scratch, q.DEFAULT_AGING_AS_OF).collect()}
    want = {}
    panels = ("kpi_summary", "daily_revenue", "top_products_units", "inventory_risk", "largest_differences", "credit_aging", "festival_leaders")
    for panel in panels:
        shown = getattr(q, panel)(spark, source)
        numbers = {k for k, v in shown.dtypes if v not in ("string", "date")}
        for position, row in enumerate(shown.collect(), 1):
            values = row.asDict()
            item = " | ".join(str(v) for k, v in values.items() if k not in numbers and v is not None)
            for k in numbers:
                want[panel, position, item, k] = None if values[k] is None else float(values[k])
    assert got == want


def test_dates_and_text_make_up_the_item(spark):
    panel = spark.createDataFrame([(dt.date(2025, 3, 1), None, " x ", Decimal("1.50"), None)], "d date, a string, b string, n decimal(9,2), m double")
    rows = [tuple(r) for r in dashboard.long_panel("p", panel).collect()]
    assert rows == [("p", 1, "2025-03-01 |  x ", "n", 1.5), ("p", 1, "2025-03-01 |  x ", "m", None)]
