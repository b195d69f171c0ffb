"""Streaming jobs over several landing files: late rows, corrected copies, re-deliveries, restarts."""

import os

from pyspark.sql import functions as F
from rows import landed
from sqlcheck import compare

from shopledger.operators import cleaning, reports, star
from shopledger.plans import queries as q
from shopledger.sources.feeds import CREDIT, SALES
from shopledger.streaming import jobs, runs
from shopledger.streaming.jobs import StreamFolders

# Made-up till lines in landing order, split over three deliveries.
DELIVERIES = [
    [
        ("S1", "2025-03-01", "A", "C1", "2", "0", "30", "CASH"),
        ("S2", "2025-03-01", "A", None, "1", "0", "15", "UPI"),
        ("S2", "2025-03-01", "A", None, "1", "0", "16", "UPI"),        # corrected copy in the same delivery
        ("S3", "2025-03-01", "B", None, "0", "0", "15", "CASH"),       # invalid
    ],
    [
        ("S3", "2025-03-02", "B", None, "1", "0", "15", "CASH"),       # first valid line of S3
        ("S1", "2025-03-01", "A", "C1", "5", "0", "75", "CASH"),       # later copy of a stored sale
        ("S4", "2025-01-15", "A", None, "1", "0", "20", "CREDIT"),     # lands weeks late
    ],
    [
        ("S5", "2025-01-15", "B", None, "3", "0", "45", None),         # late line for an old day
        ("S4", "2025-01-15", "A", None, "9", "0", "99", "CREDIT"),     # later copy
        ("S6", "NA", "A", None, "1", "0", "10", "CASH"),               # invalid
    ],
]


def _land(spark, folder, index):
    start = 1 + sum(len(d) for d in DELIVERIES[:index])
    df = landed(spark, SALES, DELIVERIES[index], start_line=start)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"delivery={index:03d}"))


def _all_rows(spark):
    return landed(spark, SALES, [r for d in DELIVERIES for r in d])


def test_stream_clean_and_daily_revenue_resume_across_deliveries(spark, scratch):
    landing = os.path.join(scratch, "landing")
    folders = StreamFolders(os.path.join(scratch, "job"))
    _land(spark, landing, 0)
    runs.run_first_rows(spark, landing, SALES, folders, with_counts=True, max_files_per_trigger=1)
    runs.run_daily_revenue(spark, folders)
    _land(spark, landing, 1)
    _land(spark, landing, 2)
    # A restart with the same folders picks up only the new deliveries, one per batch.
    runs.run_first_rows(spark, landing, SALES, folders, with_counts=True, max_files_per_trigger=1)
    got_daily = runs.run_daily_revenue(spark, folders)
    # A rerun with nothing new changes nothing.
    runs.run_first_rows(spark, landing, SALES, folders, with_counts=True, max_files_per_trigger=1)

    expected_clean = cleaning.clean_sales(_all_rows(spark)).select(*SALES.column_names)
    got_clean = jobs.stored_clean(spark, folders, SALES)
    assert compare(got_clean.collect(), expected_clean.collect()) == []
    s2 = got_clean.where("sale_id = 'S2'").collect()[0]
    assert str(s2.sales_amount) == "15.00"

    no_products = spark.createDataFrame([], "product_id string, cost_price decimal(18,2), category string")
    facts = star.fact_sales(cleaning.clean_sales(_all_rows(spark)), no_products)
    expected_daily = reports.daily_revenue(facts)
    assert compare(got_daily.collect(), expected_daily.collect()) == []

    quality = jobs.stored_quality(spark, folders, (SALES,)).collect()[0]
    assert (quality.input_rows, quality.invalid_rows, quality.output_rows, quality.duplicates_removed) == (10, 2, 5, 3)


def test_stream_queries_match_batch_on_landed_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    from shopledger.plans import queries as q

    pairs = [
        (runs.payments_stream_clean, q.clean_payments),
        (runs.reconciliation_stream, q.payment_reconciliation),
        (runs.inventory_stream_update, q.inventory_snapshot),
        (runs.outstanding_credit_stream, q.outstanding_by_customer),
        (runs.quality_counts_stream, None),
    ]
    for stream_fn, batch_fn in pairs:
        got = stream_fn(spark, source).collect()
        if batch_fn is None:
            want = [r for r in q.quality_report(spark, source).collect() if r.dataset in ("sales", "payments", "purchases", "credit")]
        else:
            want = batch_fn(spark, source).collect()
        assert compare(got, want) == [], stream_fn.__name__


def test_credit_stream_keeps_first_valid_line(spark, scratch):
    landing = os.path.join(scratch, "credit")
    rows = [
        ("CR1", "C1", "2025-03-01", None, "100", "20"),
        ("CR1", "C1", "2025-03-01", None, "100", "100"),
        ("CR2", "C2", "2025-03-01", None, "50", None),
    ]
    landed(spark, CREDIT, rows).write.parquet(landing)
    folders = StreamFolders(os.path.join(scratch, "job"))
    runs.run_first_rows(spark, landing, CREDIT, folders)
    got = {r.customer_id: str(r.outstanding) for r in runs.run_outstanding(spark, folders).collect()}
    assert got == {"C1": "80.00", "C2": "50.00"}


def test_many_files_in_any_order_give_the_batch_result(spark, data_root, scratch, monkeypatch):
    """One file at a time, small lines last, from a table stored as a folder of part files."""
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    source = os.path.join(data_root, "sf0.001")
    landed = spark.read.parquet(f"{source}/shop_sales.parquet")
    table = f"{scratch}/shop_sales.parquet"
    for part in (2, 0, 1):
        landed.where(F.pmod(F.xxhash64("line_no"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(table)
    folders = StreamFolders(f"{scratch}/job")
    for _ in range(2):
        runs.run_first_rows(spark, table, SALES, folders, max_files_per_trigger=1)
        revenue = runs.run_daily_revenue(spark, folders)
    got = jobs.stored_clean(spark, folders, SALES)
    want = q.clean_sales(spark, source)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))
    assert sorted(map(tuple, revenue.collect())) == sorted(map(tuple, q.daily_revenue(spark, source).collect()))


def test_earlier_lines_that_land_later_move_their_amounts(spark, scratch, monkeypatch):
    """Deliveries from last to first: each sale's row is replaced, even where it moves to another day."""
    monkeypatch.setattr(jobs, "MERGE_EVERY", 2)
    landing, folders = f"{scratch}/landing", StreamFolders(f"{scratch}/job")
    for index in (2, 1, 0):
        _land(spark, landing, index)
        runs.run_first_rows(spark, landing, SALES, folders)
        daily = runs.run_daily_revenue(spark, folders)
    clean = cleaning.clean_sales(_all_rows(spark))
    assert spark.read.parquet(folders.clean(SALES)).where("change = -1").count() == 2
    assert compare(jobs.stored_clean(spark, folders, SALES).collect(), clean.select(*SALES.column_names).collect()) == []
    assert compare(daily.collect(), reports.daily_revenue(star.sales_lines(clean)).collect()) == []


def test_nothing_landed_yet_gives_empty_tables(spark, scratch):
    landed(spark, CREDIT, []).write.parquet(f"{scratch}/credit")
    folders = StreamFolders(f"{scratch}/job")
    runs.run_first_rows(spark, f"{scratch}/credit", CREDIT, folders, with_counts=True)
    assert runs.run_outstanding(spark, folders).count() == 0
    assert jobs.stored_clean(spark, folders, CREDIT).count() == 0
    assert jobs.stored_quality(spark, folders, (CREDIT,)).first().input_rows == 0
