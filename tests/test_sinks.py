"""Write-then-read round trips of the sinks, each run twice to prove replacement."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import landed

from shopledger.plans import jobs
from shopledger.plans.incremental import clean_sales_table, load_sales_batch
from shopledger.plans.warehouse import Shop
from shopledger.sources import ingest, sinks
from shopledger.sources.feeds import PRODUCTS, SALES
from shopledger.sources.versions import read_current


def test_csv_report_round_trip_keeps_text_and_nulls(spark, scratch):
    # Made-up product names with a quote, a comma, a line break and surrounding spaces.
    rows = [
        ("P1", '12" pan, steel', Decimal("12.345"), dt.date(2025, 1, 2)),
        ("P2", " pad ", None, None),
        ("P3", "two\nlines", Decimal("0.10"), dt.date(2025, 1, 3)),
        ("P4", None, Decimal("1.00"), dt.date(2025, 1, 4)),
    ]
    df = spark.createDataFrame(rows, "product_id string, name string, amount decimal(28,5), day date")
    for _ in range(2):
        counts = sinks.write_csv_reports(spark, {"items": df}, scratch).collect()
        assert [(r.report, r.row_count) for r in counts] == [("items", 4)]
    back = sorted(sinks.read_csv_report(spark, scratch, "items", df.schema).collect())
    assert [tuple(r) for r in back] == sorted(rows, key=lambda r: r[0])


def test_landed_csv_reads_by_name_with_extra_columns(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('line_no,extra,product_name,product_id,category,cost_price,selling_price,reorder_level\n')
        fh.write('1,x,"12"" pan, steel",P1,Kitchen,NA,12,5\n')
        fh.write('2,y, pad ,P2,Kitchen,3,4,N/A\n')
    df = ingest.read_feed_csv(spark, path, PRODUCTS)
    got = {r.product_id: r for r in df.collect()}
    assert got["P1"].product_name == '12" pan, steel' and got["P1"].cost_price is None
    assert got["P2"].product_name == " pad " and got["P2"].reorder_level is None
    assert got["P1"].extra == "x"


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("P1", 1)], "product_id string, line_no bigint")
    try:
        ingest.conform(df, PRODUCTS)
    except ingest.MissingColumnError as exc:
        assert "product_name" in str(exc)
    else:
        raise AssertionError("a feed without its declared columns must be rejected")


def test_publish_twice_replaces_and_full_run_is_repeatable(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    first = {r.table_name: r.row_count for r in jobs.full_etl_run(spark, source, scratch).collect()}
    second = {r.table_name: r.row_count for r in jobs.full_etl_run(spark, source, scratch).collect()}
    assert first == second and len(first) == 12
    built = {r.table_name: r.row_count for r in jobs.warehouse_build(spark, Shop.from_dir(spark, source), f"{scratch}/built").collect()}
    assert {k: v for k, v in first.items() if k != "data_quality_report"} == built
    fact = read_current(spark, f"{scratch}/warehouse", ["fact_sales"])["fact_sales"]
    assert fact.schema["gross_profit"].dataType.simpleString() == "decimal(28,5)"
    csv_counts = sinks.read_csv_report(spark, f"{scratch}/csv", "inventory_snapshot").count()
    assert csv_counts == first["inventory_snapshot"]


def test_incremental_load_matches_full_clean_and_reruns_are_noops(spark, scratch):
    batches = [
        [("S1", "2025-03-01", "A", None, "1", "0", "10", "CASH"), ("S2", "2025-03-01", "A", None, "0", "0", "5", "UPI")],
        [("S2", "2025-03-02", "A", None, "2", "0", "7", "UPI"), ("S1", "2025-03-02", "A", None, "9", "0", "90", "CASH")],
        [("S3", "2025-03-03", "B", None, "1", "0", "3", None), ("S3", "2025-03-03", "B", None, "1", "0", "4", None)],
    ]
    start = 1
    frames = []
    for b in batches:
        frames.append(landed(spark, SALES, b, start_line=start))
        start += len(b)
    for i, frame in enumerate(frames):
        log = load_sales_batch(spark, scratch, frame, f"b{i}").collect()[0]
        if i == 1:
            assert (log.input_rows, log.invalid_rows, log.added_rows, log.duplicate_rows) == (2, 0, 1, 1)
    again = load_sales_batch(spark, scratch, frames[1], "b1").collect()
    assert len(again) == 1
    got = sorted((r.sale_id, str(r.sales_amount)) for r in clean_sales_table(spark, scratch).collect())
    assert got == [("S1", "10.00"), ("S2", "7.00"), ("S3", "3.00")]


def test_incremental_load_parses_a_batch_once(spark, scratch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(amount):
        parsed.add(1)
        return amount

    # Made-up till lines; the second batch repeats a stored sale.
    for name, ids in (("b1", ("S1", "S2", "S2")), ("b2", ("S2", "S3", "S4"))):
        lines = [(i, "2025-03-01", "A", None, "1", "0", "10", "CASH") for i in ids]
        rows = landed(spark, SALES, lines, start_line=1 if name == "b1" else 4)
        log = load_sales_batch(spark, scratch, rows.withColumn("sales_amount", counted("sales_amount")), name).first()
        assert (log.input_rows, log.added_rows, log.duplicate_rows) == (3, 2, 1)
    assert parsed.value == 6
    assert sorted(r.sale_id for r in clean_sales_table(spark, scratch).collect()) == ["S1", "S2", "S3", "S4"]


@pytest.mark.parametrize("first,second", [("001", "01"), ("2025-03-01", "2025-03-02-late"), ("20250301", "20250302b")])
def test_batch_names_stay_text(spark, scratch, first, second):
    rows = landed(spark, SALES, [(f"S{i}", "2025-03-01", "P1", None, "1", "0", "5", "CASH") for i in range(5)])
    for name in (first, second):
        load_sales_batch(spark, scratch, rows, name).collect()
    assert clean_sales_table(spark, scratch).count() == 5


def test_statements_are_answered_from_the_stored_tables_they_name(spark, scratch):
    # Made-up masters and till lines.
    products = landed(spark, PRODUCTS, [("A", "Rice", "Staples", "10", "12", "5"), ("B", "Soap", "Home", "3", "5", "5")])
    sales = landed(spark, SALES, [
        ("s1", "2025-03-01", "A", None, "2", "0", "24", "CASH"),
        ("s2", "2025-03-01", "B", None, "1", "0", "5", "UPI"),
        ("s3", "2025-03-02", "A", None, "1", "0", "12", "UPI"),
    ])
    shop = Shop({PRODUCTS.table: products, SALES.table: sales})
    jobs.publish_warehouse(spark, shop, scratch, ["dim_product", "fact_sales"])
    profit = "SELECT product_id, sum(gross_profit) AS p FROM fact_sales GROUP BY product_id ORDER BY product_id"
    assert [(r.product_id, r.p) for r in jobs.warehouse_sql(spark, scratch, profit).collect()] == [("A", 6), ("B", 2)]
    names = "SELECT count(*) AS n FROM fact_sales JOIN dim_product USING (product_id) WHERE category = 'Staples'"
    assert jobs.warehouse_sql(spark, scratch, names).first().n == 2
