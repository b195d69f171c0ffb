"""CSV exports without line numbers: rows keep their place in the feed, however files are split."""

import os

import pytest

from shopledger.operators import cleaning
from shopledger.plans.jobs import import_csv_feeds
from shopledger.sources import ingest
from shopledger.sources.feeds import ALL_FEEDS, PRODUCTS, SALES

HEADER = "sale_id,sale_date,product_id,customer_id,quantity,discount_per_unit,sales_amount,payment_method\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("multi_line", [False, True])
def test_rows_are_numbered_across_files_and_splits(spark, scratch, small_splits, multi_line):
    # Made-up till lines; each id comes back in later files with another amount.
    amount = 0
    for day in range(1, 4):
        lines = []
        for i in range(400 * day):
            amount += 1
            lines.append(f"S{i},2025-03-0{day},P1,,1,0,{amount},CASH\n")
        write(f"{scratch}/sales", f"till-{day}.csv", HEADER + "".join(lines))
    df = ingest.land_csv_feed(spark, f"{scratch}/sales", SALES, f"{scratch}/landed", multi_line)
    rows = df.select("line_no", "sales_amount", "received_at").collect()
    assert sorted(r.line_no for r in rows) == list(range(1, 2401))
    assert all(r.sales_amount == str(r.line_no) and r.received_at for r in rows)
    splits = spark.read.parquet(f"{scratch}/landed/splits").count()
    assert splits == 3 if multi_line else splits > 10
    first = {r.sale_id: int(r.sales_amount) for r in cleaning.clean_sales(df).collect()}
    assert first == {f"S{i}": (i + 1 if i < 400 else 400 + i + 1 if i < 800 else 1200 + i + 1) for i in range(1200)}


def test_quoted_fields_keep_commas_quotes_and_line_breaks(spark, scratch):
    text = 'product_id,product_name,category,cost_price,selling_price,reorder_level\n'
    text += 'P1,"12"" pan,\nsteel",Kitchen,10,12,5\nP2, pad ,,NA,4,\nP1,Later,Kitchen,1,1,1\n'
    write(scratch, "products.csv", text)
    df = ingest.land_csv_feed(spark, f"{scratch}/products.csv", PRODUCTS, f"{scratch}/landed")
    got = {r.product_id: r for r in cleaning.clean_products(df).collect()}
    assert got["P1"].product_name == '12" pan,\nsteel' and got["P1"].line_no == 1
    assert got["P2"].product_name == " pad " and got["P2"].category is None and got["P2"].line_no == 2


def test_columns_are_never_taken_for_others(spark, scratch):
    write(f"{scratch}/sales", "a.csv", HEADER + "S1,2025-03-01,P1,,1,0,5,CASH\n")
    write(f"{scratch}/sales", "b.csv", HEADER.replace("sale_id,sale_date", "sale_date,sale_id") + "2025-03-01,S2,P1,,1,0,5,CASH\n")
    with pytest.raises(Exception, match="header|column"):
        ingest.land_csv_feed(spark, f"{scratch}/sales", SALES, f"{scratch}/landed").collect()
    write(scratch, "short.csv", "sale_id,sale_date\nS1,2025-03-01\n")
    with pytest.raises(ingest.MissingColumnError, match="product_id"):
        ingest.land_csv_feed(spark, f"{scratch}/short.csv", SALES, f"{scratch}/landed2")


def test_import_stores_clean_feeds(spark, scratch):
    for feed in ALL_FEEDS:
        write(f"{scratch}/in", f"{feed.table}.csv", ",".join(feed.column_names) + "\n")
    write(f"{scratch}/in", "till.csv", HEADER + "S1,2025-03-01,P1,,1,0,5,CASH\nS1,2025-03-01,P1,,1,0,9,CASH\nS2,,P1,,1,0,9,CASH\n")
    rows = import_csv_feeds(spark, f"{scratch}/in", f"{scratch}/out", files={"shop_sales": "till.csv"}).collect()
    got = {r.feed: (r.rows_read, r.rows_kept, r.control_total) for r in rows}
    assert got.pop("shop_sales") == (3, 1, 5) and set(got.values()) == {(0, 0, 0)} and len(got) == 7
    assert spark.read.parquet(f"{scratch}/out/clean/sales").count() == 1
