"""Batch jobs that store results: clean stage, model stage, publishing and the nightly run.

Each stage writes with overwrite semantics and the next stage reads what was written, so
lineage is cut at every stage boundary, a rerun over the same input leaves identical
tables, and a run stopped part way can simply be started again.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.analysis import attach_scalars
from shopledger.plans.warehouse import CLEAN_FEED_ORDER, FACT_KEYS, WAREHOUSE_TABLES, Shop
from shopledger.session import at_once
from shopledger.sources import ingest, sinks
from shopledger.sources.feeds import ALL_FEEDS
from shopledger.sources.versions import (
    Version,
    add_part,
    current_version,
    make_current,
    new_folder,
    read_current,
    read_rows,
    read_version,
)

# Feeds whose clean rows can be read back from a published table.
PUBLISHED_FEEDS = {
    "products": "dim_product", "sales": "fact_sales", "payments": "fact_payments",
    "purchases": "fact_purchases", "credit": "fact_credit",
}
# Tables worked out from the others.
DERIVED_TABLES = ("dim_date", "inventory_snapshot", "payment_reconciliation", "festival_demand")
CSV_REPORTS = ("data_quality_report", "inventory_snapshot", "payment_reconciliation", "festival_demand")


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """``(label, row_count)`` for several tables, as one DataFrame (one job when collected)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_clean_stage(spark: SparkSession, shop: Shop, out_root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Store the eight clean feeds (with helper columns) and the quality report.

    Returns the clean tables read back from storage and the stored quality report.
    """
    clean_root = f"{out_root}/clean"
    for dataset in CLEAN_FEED_ORDER:
        sinks.write_table(shop.clean_with_helpers(dataset), clean_root, dataset)
    stored = {d: sinks.read_table(spark, clean_root, d) for d in CLEAN_FEED_ORDER}
    reread = Shop(shop.raw, clean_tables=stored)
    sinks.write_table(reread.quality_report(), f"{out_root}/reports", "data_quality_report")
    return stored, sinks.read_table(spark, f"{out_root}/reports", "data_quality_report")


def clean_all_feeds(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Clean stage alone: store the clean feeds and the quality report; ``(feed, clean_rows)``."""
    shop = Shop.from_dir(spark, source_dir)
    stored, _ = run_clean_stage(spark, shop, out_root)
    shop_stored = Shop(shop.raw, clean_tables=stored)
    return row_counts({d: shop_stored.clean(d) for d in CLEAN_FEED_ORDER}, "feed").withColumnRenamed(
        "row_count", "clean_rows"
    )


# What the control total of an import adds up, per feed (names: their length in characters).
CONTROL_AMOUNTS = {
    "products": "selling_price", "sales": "sales_amount", "payments": "amount",
    "purchases": "purchase_amount", "credit": "outstanding_amount",
}
CONTROL_NAMES = {"customers": "customer_name", "suppliers": "supplier_name", "festivals": "festival_name"}


def import_csv_feeds(
    spark: SparkSession, csv_root: str, out_root: str, files: dict[str, str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Import the shops' CSV exports of all eight feeds, clean them and store the clean feeds.

    ``files`` names each feed's file or folder under ``csv_root`` (``<table>.csv`` where it says
    nothing). The exports have no line numbers: the first valid row of an id in file order
    stays. A feed that lacks a required column stops the import before anything is cleaned.
    Returns ``(feed, rows_read, rows_kept, control_total)``, counted from what was stored.
    """
    raw = {
        f.table: ingest.land_csv_feed(
            spark, f"{csv_root}/{(files or {}).get(f.table, f.table + '.csv')}", f, f"{out_root}/landed/{f.table}", multi_line
        )
        for f in ALL_FEEDS
    }
    stored, _ = run_clean_stage(spark, Shop(raw), out_root)
    parts = []
    for f in ALL_FEEDS:
        if f.dataset in CONTROL_AMOUNTS:
            value = F.col(CONTROL_AMOUNTS[f.dataset])
        else:
            value = F.char_length(CONTROL_NAMES[f.dataset])
        total = F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,5)").alias("control_total")
        kept = stored[f.dataset].agg(F.count(F.lit(1)).alias("rows_kept"), total)
        read = raw[f.table].agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(attach_scalars(read, kept).select(F.lit(f.table).alias("feed"), "rows_read", "rows_kept", "control_total"))
    return reduce(DataFrame.unionByName, parts)


def publish_warehouse(spark: SparkSession, shop: Shop, warehouse_root: str, names=WAREHOUSE_TABLES) -> Version:
    """Replace the named warehouse tables under ``warehouse_root`` by a new version, and make it current.

    Dimensions and facts go first; the calendar and the analysis tables are then built from the
    stored ones, so each feed is cleaned once. Readers keep the old version until all tables are
    written; tables that are not named stay as they are.
    """
    version, folder = (current_version(spark, warehouse_root) or Version()).copy(), new_folder()
    version.keys.update(FACT_KEYS)
    store = lambda name: add_part(shop.stored_table(name), warehouse_root, version, folder, name)
    at_once(spark, store, [n for n in largest_first(names) if n not in DERIVED_TABLES])
    stored = {feed: read_rows(spark, warehouse_root, version, t) for feed, t in PUBLISHED_FEEDS.items() if t in names}
    publish_derived(spark, shop.with_stored(stored), warehouse_root, version, folder, names)
    if set(names) >= set(FACT_KEYS):
        version.loaded = []
    make_current(spark, warehouse_root, version)
    return version


def publish_derived(
    spark: SparkSession, model: Shop, root: str, version: Version, folder: str, names=WAREHOUSE_TABLES
) -> None:
    store = lambda name: add_part(getattr(model, name), root, version, folder, name)
    at_once(spark, store, [n for n in largest_first(names) if n in DERIVED_TABLES])


def largest_first(names) -> list[str]:
    """Tables in the order to work on them: the facts, which take longest, before the others."""
    return sorted(names, key=lambda n: n not in FACT_KEYS)


def warehouse_refresh(spark: SparkSession, shop: Shop, warehouse_root: str) -> DataFrame:
    """Replace the eleven warehouse tables under ``warehouse_root``; counts read back."""
    version = publish_warehouse(spark, shop, warehouse_root)
    return row_counts(read_version(spark, warehouse_root, version, WAREHOUSE_TABLES))


def warehouse_build(spark: SparkSession, shop: Shop, out_root: str) -> DataFrame:
    """Model stage alone: build and store the eleven warehouse tables from the clean feeds, and count them."""
    return warehouse_refresh(spark, shop, out_root)


def csv_reports_export(spark: SparkSession, shop: Shop, out_root: str) -> DataFrame:
    """Write the quality report and the three analysis tables as CSV under ``out_root/csv``.

    The clean feeds are stored first, and all reports read those. Returns ``(report, row_count)``.
    """
    stored, quality = run_clean_stage(spark, shop, out_root)
    model = shop.with_stored(stored)
    reports = {name: getattr(model, name) for name in CSV_REPORTS[1:]}
    return sinks.write_csv_reports(spark, {"data_quality_report": quality, **reports}, f"{out_root}/csv")


def tables_named(sql: str) -> list[str]:
    """The warehouse tables whose names occur in ``sql``."""
    return [n for n in WAREHOUSE_TABLES if re.search(rf"\b{n}\b", sql, re.IGNORECASE)]


def warehouse_sql(spark: SparkSession, warehouse_root: str, sql: str) -> DataFrame:
    """Run SQL text over the stored warehouse tables that it names, as analysts and dashboards do.

    They become temporary views of their names, all from the version that is current now.
    """
    for name, table in read_current(spark, warehouse_root, tables_named(sql)).items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)


def full_etl_run(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """The nightly job: ingest, clean, model, publish and report.

    1. read the eight feeds by column name;
    2. store the clean feeds and the quality report (``out_root/clean``, ``out_root/reports``);
    3. build the warehouse from the *stored* clean feeds and publish its eleven tables
       (``out_root/warehouse``);
    4. write the CSV reports from the *stored* tables (``out_root/csv``).

    Every write replaces earlier contents, so rerunning - after a failure or not - ends in
    the same state. Returns ``(table_name, row_count)`` of the eleven published tables and
    the quality report, counted from storage.
    """
    raw = ingest.read_feeds(spark, source_dir)
    stored_clean, stored_quality = run_clean_stage(spark, Shop(raw), out_root)
    model = Shop(raw, clean_tables=stored_clean)
    warehouse_root = f"{out_root}/warehouse"
    published = warehouse_refresh(spark, model, warehouse_root)
    reports = {"data_quality_report": stored_quality}
    reports.update(read_current(spark, warehouse_root, CSV_REPORTS[1:]))
    sinks.write_csv_reports(spark, reports, f"{out_root}/csv")
    quality_count = row_counts({"data_quality_report": stored_quality})
    return published.unionByName(quality_count)
