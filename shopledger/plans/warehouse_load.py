"""Keeping a stored warehouse up to date from newly landed rows, and showing what a load changed.

A load writes only its own rows: the first valid row of each id becomes a new part of the
fact table. Ids that are stored already keep the row with the smaller ``line_no``; if that is
the new one, the old row is listed as replaced. The calendar and the analysis tables are then
built from the stored facts. All of it, with the name of the batch, becomes current in one step
(see :mod:`shopledger.sources.versions`), so a load that stopped can be started again, and one
that is repeated changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.analysis import attach_scalars
from shopledger.plans.jobs import PUBLISHED_FEEDS, largest_first, publish_derived
from shopledger.plans.warehouse import FACT_KEYS, WAREHOUSE_TABLES, Shop
from shopledger.session import at_once
from shopledger.sources.feeds import LINE_NO
from shopledger.sources.versions import (
    Version,
    add_part,
    changed_rows,
    current_version,
    make_current,
    new_folder,
    read_rows,
    read_version,
)

CONTROL_COLUMNS = {
    "dim_date": "date_id", "fact_sales": "gross_profit", "fact_payments": "amount", "fact_purchases": "purchase_amount",
    "fact_credit": "outstanding_amount", "inventory_snapshot": "current_stock_estimate",
    "payment_reconciliation": "difference", "festival_demand": "festival_window_units",
}


def load_batch(spark: SparkSession, root: str, masters: Mapping, batch: Mapping, name: str) -> Version:
    """Add a batch of landed transaction rows to the warehouse at ``root``; returns the current version.

    ``masters`` and ``batch`` map table names to conformed feeds. The masters are whole and
    the same in every load. A batch whose ``name`` was loaded before is left alone.
    """
    before = current_version(spark, root) or Version()
    if name in before.loaded:
        return before
    version, folder = before.copy(), new_folder()
    version.keys.update(FACT_KEYS)
    shop = Shop({**masters, **batch})
    for table in WAREHOUSE_TABLES:
        if table.startswith("dim_") and table != "dim_date" and table not in version.parts:
            add_part(shop.stored_table(table), root, version, folder, table)
    for table, key in FACT_KEYS.items():
        merge_fact(spark, root, version, folder, table, key, shop.stored_table(table))
    stored = {feed: read_rows(spark, root, version, t) for feed, t in PUBLISHED_FEEDS.items()}
    publish_derived(spark, shop.with_stored(stored), root, version, folder)
    version.loaded.append(name)
    make_current(spark, root, version)
    return version


def merge_fact(
    spark: SparkSession, root: str, version: Version, folder: str, table: str, key: str, rows: DataFrame
) -> None:
    """Add the rows of new ids and those that come before the stored row of their id.

    Of the stored rows only ids and line numbers are read. They are joined to the batch's ids,
    which Spark broadcasts where they are small, so the store need not be shuffled.
    """
    if table not in version.parts:
        add_part(rows, root, version, folder, table)
        return
    rows.write.mode("overwrite").parquet(f"{root}/{folder}/landed/{table}")
    landed = spark.read.parquet(f"{root}/{folder}/landed/{table}")
    known = read_rows(spark, root, version, table).select(key, F.col(LINE_NO).alias("_known"))
    known.join(landed.select(key, LINE_NO), key).write.mode("overwrite").parquet(f"{root}/{folder}/known/{table}")
    both = spark.read.parquet(f"{root}/{folder}/known/{table}")
    later = both.where(F.col("_known") <= F.col(LINE_NO)).select(key)
    add_part(landed.join(later, key, "left_anti"), root, version, folder, table, replace=False)
    replaced = both.where(F.col("_known") > F.col(LINE_NO)).select(key, F.col("_known").alias(LINE_NO))
    if not replaced.isEmpty():
        replaced.write.mode("overwrite").parquet(f"{root}/{folder}/replaced/{table}")
        version.replaced.setdefault(table, []).append(f"{folder}/replaced/{table}")


def control_totals(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """Rows and the sum of one amount of each fact and derived table, as stored."""
    tables = read_version(spark, root, version, CONTROL_COLUMNS)
    return reduce(DataFrame.unionByName, [
        tables[name].agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(F.col(column).cast("decimal(38,5)")), F.lit(0)).cast("decimal(38,5)").alias("control_total"),
        ).select(F.lit(name).alias("table_name"), "row_count", "control_total")
        for name, column in CONTROL_COLUMNS.items()
    ])


def warehouse_changes(
    spark: SparkSession, earlier: tuple[str, Version], later: tuple[str, Version], out_root: str
) -> DataFrame:
    """Rows added to, removed from and unchanged in each table between two stored versions.

    Each version is given with the root that it is stored under. The changed rows are written to
    ``out_root/<table>`` for review, each with the number of copies ``added`` or ``removed``
    (the other is 0). A corrected row is one removed and one added.
    """
    old, new = (read_version(spark, root, version, WAREHOUSE_TABLES) for root, version in (earlier, later))

    def store_changes(name: str) -> None:
        gain = F.col("_later") - F.col("_earlier")
        changed = changed_rows(old[name], new[name]).where(gain != 0)
        copies = {"added": F.greatest(gain, F.lit(0)), "removed": F.greatest(-gain, F.lit(0))}
        changed.withColumns(copies).drop("_earlier", "_later").write.mode("overwrite").parquet(f"{out_root}/{name}")

    at_once(spark, store_changes, largest_first(WAREHOUSE_TABLES))
    parts = []
    for name in WAREHOUSE_TABLES:
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"rows_{c}")
        counts = spark.read.parquet(f"{out_root}/{name}").agg(total("added"), total("removed"))
        held = new[name].agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(attach_scalars(counts, held).select(
            F.lit(name).alias("table_name"), "rows_added", "rows_removed",
            (F.col("_rows") - F.col("rows_added")).alias("rows_unchanged"),
        ))
    return reduce(DataFrame.unionByName, parts)
