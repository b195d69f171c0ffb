"""References from facts to records that don't exist, and the records probably meant."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (table, column, table that it refers to, id column there)
LINKS = (
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_payments", "sale_id", "fact_sales", "sale_id"),
    ("fact_purchases", "product_id", "dim_product", "product_id"),
    ("fact_purchases", "supplier_id", "dim_supplier", "supplier_id"),
    ("fact_credit", "customer_id", "dim_customer", "customer_id"),
)


def same_when_retyped(value: str) -> Column:
    """An id without spaces around it and with a-z as capitals; other letters stay as they are."""
    return F.translate(F.trim(value), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def unmatched_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every id in the facts that equals no id of the table it refers to, with its number of rows.

    Rows are counted per id before anything is joined, so an id that very many rows hold is
    one row. ``likely_id`` is the existing id that differs only by spaces around it and
    the case of a-z: the smallest if there are several, null if there is none.
    """
    used = reduce(DataFrame.unionByName, [
        tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("bad_id")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "bad_id", "row_count", F.lit(target).alias("_target"))
        for t, c, target, _ in LINKS
    ])
    targets = dict.fromkeys((target, key) for _, _, target, key in LINKS)
    existing = reduce(DataFrame.unionByName, [
        tables[t].where(F.col(key).isNotNull()).select(F.lit(t).alias("_target"), F.col(key).alias("bad_id")) for t, key in targets
    ])
    bad = used.join(existing, ["_target", "bad_id"], "left_anti").withColumn("_same", same_when_retyped("bad_id"))
    meant = existing.groupBy("_target", same_when_retyped("bad_id").alias("_same")).agg(F.min("bad_id").alias("likely_id"))
    return bad.join(meant, ["_target", "_same"], "left").select("table_name", "column_name", "bad_id", "row_count", "likely_id")
