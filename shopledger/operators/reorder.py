"""What to order from whom: expected demand, stock at hand and each supplier's latest price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = [
    "product_id", "supplier_id", "recent_unit_cost", "current_stock_estimate", "reorder_level", "forecast_units",
    "order_units", "order_cost",
]


def stock_reorder_plan(inventory: DataFrame, forecast: DataFrame, fact_purchases: DataFrame) -> DataFrame:
    """One row per product and supplier that it was ever bought from, with the units to order.

    A product needs its forecast and its reorder level, less what is in stock, in whole units.
    All of it goes to the supplier whose latest known unit cost is the lowest (unknown costs
    last, then by supplier id); the others get 0. A product without a supplier keeps one row,
    so that its need is seen.
    """
    demand = forecast.groupBy("product_id").agg(F.round(F.sum("forecast_units"), 3).cast("decimal(28,3)").alias("forecast_units"))
    latest = F.max_by("unit_cost", F.when(F.col("unit_cost").isNotNull(), F.struct("purchase_date", "purchase_id")))
    suppliers = (
        fact_purchases.where(F.col("supplier_id").isNotNull())
        .groupBy("product_id", "supplier_id")
        .agg(latest.cast("decimal(18,2)").alias("recent_unit_cost"))
    )
    stock = inventory.where(F.col("product_id").isNotNull()).select("product_id", "current_stock_estimate", "reorder_level")
    rows = stock.join(demand, "product_id", "left").join(suppliers, "product_id", "left").withColumn(
        "forecast_units", F.coalesce("forecast_units", F.lit(0)).cast("decimal(28,3)")
    )
    need = F.greatest(F.ceil(F.col("forecast_units") + F.col("reorder_level") - F.col("current_stock_estimate")), F.lit(0))
    by_cost = Window.partitionBy("product_id").orderBy(F.col("recent_unit_cost").asc_nulls_last(), "supplier_id")
    rows = rows.withColumn("order_units", F.when(F.row_number().over(by_cost) == 1, need).otherwise(0).cast("bigint"))
    cost = (F.col("order_units") * F.col("recent_unit_cost")).cast("decimal(38,2)")
    return rows.withColumn("order_cost", cost).select(*COLUMNS)
