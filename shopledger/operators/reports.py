"""Reports over the warehouse: the analysts' SQL reports and the dashboard panels.

Each report is a ``DataFrame -> DataFrame`` function; limits and thresholds are keyword
parameters. Top-k reports sort with an explicit key tie-breaker and end in
``orderBy().limit()``, which Spark runs as a per-partition top-k (``TakeOrderedAndProject``)
rather than a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopledger.functions.dates import monday_week_label, month_label
from shopledger.operators.analysis import TOTAL, UNITS, attach_scalars

WIDE = DecimalType(38, 2)
LOW_STOCK_STATUSES = ("CRITICAL", "LOW", "REORDER")


def top_products_revenue(fact_sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (NULL when all their revenue is NULL, sorted last)."""
    per = fact_sales.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(k)


def weekly_revenue_profit(fact_sales: DataFrame) -> DataFrame:
    """Revenue and gross profit per Monday-based week label, rounded half away from zero."""
    return (
        fact_sales.groupBy(monday_week_label("sale_date").alias("year_week"))
        .agg(
            F.round(F.sum("revenue"), 2).cast(WIDE).alias("revenue"),
            F.round(F.sum("gross_profit"), 2).cast(WIDE).alias("gross_profit"),
        )
        .orderBy("year_week")
    )


def outstanding_by_customer(fact_credit: DataFrame) -> DataFrame:
    """Total positive outstanding credit per customer id, largest first."""
    return (
        fact_credit.where(F.col("outstanding_amount") > 0)
        .groupBy("customer_id")
        .agg(F.round(F.sum("outstanding_amount"), 2).cast(WIDE).alias("outstanding"))
        .orderBy(F.col("outstanding").desc(), F.col("customer_id").asc_nulls_last())
    )


def stockout_within_week(inventory: DataFrame, days: float = 7.0) -> DataFrame:
    """Products with at most ``days`` of cover, soonest first."""
    return (
        inventory.where(F.col("estimated_days_remaining") <= days)
        .select("product_id", "product_name", "current_stock_estimate", "estimated_days_remaining")
        .orderBy(F.col("estimated_days_remaining").asc(), F.col("product_id").asc_nulls_last())
    )


def reconciliation_mismatches(reconciliation: DataFrame) -> DataFrame:
    """Every MISMATCH day, largest absolute difference first."""
    return reconciliation.where(F.col("status") == "MISMATCH").orderBy(
        F.abs(F.col("difference")).desc(), F.col("date").asc()
    )


def kpi_summary(fact_sales: DataFrame, fact_credit: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row of headline figures; every sum skips NULLs and is 0 when empty."""
    sales = fact_sales.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("total_revenue"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("decimal(38,5)").alias("total_gross_profit"),
    )
    credit = fact_credit.agg(
        F.coalesce(F.sum("outstanding_amount"), F.lit(0)).cast("decimal(29,2)").alias("total_outstanding")
    )
    stock = inventory.agg(F.count_if(F.col("stock_status").isin(*LOW_STOCK_STATUSES)).alias("low_stock_products"))
    return attach_scalars(attach_scalars(sales, credit), stock)


def daily_revenue(fact_sales: DataFrame) -> DataFrame:
    """Revenue per sale date, credit included; 0 when all of a day's revenue is NULL."""
    return (
        fact_sales.groupBy("sale_date")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"))
        .orderBy("sale_date")
    )


def top_products_units(fact_sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, with their units sold."""
    per = fact_sales.groupBy("product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(UNITS).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
    )
    return per.orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last()).limit(k)


def inventory_risk(inventory: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` products with the fewest days of cover, whatever their status."""
    return (
        inventory.drop("category", "reorder_level")
        .orderBy(F.col("estimated_days_remaining").asc(), F.col("product_id").asc_nulls_last())
        .limit(k)
    )


def largest_differences(reconciliation: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` days with the largest absolute difference, reconciled or not."""
    return reconciliation.orderBy(F.abs(F.col("difference")).desc(), F.col("date").asc()).limit(k)


def credit_aging(fact_credit: DataFrame, as_of: dt.date | str, k: int = 15) -> DataFrame:
    """The ``k`` customers owing the most, with the age in days of their oldest open entry.

    Ages run from ``credit_date`` to ``as_of`` and are floored at 0, so credit dated after
    ``as_of`` counts with age 0. ``due_date`` plays no part.
    """
    as_of_col = F.lit(str(as_of)).cast("date")
    age = F.greatest(F.datediff(as_of_col, F.col("credit_date")), F.lit(0))
    return (
        fact_credit.where(F.col("outstanding_amount") > 0)
        .groupBy("customer_id")
        .agg(
            F.sum("outstanding_amount").cast("decimal(29,2)").alias("outstanding"),
            F.max(age).cast("int").alias("max_days"),
        )
        .orderBy(F.col("outstanding").desc(), F.col("customer_id").asc_nulls_last())
        .limit(k)
    )


def festival_leaders(festival_demand: DataFrame, fact_sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` festival x product rows with the largest demand change, with all-time revenue.

    Revenue per product is aggregated before the join (one row per product), 0 when all of
    its revenue is NULL and NULL when the product never sold.
    """
    revenue = fact_sales.groupBy("product_id").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"))
    return (
        festival_demand.join(revenue, "product_id", "left")
        .select(
            "festival_id", "festival_name", "product_id", "baseline_units", "festival_window_units",
            "demand_change_pct", "revenue",
        )
        .orderBy(
            F.col("demand_change_pct").desc_nulls_last(),
            F.col("festival_id").asc_nulls_last(),
            F.col("festival_name").asc_nulls_last(),
            F.col("product_id").asc_nulls_last(),
        )
        .limit(k)
    )


def monthly_category_profit(sales_enriched: DataFrame) -> DataFrame:
    """Sales count, revenue, cost of goods and gross profit per month and product category."""
    return sales_enriched.groupBy(month_label("sale_date").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("cogs").cast("decimal(38,5)").alias("cogs"),
        F.sum("gross_profit").cast("decimal(38,5)").alias("gross_profit"),
    )


def payment_method_mix(fact_sales: DataFrame) -> DataFrame:
    """Sales and revenue per day and payment method label, taken exactly as typed."""
    return fact_sales.groupBy("sale_date", "payment_method").agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
    )


def revenue_by_customer_type(fact_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly sales, distinct buying customers and revenue per customer type.

    Walk-in sales (no customer) and sales to unknown customers fall in the NULL type.
    Walk-in lines - more than half of all sales - skip the join altogether: joined on a
    NULL key they would all land in one task and could never match anyway.
    """
    types = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_type")
    known = fact_sales.where(F.col("customer_id").isNotNull()).join(types, "customer_id", "left")
    walk_in = fact_sales.where(F.col("customer_id").isNull()).withColumn("customer_type", F.lit(None).cast("string"))
    cols = ["sale_date", "customer_id", "customer_type", "revenue"]
    return (
        known.select(*cols)
        .unionByName(walk_in.select(*cols))
        .groupBy(month_label("sale_date").alias("month"), "customer_type")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.countDistinct("customer_id").alias("customers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
        )
    )


def supplier_purchase_spend(fact_purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Purchase lines, distinct products, units and spend per supplier id as typed."""
    per = fact_purchases.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("purchase_orders"),
        F.countDistinct("product_id").alias("products"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(UNITS).alias("units"),
        F.coalesce(F.sum("purchase_amount"), F.lit(0)).cast("decimal(38,5)").alias("spend"),
    )
    names = suppliers.where(F.col("supplier_id").isNotNull()).select("supplier_id", "supplier_name")
    return per.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "purchase_orders", "products", "units", "spend"
    )


def sale_payment_match(fact_sales: DataFrame, fact_payments: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Each non-credit sale against its successful payments, matched by sale id.

    Payments are reduced to one row per sale id before the join. Status: UNKNOWN when the
    sale amount is NULL, UNPAID without a successful payment, MATCHED within the tolerance,
    else SHORT or OVER.
    """
    paid = (
        fact_payments.where(F.col("status") == "SUCCESS")
        .groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_amount"))
    )
    out = (
        fact_sales.where(~F.col("payment_method").eqNullSafe("CREDIT"))
        .select("sale_id", "sale_date", "sales_amount")
        .join(paid, "sale_id", "left")
        .withColumn("payments", F.coalesce(F.col("payments"), F.lit(0)).cast("bigint"))
        .withColumn("paid_amount", F.coalesce(F.col("paid_amount"), F.lit(0)).cast(TOTAL))
    )
    gap = F.col("sales_amount") - F.col("paid_amount")
    status = (
        F.when(F.col("sales_amount").isNull(), "UNKNOWN")
        .when(F.col("payments") == 0, "UNPAID")
        .when(F.abs(gap) <= F.lit(tolerance).cast("decimal(10,2)"), "MATCHED")
        .when(F.col("paid_amount") < F.col("sales_amount"), "SHORT")
        .otherwise("OVER")
    )
    return out.withColumn("match_status", status)
