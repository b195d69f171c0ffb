"""The three analysis tables: stock position, daily reconciliation and festival demand.

Every aggregate is taken *before* it is joined, so joins see one row per key and never
fan out, and hot keys (one product takes a large share of all sales) are combined on the
map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

UNITS = DecimalType(28, 3)
TOTAL = DecimalType(28, 2)

INVENTORY_COLUMNS = [
    "product_id", "product_name", "category", "reorder_level", "units_purchased", "units_sold",
    "current_stock_estimate", "avg_daily_sales", "estimated_days_remaining", "stock_status",
]
RECONCILIATION_COLUMNS = ["date", "sales_total", "payment_total", "difference", "status"]

# Stock thresholds in days of cover, and the cover reported for a product that does not sell.
CRITICAL_DAYS = 3.0
LOW_DAYS = 7.0
NO_SALES_DAYS = 9999.0
# Reconciliation tolerance in rupees (inclusive).
RECONCILE_TOLERANCE = "1.00"
# Festival windows relative to the start date: baseline days -14..-8, festival days -7..0.
BASELINE_OFFSETS = (-14, -8)
WINDOW_OFFSETS = (-7, 0)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The row becomes one uncorrelated scalar subquery: Spark runs the aggregate once and
    uses its value as a constant, so ``df`` is neither joined nor shuffled.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_scalars")).scalar()
    return df.withColumn("_scalars", packed).select(*df.columns, *[F.col(f"_scalars.{c}").alias(c) for c in one_row.columns])


def unit_totals(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units bought and sold per product id (NULL quantities skipped), one row per id."""
    bought = purchases.select("product_id", F.col("quantity").alias("bought"), F.lit(None).cast(UNITS).alias("sold"))
    sold = sales.select("product_id", F.lit(None).cast(UNITS).alias("bought"), F.col("quantity").alias("sold"))
    return (
        bought.unionByName(sold)
        .groupBy("product_id")
        .agg(F.sum("bought").alias("units_purchased"), F.sum("sold").alias("units_sold"))
    )


def sales_span(sales: DataFrame) -> DataFrame:
    """One row: days from the first to the last sale date, inclusive (at least 1)."""
    return sales.agg(
        F.greatest(
            F.coalesce(F.datediff(F.max("sale_date"), F.min("sale_date")) + 1, F.lit(1)), F.lit(1)
        ).alias("sales_days")
    )


def inventory_from_totals(products: DataFrame, totals: DataFrame, span: DataFrame) -> DataFrame:
    """The stock snapshot from per-product unit totals and the one-row sales span.

    Only master products get a row; totals of products missing from the master are
    ignored. Cover is ``stock / (sold / sales_days)`` in doubles, in that order, or 9999
    when the product does not sell. Status, first match wins: cover <= 3 CRITICAL, <= 7
    LOW, stock <= reorder level REORDER, else HEALTHY; a NULL reorder level counts as 0.
    """
    zero = F.lit(0).cast(UNITS)
    stock = (
        products.select("product_id", "product_name", "category", "reorder_level")
        .join(totals.where(F.col("product_id").isNotNull()), "product_id", "left")
        .withColumn("units_purchased", F.coalesce(F.col("units_purchased"), zero).cast(UNITS))
        .withColumn("units_sold", F.coalesce(F.col("units_sold"), zero).cast(UNITS))
    )
    left = F.col("units_purchased") - F.col("units_sold")
    stock = stock.withColumn("current_stock_estimate", F.when(left < 0, zero).otherwise(left).cast(UNITS))
    stock = attach_scalars(stock, span)
    avg = F.col("units_sold").cast("double") / F.col("sales_days").cast("double")
    stock = stock.withColumn("avg_daily_sales", avg)
    days = F.when(
        F.col("avg_daily_sales") == 0, F.lit(NO_SALES_DAYS)
    ).otherwise(F.col("current_stock_estimate").cast("double") / F.col("avg_daily_sales"))
    stock = stock.withColumn("estimated_days_remaining", days).withColumn(
        "reorder_level", F.coalesce(F.col("reorder_level"), F.lit(0).cast("bigint"))
    )
    status = (
        F.when(F.col("estimated_days_remaining") <= CRITICAL_DAYS, "CRITICAL")
        .when(F.col("estimated_days_remaining") <= LOW_DAYS, "LOW")
        .when(F.col("current_stock_estimate") <= F.col("reorder_level"), "REORDER")
        .otherwise("HEALTHY")
    )
    return stock.withColumn("stock_status", status).select(*INVENTORY_COLUMNS)


def inventory_snapshot(products: DataFrame, sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Stock, days of cover at the average daily rate, and a stock status per master product.

    Units bought and sold are totalled per product in one aggregate over both feeds
    (combined on the map side, so a hot product costs nothing extra), then joined once to
    the master. ``sales_days`` spans the first to the last sale of *all* products. There
    is no opening stock.
    """
    return inventory_from_totals(products, unit_totals(sales, purchases), sales_span(sales))


def payment_reconciliation(fact_sales: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Per day: revenue of non-credit sales against all payments received that day.

    Only the exact label ``CREDIT`` is credit: NULL, ``credit`` and `` CREDIT`` count as
    non-credit. Payments match by day only (status and sale id play no part). A missing
    side is 0; a day with only credit sales has no row. Both sides are aggregated per day
    before the full outer join, so the join sees one row per day and side.
    """
    zero = F.lit(0).cast(TOTAL)
    sales = (
        fact_sales.where(~F.col("payment_method").eqNullSafe("CREDIT"))
        .groupBy(F.col("sale_date").alias("date"))
        .agg(F.sum("revenue").alias("sales_total"))
    )
    pays = fact_payments.groupBy(F.col("transaction_date").alias("date")).agg(F.sum("amount").alias("payment_total"))
    out = (
        sales.join(pays, "date", "full")
        .withColumn("sales_total", F.coalesce(F.col("sales_total"), zero).cast(TOTAL))
        .withColumn("payment_total", F.coalesce(F.col("payment_total"), zero).cast(TOTAL))
    )
    out = out.withColumn("difference", F.col("sales_total") - F.col("payment_total"))
    status = F.when(F.abs(F.col("difference")) <= F.lit(RECONCILE_TOLERANCE).cast("decimal(3,2)"), "RECONCILED").otherwise("MISMATCH")
    return out.withColumn("status", status).select(*RECONCILIATION_COLUMNS)


def _replicate_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def festival_demand(
    festivals: DataFrame, products: DataFrame, fact_sales: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Units per product in the week before each festival start against the week before that.

    One row per (festival row, product row) pair, sales or not. For start ``s`` the
    baseline covers days s-14..s-8 and the festival window s-7..s (eight days); both are 0
    when nothing sold, and a NULL start gives 0 and 0. The change is
    ``(window - baseline) / baseline * 100`` in doubles, rounded to 2 places with ties to
    even, NULL on a zero baseline. Overlapping festivals each count the same sale.

    Plan:
    * sales are first reduced to units per (product, day) - a map-side combined aggregate;
    * each distinct festival start is expanded to its 15 days (a table bounded by the
      calendar, 15 rows per festival) and joined to those daily units on the day, giving
      the two sums per (start, product) - only pairs that sold appear here;
    * the pair grid is an equi-join of products with the festival rows replicated over
      ``buckets`` hash buckets of the product id, so it spreads over all tasks; the sums
      are then left-joined onto it by (start, product).
    """
    fest = festivals.select("festival_id", "festival_name", "start_date")
    starts = fest.where(F.col("start_date").isNotNull()).select("start_date").distinct()
    offsets = F.sequence(F.lit(BASELINE_OFFSETS[0]), F.lit(WINDOW_OFFSETS[1]))
    days = starts.select("start_date", F.explode(offsets).alias("offset")).withColumn(
        "sale_date", F.date_add("start_date", F.col("offset"))
    )
    daily = (
        fact_sales.where(F.col("quantity").isNotNull())
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    in_base = F.col("offset").between(*BASELINE_OFFSETS)
    in_window = F.col("offset").between(*WINDOW_OFFSETS)
    sums = (
        daily.join(days, "sale_date")
        .groupBy("start_date", "product_id")
        .agg(
            F.sum(F.when(in_base, F.col("units"))).alias("baseline_units"),
            F.sum(F.when(in_window, F.col("units"))).alias("festival_window_units"),
        )
    )
    n = buckets or int(festivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = products.select("product_id").withColumn("_bucket", F.pmod(F.xxhash64("product_id"), F.lit(n))).join(
        _replicate_by_bucket(fest, n), "_bucket"
    )
    joined = grid.join(sums, ["start_date", "product_id"], "left")
    zero = F.lit(0).cast(UNITS)
    base = F.coalesce(F.col("baseline_units"), zero).cast(UNITS)
    window = F.coalesce(F.col("festival_window_units"), zero).cast(UNITS)
    ratio = (window.cast("double") - base.cast("double")) / base.cast("double") * 100.0
    pct = F.when(base != 0, F.rint(ratio * 100.0) / 100.0)
    return joined.select(
        "festival_id",
        "festival_name",
        "product_id",
        base.alias("baseline_units"),
        window.alias("festival_window_units"),
        pct.alias("demand_change_pct"),
    )
