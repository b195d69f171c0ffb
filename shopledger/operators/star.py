"""Star schema: the calendar, entity dimensions and the four facts.

Dimensions keep the natural string keys of the masters; ``date_id`` (``yyyymmdd``) is the
only generated key. Facts keep every clean column and add derived measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopledger.functions.dates import date_key
from shopledger.sources.feeds import CUSTOMERS, PAYMENTS, PRODUCTS, PURCHASES, SALES, SUPPLIERS

AMOUNT_TYPE = DecimalType(28, 5)

DIM_DATE_COLUMNS = ["date_id", "full_date", "year", "month", "month_name", "week", "day", "day_name", "is_weekend"]
FACT_SALES_COLUMNS = SALES.column_names + ["cost_price", "revenue", "cogs", "gross_profit", "date_id"]
FACT_PAYMENTS_COLUMNS = PAYMENTS.column_names + ["date_id"]
FACT_PURCHASES_COLUMNS = PURCHASES.column_names + ["date_id"]
FACT_CREDIT_COLUMNS = [
    "credit_id", "customer_id", "credit_date", "due_date", "credit_amount", "amount_paid",
    "outstanding_amount", "date_id",
]


def dim_date(sales: DataFrame, payments: DataFrame, purchases: DataFrame, credit: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest business date of the four clean feeds.

    Only the four business dates span the calendar (due dates and festivals do not). The
    span is one global min/max; the days come from ``sequence`` over that single row, so
    the calendar's size is bounded by the date span, never by the data volume. Empty
    feeds give an empty calendar.
    """
    dates = (
        sales.select(F.col("sale_date").alias("d"))
        .unionByName(payments.select(F.col("transaction_date").alias("d")))
        .unionByName(purchases.select(F.col("purchase_date").alias("d")))
        .unionByName(credit.select(F.col("credit_date").alias("d")))
    )
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    return products.select(*PRODUCTS.column_names)


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMERS.column_names)


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(*SUPPLIERS.column_names)


def sales_lines(sales: DataFrame) -> DataFrame:
    """Clean sales with revenue and day key, for reports that need nothing from the product master."""
    return sales.withColumn("revenue", F.col("sales_amount")).withColumn("date_id", date_key("sale_date"))


def sales_enriched(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Clean sales with the master's cost and category, revenue, cost of goods and profit.

    The product master holds at most one row per id, so this left join never multiplies
    sales; a sale of an unknown product keeps its revenue with NULL cost and profit. The
    master cost is used (not the purchase cost) and the discount is not subtracted again:
    ``sales_amount`` is already net of it. Spark picks the join strategy from the master's
    measured size (adaptive execution), and splits a hot product's partition if it skews.
    """
    master = products.where(F.col("product_id").isNotNull()).select("product_id", "cost_price", "category")
    cogs = (F.col("cost_price") * F.col("quantity")).try_cast(AMOUNT_TYPE)
    return (
        sales_lines(sales)
        .join(master, "product_id", "left")
        .withColumn("cogs", cogs)
        .withColumn("gross_profit", (F.col("revenue") - F.col("cogs")).try_cast(AMOUNT_TYPE))
    )


# Stored facts also keep the landing line that each row came from (``extra``), so that a later
# load can tell which of two rows came first.


def fact_sales(sales: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return sales_enriched(sales, products).select(*FACT_SALES_COLUMNS, *extra)


def fact_payments(payments: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return payments.withColumn("date_id", date_key("transaction_date")).select(*FACT_PAYMENTS_COLUMNS, *extra)


def fact_purchases(purchases: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return purchases.withColumn("date_id", date_key("purchase_date")).select(*FACT_PURCHASES_COLUMNS, *extra)


def fact_credit(credit: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return credit.withColumn("date_id", date_key("credit_date")).select(*FACT_CREDIT_COLUMNS, *extra)
