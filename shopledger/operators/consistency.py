"""Records that contradict themselves or a linked record, and payments without a known sale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.reports import sale_payment_match

#: Rupees by which two amounts may differ and still count as the same.
TOLERANCE = "1.00"


def _broken(rows: DataFrame, rule: str, record_id: str, gap: Column, breaks) -> DataFrame:
    named = rows.select(F.lit(rule).alias("rule"), F.col(record_id).alias("record_id"), gap.try_cast("decimal(38,5)").alias("gap"))
    return named.where(breaks(F.col("gap")))


def inconsistent_records(
    sales: DataFrame, products: DataFrame, payments: DataFrame, purchases: DataFrame, credit: DataFrame
) -> DataFrame:
    """One row per rule and record that breaks it; ``gap`` is in rupees or days.

    All feeds are clean, but ``sales`` and ``purchases`` come without filled-in discounts, costs
    and amounts: what nobody typed contradicts nothing. A missing linked record doesn't either.
    """
    apart = lambda gap: F.abs(gap) > F.lit(TOLERANCE).cast("decimal(3,2)")
    prices = products.where(F.col("product_id").isNotNull()).select("product_id", "selling_price")
    expected = F.col("quantity") * (F.col("selling_price") - F.col("discount_per_unit"))
    bought = F.col("quantity") * F.col("unit_cost")
    paid = payments.select("transaction_id", "sale_id", "transaction_date").join(sales.select("sale_id", "sale_date"), "sale_id")
    return reduce(DataFrame.unionByName, [
        _broken(sales.join(prices, "product_id"), "sale_amount", "sale_id", F.col("sales_amount") - expected, apart),
        _broken(purchases, "purchase_amount", "purchase_id", F.col("purchase_amount") - bought, apart),
        _broken(paid, "paid_before_sale", "transaction_id", F.datediff("transaction_date", "sale_date"), lambda gap: gap < 0),
        _broken(credit, "overpaid_credit", "credit_id", F.col("amount_paid") - F.col("credit_amount"), lambda gap: gap > 0),
        _broken(credit, "due_before_credit", "credit_id", F.datediff("due_date", "credit_date"), lambda gap: gap < 0),
    ])


def unclaimed_payments(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Each successful payment of an unknown sale, with the unpaid sale it probably belongs to.

    That is the sale of the same day whose amount is nearest, a rupee away at most; the
    smallest id of several. ``candidates`` counts such sales, ``claims`` the payments that
    point to the same one. Equal amounts of a day are counted before anything is joined, and
    the join is on whole rupees, so that a day of many equal prices makes no pairs of rows.
    """
    lost = (
        payments.where(F.col("status") == "SUCCESS").join(sales.select("sale_id"), "sale_id", "left_anti")
        .select("transaction_id", "transaction_date", "amount")
    )
    unpaid = (
        sale_payment_match(sales, payments).where(F.col("match_status") == "UNPAID")
        .groupBy(F.col("sale_date").alias("transaction_date"), "sales_amount")
        .agg(F.count(F.lit(1)).alias("sales"), F.min("sale_id").alias("sale_id"))
        .withColumn("rupees", F.floor("sales_amount"))
    )
    rupees = F.floor("amount")
    asked = (
        lost.where(F.col("amount").isNotNull()).groupBy("transaction_date", "amount").agg(F.count(F.lit(1)).alias("payments"))
        .withColumn("rupees", F.explode(F.array(rupees - 1, rupees, rupees + 1)))
    )
    off = F.abs(F.col("amount") - F.col("sales_amount"))
    likely = (
        asked.join(unpaid, ["transaction_date", "rupees"]).where(off <= F.lit(TOLERANCE).cast("decimal(3,2)"))
        .groupBy("transaction_date", "amount", "payments")
        .agg(F.sum("sales").alias("candidates"), F.min(F.struct(off.alias("off"), "sale_id"))["sale_id"].alias("likely_sale_id"))
        .withColumn("claims", F.sum("payments").over(Window.partitionBy("likely_sale_id")))
        .drop("payments")
    )
    none = F.lit(0).cast("bigint")
    return lost.join(likely, ["transaction_date", "amount"], "left").select(
        "transaction_id", "transaction_date", "amount", F.coalesce("candidates", none).alias("candidates"),
        "likely_sale_id", F.coalesce("claims", none).alias("claims"),
    )
