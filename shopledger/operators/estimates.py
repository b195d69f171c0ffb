"""Approximate statistics over sales: distinct buyers per day, amount quantiles, heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles) or plain map-side combined counts, so every partial result is small and
combines across tasks; nothing is collected per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.analysis import attach_scalars

# Relative standard deviation of the distinct-count sketch (1% keeps estimates well within 5%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/10000 of the group size.
QUANTILE_ACCURACY = 10000
# Products above this share of all sale lines are reported (between the 0.5% and 1% marks).
FREQUENT_SHARE = 0.0075


def approx_distinct_customers_daily(fact_sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per sale date, the estimated number of distinct known customers (walk-ins count nowhere)."""
    return fact_sales.groupBy("sale_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def sales_amount_quantiles(sales_enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product category (NULL for unknown products): sale count, median and 90th percentile amount."""
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return (
        sales_enriched.where(F.col("sales_amount").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
        .select(
            "category",
            "sales",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


def frequent_products(fact_sales: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Products holding more than ``min_share`` of all sale lines, with their share.

    Lines are counted per product with a map-side combined aggregate (the output is one
    row per product, whatever the volume) and divided by the one-row total.
    """
    per = fact_sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n").alias("total"))
    shares = attach_scalars(per, total).select(
        "product_id", (F.col("n").cast("double") / F.col("total").cast("double")).alias("est_share")
    )
    return shares.where(F.col("est_share") > min_share)
