"""How the revenue of a month still changes after it ended, as late rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.operators.cleaning import INVALID
from shopledger.sources.feeds import LINE_NO, RECEIVED_AT


def monthly_revenue_restatement(parsed: DataFrame) -> DataFrame:
    """Sales and revenue per month of sale, as known at the end of that month and of each later one.

    ``parsed`` holds every landed till line, typed and with its validity. A sale counts by the
    valid line with the smallest ``line_no`` among those landed so far, so a line that lands later can
    replace an earlier one and move the sale to another month. Only such changes are summed:
    a sale has at most one row per month of landing, however often it was delivered.
    """
    landed = F.trunc(F.to_utc_timestamp(RECEIVED_AT, F.current_timezone()), "month")
    lines = parsed.select("sale_id", "sale_date", "sales_amount", LINE_NO, INVALID, landed.alias("landed"))
    first = (
        lines.where(~F.col(INVALID)).groupBy("sale_id", "landed")
        .agg(F.min(F.struct(LINE_NO, "sale_date", "sales_amount")).alias("line"))
        .select("sale_id", "landed", "line.*")
    )
    sale = Window.partitionBy("sale_id").orderBy("landed")
    earlier = F.min(LINE_NO).over(sale.rowsBetween(Window.unboundedPreceding, -1))
    counted = first.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (F.col(LINE_NO) < F.col("_earlier")))
    counted = counted.withColumn("replaced", F.lead("landed").over(sale))
    change = lambda at, sign: F.struct(F.col(at).alias("known"), F.lit(sign).alias("sign"))
    month = F.trunc("sale_date", "month").alias("month")
    changes = (
        counted.select(month, "sales_amount", F.explode(F.array(change("landed", 1), change("replaced", -1))).alias("at"))
        .where(F.col("at.known").isNotNull())
        # what landed before the month of sale is known from that month on
        .groupBy("month", F.greatest("at.known", "month").alias("known"))
        .agg(F.sum("at.sign").alias("sales"), F.sum(F.col("sales_amount") * F.col("at.sign")).alias("revenue"))
    )
    latest = lines.agg(F.max("landed"))
    known = F.explode(F.sequence("month", F.greatest("month", latest.scalar()), F.expr("interval 1 month")))
    months = changes.groupBy("month").agg(F.sum("sales").alias("final")).where("final > 0").select("month", known.alias("known"))
    so_far = Window.partitionBy("month").orderBy("known")
    total = F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(28,2)")
    return months.join(changes, ["month", "known"], "left").select(
        F.date_format("month", "yyyy-MM").alias("sale_month"), F.last_day("known").alias("known_at"),
        F.coalesce(F.sum("sales").over(so_far), F.lit(0)).cast("bigint").alias("sales"), total.alias("revenue"),
    )
