"""Stock through time: a ledger per product and day, and what sold units really cost.

Both start from the same small table: per product and day, the units bought and sold and what
they cost. Running totals go over its days, so even a product that takes a large share of all
sales is a few hundred rows; single sales and purchases are only ordered within their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNITS = "decimal(28,3)"
COST = "decimal(38,5)"
#: Rows of one product that a task lines up at once.
CHUNK_ROWS = 200_000

LEDGER_COLUMNS = ["product_id", "day", "units_in", "units_out", "balance", "short_since"]


def product_days(fact_sales: DataFrame, fact_purchases: DataFrame) -> DataFrame:
    """Per product and day with a sale or purchase: units in and out, and cost of the units in.

    ``cost_in`` covers units with a known unit cost, ``unpriced_in`` counts the others; ``rows``
    counts sales and purchases.
    """
    nothing = lambda kind: F.lit(0).cast(kind)
    bought = F.coalesce(F.col("quantity"), F.lit(0)).cast(UNITS)
    purchases = fact_purchases.select(
        "product_id", F.col("purchase_date").alias("day"), bought.alias("units_in"), nothing(UNITS).alias("units_out"),
        F.coalesce((bought * F.col("unit_cost")).cast(COST), nothing(COST)).alias("cost_in"),
        F.when(F.col("unit_cost").isNull(), bought).otherwise(nothing(UNITS)).alias("unpriced_in"),
    )
    sales = fact_sales.select(
        "product_id", F.col("sale_date").alias("day"), nothing(UNITS).alias("units_in"), bought.alias("units_out"),
        nothing(COST).alias("cost_in"), nothing(UNITS).alias("unpriced_in"),
    )
    total = lambda c, kind: F.sum(c).cast(kind).alias(c)
    return purchases.unionByName(sales).groupBy("product_id", "day").agg(
        total("units_in", UNITS), total("units_out", UNITS), total("cost_in", COST), total("unpriced_in", UNITS),
        F.count(F.lit(1)).alias("rows"),
    )


def stock_ledger(fact_sales: DataFrame, fact_purchases: DataFrame) -> DataFrame:
    """Each product's units in and out and its balance after every day that it moved.

    There is no opening stock, so a balance may be negative. ``short_since`` is the first day
    of the unbroken run of ledger days, up to this one, on which nothing was left.
    """
    so_far = Window.partitionBy("product_id").orderBy("day")
    days = product_days(fact_sales, fact_purchases).withColumn(
        "balance", F.sum(F.col("units_in") - F.col("units_out")).over(so_far).cast("decimal(29,3)")
    )
    # Days without stock share the number of days with stock before them.
    days = days.withColumn("_run", F.count_if(F.col("balance") > 0).over(so_far))
    short = F.col("balance") <= 0
    first = F.min(F.when(short, F.col("day"))).over(Window.partitionBy("product_id", "_run"))
    return days.withColumn("short_since", F.when(short, first)).select(*LEDGER_COLUMNS)


def fifo_sales_profit(fact_sales: DataFrame, fact_purchases: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each sale's profit when units leave in the order in which they were bought.

    The n-th unit sold of a product costs what the n-th unit bought did. Lined up from the
    first unit on, a sale reaches from unit a to unit b of all that was sold, and costs C(b) -
    C(a), where C(x) is the cost of the first x units bought. So no sale is compared with all
    purchases: each end only needs the purchase that it falls into, the last one that starts at
    or before it. These are found by sorting the ends of sales among the starts of purchases. The
    units of a product are cut into chunks of about ``chunk_rows`` rows for this; each chunk is
    given the purchase that reaches into it.

    Purchases count by date and id, sales likewise; null quantities are 0 units.
    ``uncosted_units`` were never bought or have no known cost; with any of these, or without a
    quantity or revenue, the profit is null.
    """
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    product = Window.partitionBy("product_id")
    before = lambda c, kind: F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast(kind).alias(f"_{c}")
    bought, sold = F.sum("units_in").over(product), F.sum("units_out").over(product)
    days = product_days(fact_sales, fact_purchases).select(
        "product_id", "day", before("units_in", UNITS), before("units_out", UNITS), before("cost_in", COST),
        before("unpriced_in", UNITS), bought.cast(UNITS).alias("_bought"),
        F.ceil(F.sum("rows").over(product) / chunk_rows).alias("_chunks"),
        F.greatest(bought, sold).cast("double").alias("_axis"),
        F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("day"))).alias("_from_last"),
        (F.sum("cost_in").over(product)).cast(COST).alias("_all_cost"),
        (F.sum("unpriced_in").over(product)).cast(UNITS).alias("_all_unpriced"),
    )

    def chunk(at: str):
        share = F.when(F.col("_axis") > 0, F.col(at).cast("double") / F.col("_axis")).otherwise(0.0)
        return F.least(F.floor(share * F.col("_chunks")), F.col("_chunks") - 1).alias("_chunk")

    within = lambda c, key: F.coalesce(
        F.sum(c).over(Window.partitionBy("product_id", "day").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast(UNITS)
    purchases = fact_purchases.select(
        "purchase_id", "product_id", F.col("purchase_date").alias("day"), units.alias("_units"), "unit_cost"
    ).join(days, ["product_id", "day"])
    cost = F.coalesce((F.col("_units") * F.col("unit_cost")).cast(COST), F.lit(0))
    unpriced = F.when(F.col("unit_cost").isNull(), F.col("_units")).otherwise(F.lit(0))
    starts = purchases.withColumns({"_cost": cost, "_unpriced": unpriced}).select(
        "product_id", "_axis", "_chunks",
        (F.col("_units_in") + within("_units", "purchase_id")).cast(UNITS).alias("at"),
        (F.col("_cost_in") + within("_cost", "purchase_id")).cast(COST).alias("cost"),
        (F.col("_unpriced_in") + within("_unpriced", "purchase_id")).cast(UNITS).alias("unpriced"),
        F.col("unit_cost").cast("decimal(18,2)").alias("unit_cost"), "_units",
    )
    # Without purchases of no units, only one starts at any place.
    starts = starts.where("_units > 0").drop("_units")
    # Behind everything bought, units have no known cost.
    behind = days.where("_from_last = 1").select(
        "product_id", "_axis", "_chunks", F.col("_bought").alias("at"), F.col("_all_cost").alias("cost"),
        F.col("_all_unpriced").alias("unpriced"), F.lit(None).cast("decimal(18,2)").alias("unit_cost"),
    )
    point = F.struct("at", "cost", "unpriced", "unit_cost")
    starts = starts.unionByName(behind).select("product_id", chunk("at"), point.alias("start"), "_chunks")

    # The last start of each chunk reaches into the following ones, up to the next start.
    last = starts.groupBy("product_id", "_chunk").agg(F.max("start").alias("start"), F.max("_chunks").alias("_chunks"))
    following = F.coalesce(F.lead("_chunk").over(Window.partitionBy("product_id").orderBy("_chunk")), F.col("_chunks") - 1)
    reached = last.withColumn("_until", following).where(F.col("_until") > F.col("_chunk")).select(
        "product_id", F.explode(F.sequence(F.col("_chunk") + 1, F.col("_until"))).alias("_chunk"), "start"
    )
    sales = fact_sales.select(
        "sale_id", "sale_date", "product_id", F.col("sale_date").alias("day"), units.alias("_units"),
        F.when(F.col("quantity").isNotNull(), F.col("revenue")).alias("_revenue"),
    ).join(days, ["product_id", "day"])
    a = (F.col("_units_out") + within("_units", "sale_id")).cast(UNITS)
    ends = sales.withColumn("_a", a).withColumn("at", F.explode(F.array("_a", (F.col("_a") + F.col("_units")).cast(UNITS))))
    ends = ends.select("product_id", chunk("at"), "at", F.struct("sale_id", "sale_date", "_revenue").alias("sale"))
    marks = starts.select("product_id", "_chunk", "start").unionByName(reached).withColumn("at", F.col("start.at"))
    in_order = Window.partitionBy("product_id", "_chunk").orderBy("at", F.col("sale").isNotNull())
    met = marks.unionByName(ends, allowMissingColumns=True).withColumn("_in", F.last("start", ignorenulls=True).over(in_order))
    past = F.col("at") - F.col("_in.at")
    known = F.col("_in.unit_cost").isNotNull()
    totals = met.where("sale is not null").select(
        "product_id", "sale",
        (F.col("_in.cost") + F.when(known, (past * F.col("_in.unit_cost")).cast(COST)).otherwise(0)).cast(COST).alias("c"),
        (F.col("_in.unpriced") + F.when(known, F.lit(0)).otherwise(past)).cast(UNITS).alias("u"),
    )
    sale = totals.groupBy("product_id", "sale").agg(
        (F.max("c") - F.min("c")).cast(COST).alias("fifo_cost"), (F.max("u") - F.min("u")).cast(UNITS).alias("uncosted_units")
    )
    profit = F.when(F.col("uncosted_units") == 0, (F.col("sale._revenue") - F.col("fifo_cost")).cast(COST))
    return sale.select("sale.sale_id", "sale.sale_date", "product_id", "fifo_cost", "uncosted_units", profit.alias("fifo_profit"))
