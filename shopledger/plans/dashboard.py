"""The shop dashboard's panels as one long table, answered from the stored warehouse only."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from shopledger.operators import reports
from shopledger.sources.versions import read_current

TABLES = ("fact_sales", "fact_credit", "inventory_snapshot", "payment_reconciliation", "festival_demand")


def long_panel(name: str, panel: DataFrame) -> DataFrame:
    """One row per row and numeric column of a panel: panel, position, item, measure and value.

    ``panel`` comes in the order that it is shown in, which row ids keep; only its final rows
    are numbered. Text and dates make up the item.
    """
    numbers = [f.name for f in panel.schema if isinstance(f.dataType, NumericType)]
    labels = [
        F.date_format(f.name, "yyyy-MM-dd") if isinstance(f.dataType, DateType) else F.col(f.name)
        for f in panel.schema if f.name not in numbers
    ]
    item = F.concat_ws(" | ", *labels) if labels else F.lit("")
    measures = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    placed = panel.select(F.monotonically_increasing_id().alias("_row"), item.alias("item"), measures.alias("_measures"))
    placed = placed.withColumn("position", F.row_number().over(Window.orderBy("_row")))
    return placed.select(F.lit(name).alias("panel"), "position", "item", F.inline("_measures"))


def dashboard_refresh(spark: SparkSession, warehouse_root: str, as_of: dt.date) -> DataFrame:
    """Every panel from the current version of the warehouse, which is only read.

    ``as_of`` is the date that the ages of open credit run to. If a table is missing, the
    error names it. All panels come from the same version, even if a new one is published
    meanwhile.
    """
    t = read_current(spark, warehouse_root, TABLES)
    panels = {
        "kpi_summary": reports.kpi_summary(t["fact_sales"], t["fact_credit"], t["inventory_snapshot"]),
        "daily_revenue": reports.daily_revenue(t["fact_sales"]),
        "top_products_units": reports.top_products_units(t["fact_sales"]),
        "inventory_risk": reports.inventory_risk(t["inventory_snapshot"]),
        "largest_differences": reports.largest_differences(t["payment_reconciliation"]),
        "credit_aging": reports.credit_aging(t["fact_credit"], as_of),
        "festival_leaders": reports.festival_leaders(t["festival_demand"], t["fact_sales"]),
    }
    return reduce(DataFrame.unionByName, [long_panel(name, panel) for name, panel in panels.items()])
