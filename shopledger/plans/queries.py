"""Named reports and jobs over a folder of landed feeds.

Each function takes ``(spark, source_dir)``: ``source_dir`` holds one parquet table per
feed (``products``, ``customers``, ``suppliers``, ``festivals``, ``shop_sales``,
``upi_payments``, ``purchases``, ``credit_records``). Each returns a DataFrame with the
report's published columns. Jobs that store tables write to a fresh folder under the
shared checkpoint root of the session (see :mod:`shopledger.session`) and return what they
read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import (
    baskets,
    cleaning,
    consistency,
    estimates,
    forecast,
    quality,
    references,
    reorder,
    reports,
    restatement,
    stock,
)
from shopledger.plans import dashboard, jobs
from shopledger.plans.warehouse import Shop
from shopledger.session import fresh_location
from shopledger.sources import ingest
from shopledger.sources.feeds import ALL_FEEDS, PURCHASES, SALES, TRANSACTION_FEEDS

# The as-of date of the credit-aging panel when none is given.
DEFAULT_AGING_AS_OF = dt.date(2026, 12, 31)


def _shop(spark: SparkSession, source_dir: str) -> Shop:
    return Shop.from_dir(spark, source_dir)


# --- ingest and cleaning ----------------------------------------------------------------


def raw_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_summary(ingest.read_feeds(spark, source_dir))


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("products")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("customers")


def clean_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("suppliers")


def clean_festivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("festivals")


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("sales")


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("payments")


def clean_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("purchases")


def clean_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).clean("credit")


# --- quality ------------------------------------------------------------------------------


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).quality_report()


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the rejected rows (with their values as typed) and return them as stored."""
    shop = Shop(ingest.read_feeds(spark, source_dir, TRANSACTION_FEEDS, keep_raw=True))
    root = fresh_location(spark, "quarantine")
    shop.rejected_rows(keep_raw=True).write.mode("overwrite").parquet(f"{root}/rejected_rows")
    return spark.read.parquet(f"{root}/rejected_rows").select("feed", "line_no", "record_id", "reasons")


def parse_failures_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = ingest.read_feeds(spark, source_dir)
    return quality.parse_failures_by_column(raw, ALL_FEEDS)


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = ingest.read_feeds(spark, source_dir, TRANSACTION_FEEDS)
    return quality.duplicate_key_audit(raw, TRANSACTION_FEEDS)


def table_contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    tables = {n: getattr(shop, n) for n in ("dim_product", "dim_customer", "dim_supplier")}
    # The rules on sales concern landed columns only, so the product master stays out.
    return quality.table_contract_violations({**tables, "fact_sales": shop.sales_lines})


# --- warehouse -----------------------------------------------------------------------------


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).dim_date


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).dim_product


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).dim_customer


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).dim_supplier


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).fact_sales


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).fact_payments


def fact_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).fact_purchases


def fact_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).fact_credit


def inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).inventory_snapshot


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).payment_reconciliation


def festival_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return _shop(spark, source_dir).festival_demand


def stock_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return stock.stock_ledger(shop.sales_lines, shop.purchase_lines)


def fifo_sales_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return stock.fifo_sales_profit(shop.sales_lines, shop.fact_purchases)


def unmatched_references(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return references.unmatched_references({
        "fact_sales": shop.sales_lines, "fact_payments": shop.payments, "fact_purchases": shop.purchase_lines,
        "fact_credit": shop.credit, "dim_product": shop.products, "dim_customer": shop.customers,
        "dim_supplier": shop.suppliers,
    })


def inconsistent_records(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    sales = cleaning.clean_rows(shop.raw[SALES.table], replace(SALES, zero_defaults=()))
    purchases = cleaning.clean_rows(shop.raw[PURCHASES.table], PURCHASES)
    return consistency.inconsistent_records(sales, shop.products, shop.payments, purchases, shop.credit)


def unclaimed_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return consistency.unclaimed_payments(shop.sales, shop.payments)


# --- reports ---------------------------------------------------------------------------------


def top_products_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_revenue(_shop(spark, source_dir).sales_lines)


def weekly_revenue_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_revenue_profit(_shop(spark, source_dir).fact_sales)


def outstanding_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.outstanding_by_customer(_shop(spark, source_dir).fact_credit)


def stockout_within_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stockout_within_week(_shop(spark, source_dir).inventory_snapshot)


def reconciliation_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reconciliation_mismatches(_shop(spark, source_dir).payment_reconciliation)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return reports.kpi_summary(shop.fact_sales, shop.fact_credit, shop.inventory_snapshot)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_revenue(_shop(spark, source_dir).sales_lines)


def top_products_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_units(_shop(spark, source_dir).sales_lines)


def inventory_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_risk(_shop(spark, source_dir).inventory_snapshot)


def largest_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.largest_differences(_shop(spark, source_dir).payment_reconciliation)


def credit_aging(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AGING_AS_OF) -> DataFrame:
    return reports.credit_aging(_shop(spark, source_dir).fact_credit, as_of)


def festival_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return reports.festival_leaders(shop.festival_demand, shop.sales_lines)


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return restatement.monthly_revenue_restatement(cleaning.parse_feed(_shop(spark, source_dir).raw[SALES.table], SALES))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    place = fresh_location(spark, "basket_products")
    baskets.basket_products(_shop(spark, source_dir).sales).write.parquet(place)
    return baskets.products_bought_together(spark.read.parquet(place))


def monthly_category_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_category_profit(_shop(spark, source_dir).sales_enriched)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_method_mix(_shop(spark, source_dir).sales_lines)


def revenue_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return reports.revenue_by_customer_type(shop.sales_lines, shop.customers)


def supplier_purchase_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return reports.supplier_purchase_spend(shop.fact_purchases, shop.suppliers)


def sale_payment_match(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = _shop(spark, source_dir)
    return reports.sale_payment_match(shop.sales_lines, shop.fact_payments)


# --- stored jobs -------------------------------------------------------------------------------


def clean_all_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.clean_all_feeds(spark, source_dir, fresh_location(spark, "clean_all_feeds"))


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.warehouse_build(spark, _shop(spark, source_dir), fresh_location(spark, "warehouse_build"))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.warehouse_refresh(spark, _shop(spark, source_dir), fresh_location(spark, "warehouse"))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse, then answer every dashboard panel from what was stored."""
    root = fresh_location(spark, "dashboard_refresh")
    jobs.publish_warehouse(spark, _shop(spark, source_dir), root)
    return dashboard.dashboard_refresh(spark, root, DEFAULT_AGING_AS_OF)


def csv_reports_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.csv_reports_export(spark, _shop(spark, source_dir), fresh_location(spark, "csv_reports"))


def full_etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.full_etl_run(spark, source_dir, fresh_location(spark, "full_etl_run"))


# An analyst's question over the stored warehouse: revenue, profit and units per category
# and month, joining the sales fact to the product dimension.
CATEGORY_MONTH_SQL = """
SELECT p.category,
       date_format(f.sale_date, 'yyyy-MM') AS month,
       count(*) AS sales,
       sum(f.quantity) AS units,
       sum(f.revenue) AS revenue,
       sum(f.gross_profit) AS gross_profit
FROM fact_sales f
LEFT JOIN dim_product p ON p.product_id = f.product_id
GROUP BY p.category, date_format(f.sale_date, 'yyyy-MM')
"""


def warehouse_sql(spark: SparkSession, source_dir: str, sql: str = CATEGORY_MONTH_SQL) -> DataFrame:
    """Publish the warehouse tables that ``sql`` names, then answer it from what was stored."""
    root = fresh_location(spark, "warehouse_sql")
    names = jobs.tables_named(sql)
    jobs.publish_warehouse(spark, _shop(spark, source_dir), root, names)
    return jobs.warehouse_sql(spark, root, sql)


# --- estimates and models --------------------------------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_daily(_shop(spark, source_dir).sales_lines)


def sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.sales_amount_quantiles(_shop(spark, source_dir).sales_enriched)


def frequent_products_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.frequent_products(_shop(spark, source_dir).sales_lines)


def _stored_daily_units(spark: SparkSession, shop: Shop) -> DataFrame:
    """Units per product and day, stored so that the sales are read once for all factors."""
    place = fresh_location(spark, "daily_units")
    forecast.daily_units(shop.sales_lines).write.parquet(place)
    return spark.read.parquet(place)


def demand_forecast(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    shop = _shop(spark, source_dir)
    return forecast.forecast_daily(_stored_daily_units(spark, shop), shop.products, shop.festivals, as_of)


def stock_reorder_plan(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AGING_AS_OF) -> DataFrame:
    shop = _shop(spark, source_dir)
    expected = forecast.forecast_daily(_stored_daily_units(spark, shop), shop.products, shop.festivals, as_of)
    return reorder.stock_reorder_plan(shop.inventory_snapshot, expected, shop.fact_purchases)
