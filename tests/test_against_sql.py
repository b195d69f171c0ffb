"""Every report against its independent DuckDB restatement, on the small and the odd tables."""

import os

import pytest
from sqlcheck import compare, duck_connection

from shopledger.plans import duckdb_sql as sql
from shopledger.plans import queries as q

# (report, SQL, whether its row order is part of the result)
CASES = [
    ("raw_feed_ingest", sql.RAW_FEED_INGEST_SQL, False),
    ("clean_products", sql.CLEAN_PRODUCTS_SQL, False),
    ("clean_customers", sql.CLEAN_CUSTOMERS_SQL, False),
    ("clean_suppliers", sql.CLEAN_SUPPLIERS_SQL, False),
    ("clean_festivals", sql.CLEAN_FESTIVALS_SQL, False),
    ("clean_sales", sql.CLEAN_SALES_SQL, False),
    ("clean_payments", sql.CLEAN_PAYMENTS_SQL, False),
    ("clean_purchases", sql.CLEAN_PURCHASES_SQL, False),
    ("clean_credit", sql.CLEAN_CREDIT_SQL, False),
    ("quality_report", sql.QUALITY_REPORT_SQL, False),
    ("rejected_rows", sql.REJECTED_ROWS_SQL, False),
    ("parse_failures_by_column", sql.PARSE_FAILURES_BY_COLUMN_SQL, False),
    ("duplicate_key_audit", sql.DUPLICATE_KEY_AUDIT_SQL, False),
    ("table_contract_violations", sql.TABLE_CONTRACT_VIOLATIONS_SQL, False),
    ("dim_date", sql.DIM_DATE_SQL, False),
    ("fact_sales", sql.FACT_SALES_SQL, False),
    ("fact_payments", sql.FACT_PAYMENTS_SQL, False),
    ("fact_purchases", sql.FACT_PURCHASES_SQL, False),
    ("fact_credit", sql.FACT_CREDIT_SQL, False),
    ("inventory_snapshot", sql.INVENTORY_SNAPSHOT_SQL, False),
    ("payment_reconciliation", sql.PAYMENT_RECONCILIATION_SQL, False),
    ("festival_demand", sql.FESTIVAL_DEMAND_SQL, False),
    ("top_products_revenue", sql.TOP_PRODUCTS_REVENUE_SQL, True),
    ("weekly_revenue_profit", sql.WEEKLY_REVENUE_PROFIT_SQL, True),
    ("outstanding_by_customer", sql.OUTSTANDING_BY_CUSTOMER_SQL, True),
    ("stockout_within_week", sql.STOCKOUT_WITHIN_WEEK_SQL, True),
    ("reconciliation_mismatches", sql.RECONCILIATION_MISMATCHES_SQL, True),
    ("kpi_summary", sql.KPI_SUMMARY_SQL, False),
    ("daily_revenue", sql.DAILY_REVENUE_SQL, True),
    ("top_products_units", sql.TOP_PRODUCTS_UNITS_SQL, True),
    ("inventory_risk", sql.INVENTORY_RISK_SQL, True),
    ("largest_differences", sql.LARGEST_DIFFERENCES_SQL, True),
    ("credit_aging", sql.CREDIT_AGING_SQL, True),
    ("festival_leaders", sql.FESTIVAL_LEADERS_SQL, True),
    ("monthly_category_profit", sql.MONTHLY_CATEGORY_PROFIT_SQL, False),
    ("payment_method_mix", sql.PAYMENT_METHOD_MIX_SQL, False),
    ("revenue_by_customer_type", sql.REVENUE_BY_CUSTOMER_TYPE_SQL, False),
    ("supplier_purchase_spend", sql.SUPPLIER_PURCHASE_SPEND_SQL, False),
    ("sale_payment_match", sql.SALE_PAYMENT_MATCH_SQL, False),
    ("warehouse_build", sql.WAREHOUSE_COUNTS_SQL, False),
    ("stock_ledger", sql.STOCK_LEDGER_SQL, False),
    ("fifo_sales_profit", sql.FIFO_SALES_PROFIT_SQL, False),
    ("unmatched_references", sql.UNMATCHED_REFERENCES_SQL, False),
    ("inconsistent_records", sql.INCONSISTENT_RECORDS_SQL, False),
    ("unclaimed_payments", sql.UNCLAIMED_PAYMENTS_SQL, False),
    ("monthly_revenue_restatement", sql.MONTHLY_REVENUE_RESTATEMENT_SQL, False),
    ("products_bought_together", sql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {f: duck_connection(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,query_sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, ducks, folder, name, query_sql, ordered):
    source = os.path.join(data_root, folder)
    got = getattr(q, name)(spark, source).collect()
    want = ducks[folder].execute(query_sql).fetchall()
    assert compare(got, want, ordered=ordered) == []
