"""Physical plan checks: no Python evaluation, no nested-loop or cartesian joins, pruned scans."""

import os
import re

import pytest

from shopledger.plans import queries as q

BATCH_QUERIES = [
    "clean_sales", "clean_purchases", "clean_credit", "quality_report", "rejected_rows", "parse_failures_by_column",
    "duplicate_key_audit", "table_contract_violations", "dim_date", "fact_sales", "inventory_snapshot",
    "payment_reconciliation", "festival_demand", "top_products_revenue", "weekly_revenue_profit", "kpi_summary",
    "credit_aging", "festival_leaders", "monthly_category_profit", "revenue_by_customer_type",
    "supplier_purchase_spend", "sale_payment_match", "approx_distinct_customers_daily", "sales_amount_quantiles",
    "frequent_products_approx", "demand_forecast",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_stay_in_the_jvm_without_all_pairs_joins(spark, source, name):
    plan = _plan(getattr(q, name)(spark, source))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_first_row_rule_is_cut_before_the_shuffle(spark, source):
    plan = q.clean_sales(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    text = q.clean_sales(spark, source)._jdf.queryExecution().toString()
    assert "Partial" in text


def test_reports_read_only_the_columns_they_use(spark, source):
    df = q.top_products_revenue(spark, source)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    sales_scans = [s for s in schemas if "sale_id" in s]
    assert sales_scans and all("received_at" not in s for s in sales_scans)


@pytest.mark.parametrize(
    "name", ["daily_revenue", "top_products_revenue", "top_products_units", "payment_reconciliation", "payment_method_mix",
             "sale_payment_match", "approx_distinct_customers_daily", "frequent_products_approx", "dim_date"]
)
def test_reports_without_product_columns_leave_the_master_alone(spark, source, name):
    files = getattr(q, name)(spark, source).inputFiles()
    assert files and not any("/products.parquet" in f for f in files)
