"""The reports written independently as DuckDB SQL, used to check the Spark jobs.

Each ``*_SQL`` constant answers one named report over the landed tables registered as
views under their own names (``products``, ``shop_sales``, ...). They share one chain of
common table expressions that restates the cleaning rules in SQL: missing-value tokens,
strict numerals and ISO dates, validity, first valid line per id, and the derived
measures. The tests run these through DuckDB and compare with the Spark results.
"""

from __future__ import annotations

TOKENS = "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>'"
NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
WHOLE = r"[+-]?[0-9]+"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _m(c: str) -> str:
    return f"(CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END)"


def _num(c: str, scale: int) -> str:
    t = f"trim({_m(c)})"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMERAL}') THEN TRY_CAST({t} AS DECIMAL(18,{scale})) END)"


def _whole(c: str) -> str:
    t = f"trim({_m(c)})"
    return f"(CASE WHEN regexp_full_match({t}, '{WHOLE}') THEN TRY_CAST({t} AS BIGINT) END)"


def _date(c: str) -> str:
    t = _m(c)
    return f"(CASE WHEN regexp_full_match({t}, '{ISO_DATE}') THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)"


def _key(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%m%d') AS INTEGER)"


CLEAN_CTES = f"""
p_products AS (
  SELECT {_m('product_id')} AS product_id, {_m('product_name')} AS product_name, {_m('category')} AS category,
         {_num('cost_price', 2)} AS cost_price, {_num('selling_price', 2)} AS selling_price,
         {_whole('reorder_level')} AS reorder_level, line_no
  FROM products),
clean_products AS (
  SELECT * FROM p_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1),
p_customers AS (
  SELECT {_m('customer_id')} AS customer_id, {_m('customer_name')} AS customer_name, {_m('phone')} AS phone,
         {_m('customer_type')} AS customer_type, line_no
  FROM customers),
clean_customers AS (
  SELECT * FROM p_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1),
p_suppliers AS (
  SELECT {_m('supplier_id')} AS supplier_id, {_m('supplier_name')} AS supplier_name, line_no FROM suppliers),
clean_suppliers AS (
  SELECT * FROM p_suppliers QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY line_no) = 1),
clean_festivals AS (
  SELECT {_m('festival_id')} AS festival_id, {_m('festival_name')} AS festival_name,
         {_date('start_date')} AS start_date, {_date('end_date')} AS end_date, line_no
  FROM festivals),
p_sales AS (
  SELECT {_m('sale_id')} AS sale_id, {_date('sale_date')} AS sale_date, {_m('product_id')} AS product_id,
         {_m('customer_id')} AS customer_id, {_num('quantity', 3)} AS quantity,
         coalesce({_num('discount_per_unit', 2)}, CAST(0 AS DECIMAL(18,2))) AS discount_per_unit,
         {_num('sales_amount', 2)} AS sales_amount, {_m('payment_method')} AS payment_method, line_no, sale_id AS typed_id
  FROM shop_sales),
v_sales AS (
  SELECT *, (sale_id IS NULL OR product_id IS NULL OR sale_date IS NULL
             OR coalesce(quantity <= 0, false) OR coalesce(sales_amount <= 0, false)) AS invalid,
         list_filter([CASE WHEN sale_id IS NULL THEN 'missing_id' END,
                      CASE WHEN product_id IS NULL THEN 'missing_reference' END,
                      CASE WHEN sale_date IS NULL THEN 'missing_date' END,
                      CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
                      CASE WHEN sales_amount <= 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM p_sales),
clean_sales AS (
  SELECT * EXCLUDE (invalid, reasons) FROM v_sales WHERE NOT invalid
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_no) = 1),
p_payments AS (
  SELECT {_m('transaction_id')} AS transaction_id, {_m('sale_id')} AS sale_id,
         {_date('transaction_date')} AS transaction_date, {_num('amount', 2)} AS amount,
         {_m('status')} AS status, line_no, transaction_id AS typed_id
  FROM upi_payments),
v_payments AS (
  SELECT *, (transaction_id IS NULL OR sale_id IS NULL OR transaction_date IS NULL
             OR coalesce(amount <= 0, false)) AS invalid,
         list_filter([CASE WHEN transaction_id IS NULL THEN 'missing_id' END,
                      CASE WHEN sale_id IS NULL THEN 'missing_reference' END,
                      CASE WHEN transaction_date IS NULL THEN 'missing_date' END,
                      CASE WHEN amount <= 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM p_payments),
clean_payments AS (
  SELECT * EXCLUDE (invalid, reasons) FROM v_payments WHERE NOT invalid
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1),
p_purchases AS (
  SELECT {_m('purchase_id')} AS purchase_id, {_date('purchase_date')} AS purchase_date,
         {_m('supplier_id')} AS supplier_id, {_m('product_id')} AS product_id,
         {_num('quantity', 3)} AS quantity, {_num('unit_cost', 2)} AS unit_cost,
         {_num('purchase_amount', 2)} AS purchase_amount, line_no, purchase_id AS typed_id
  FROM purchases),
v_purchases AS (
  SELECT *, (purchase_id IS NULL OR product_id IS NULL OR purchase_date IS NULL
             OR coalesce(quantity <= 0, false)) AS invalid,
         list_filter([CASE WHEN purchase_id IS NULL THEN 'missing_id' END,
                      CASE WHEN product_id IS NULL THEN 'missing_reference' END,
                      CASE WHEN purchase_date IS NULL THEN 'missing_date' END,
                      CASE WHEN quantity <= 0 THEN 'bad_quantity' END], lambda x: x IS NOT NULL) AS reasons
  FROM p_purchases),
d_purchases AS (
  SELECT * EXCLUDE (invalid, reasons) FROM v_purchases WHERE NOT invalid
  QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY line_no) = 1),
clean_purchases AS (
  SELECT d.purchase_id, d.purchase_date, d.supplier_id, d.product_id, d.quantity,
         coalesce(d.unit_cost, p.cost_price) AS unit_cost,
         CAST(d.quantity * coalesce(d.unit_cost, p.cost_price) AS DECIMAL(28,5)) AS purchase_amount,
         d.unit_cost IS NULL AS cost_was_missing, d.line_no
  FROM d_purchases d LEFT JOIN clean_products p ON p.product_id = d.product_id),
p_credit AS (
  SELECT {_m('credit_id')} AS credit_id, {_m('customer_id')} AS customer_id,
         {_date('credit_date')} AS credit_date, {_date('due_date')} AS due_date,
         {_num('credit_amount', 2)} AS credit_amount,
         coalesce({_num('amount_paid', 2)}, CAST(0 AS DECIMAL(18,2))) AS amount_paid, line_no, credit_id AS typed_id
  FROM credit_records),
v_credit AS (
  SELECT *, (credit_id IS NULL OR customer_id IS NULL OR credit_date IS NULL
             OR coalesce(credit_amount <= 0, false)) AS invalid,
         list_filter([CASE WHEN credit_id IS NULL THEN 'missing_id' END,
                      CASE WHEN customer_id IS NULL THEN 'missing_reference' END,
                      CASE WHEN credit_date IS NULL THEN 'missing_date' END,
                      CASE WHEN credit_amount <= 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM p_credit),
clean_credit AS (
  SELECT * EXCLUDE (invalid, reasons),
         CAST(CASE WHEN credit_amount - amount_paid < 0 THEN 0 ELSE credit_amount - amount_paid END
              AS DECIMAL(19,2)) AS outstanding_amount
  FROM v_credit WHERE NOT invalid
  QUALIFY row_number() OVER (PARTITION BY credit_id ORDER BY line_no) = 1),
fact_sales AS (
  SELECT s.sale_id, s.sale_date, s.product_id, s.customer_id, s.quantity, s.discount_per_unit,
         s.sales_amount, s.payment_method, p.cost_price, s.sales_amount AS revenue,
         CAST(p.cost_price * s.quantity AS DECIMAL(28,5)) AS cogs,
         CAST(s.sales_amount - CAST(p.cost_price * s.quantity AS DECIMAL(28,5)) AS DECIMAL(28,5)) AS gross_profit,
         {_key('s.sale_date')} AS date_id, p.category
  FROM clean_sales s LEFT JOIN clean_products p ON p.product_id = s.product_id),
fact_payments AS (SELECT *, {_key('transaction_date')} AS date_id FROM clean_payments),
fact_purchases AS (SELECT *, {_key('purchase_date')} AS date_id FROM clean_purchases),
fact_credit AS (SELECT *, {_key('credit_date')} AS date_id FROM clean_credit),
inv_span AS (
  SELECT greatest(coalesce(datediff('day', min(sale_date), max(sale_date)) + 1, 1), 1) AS sales_days FROM fact_sales),
inv_bought AS (SELECT product_id, sum(quantity) AS u FROM clean_purchases GROUP BY product_id),
inv_sold AS (SELECT product_id, sum(quantity) AS u FROM fact_sales GROUP BY product_id),
inv_base AS (
  SELECT p.product_id, p.product_name, p.category, coalesce(p.reorder_level, 0) AS reorder_level,
         CAST(coalesce(b.u, 0) AS DECIMAL(28,3)) AS units_purchased,
         CAST(coalesce(s.u, 0) AS DECIMAL(28,3)) AS units_sold, x.sales_days
  FROM clean_products p
  LEFT JOIN inv_bought b ON b.product_id = p.product_id
  LEFT JOIN inv_sold s ON s.product_id = p.product_id
  CROSS JOIN inv_span x),
inv_cover AS (
  SELECT *,
         CAST(CASE WHEN units_purchased - units_sold < 0 THEN 0 ELSE units_purchased - units_sold END
              AS DECIMAL(28,3)) AS current_stock_estimate,
         CAST(units_sold AS DOUBLE) / CAST(sales_days AS DOUBLE) AS avg_daily_sales
  FROM inv_base),
inv_days AS (
  SELECT *, CASE WHEN avg_daily_sales = 0 THEN 9999.0
                 ELSE CAST(current_stock_estimate AS DOUBLE) / avg_daily_sales END AS estimated_days_remaining
  FROM inv_cover),
inventory_snapshot AS (
  SELECT product_id, product_name, category, reorder_level, units_purchased, units_sold,
         current_stock_estimate, avg_daily_sales, estimated_days_remaining,
         CASE WHEN estimated_days_remaining <= 3 THEN 'CRITICAL'
              WHEN estimated_days_remaining <= 7 THEN 'LOW'
              WHEN current_stock_estimate <= reorder_level THEN 'REORDER'
              ELSE 'HEALTHY' END AS stock_status
  FROM inv_days),
rec_sales AS (
  SELECT sale_date AS d, sum(revenue) AS t FROM fact_sales
  WHERE payment_method IS DISTINCT FROM 'CREDIT' GROUP BY sale_date),
rec_pays AS (SELECT transaction_date AS d, sum(amount) AS t FROM fact_payments GROUP BY transaction_date),
rec_both AS (
  SELECT coalesce(s.d, p.d) AS date, CAST(coalesce(s.t, 0) AS DECIMAL(28,2)) AS sales_total,
         CAST(coalesce(p.t, 0) AS DECIMAL(28,2)) AS payment_total
  FROM rec_sales s FULL OUTER JOIN rec_pays p ON s.d = p.d),
payment_reconciliation AS (
  SELECT date, sales_total, payment_total, CAST(sales_total - payment_total AS DECIMAL(29,2)) AS difference,
         CASE WHEN abs(sales_total - payment_total) <= 1.00 THEN 'RECONCILED' ELSE 'MISMATCH' END AS status
  FROM rec_both),
fest_sums AS (
  SELECT f.line_no, s.product_id,
         sum(CASE WHEN s.sale_date BETWEEN f.start_date - 14 AND f.start_date - 8 THEN s.quantity END) AS b,
         sum(CASE WHEN s.sale_date BETWEEN f.start_date - 7 AND f.start_date THEN s.quantity END) AS w
  FROM clean_festivals f JOIN fact_sales s ON s.sale_date BETWEEN f.start_date - 14 AND f.start_date
  WHERE s.quantity IS NOT NULL
  GROUP BY f.line_no, s.product_id),
festival_demand AS (
  SELECT f.festival_id, f.festival_name, p.product_id,
         CAST(coalesce(x.b, 0) AS DECIMAL(28,3)) AS baseline_units,
         CAST(coalesce(x.w, 0) AS DECIMAL(28,3)) AS festival_window_units,
         CASE WHEN coalesce(x.b, 0) = 0 THEN NULL
              ELSE round_even((CAST(coalesce(x.w, 0) AS DOUBLE) - CAST(x.b AS DOUBLE)) / CAST(x.b AS DOUBLE) * 100, 2)
         END AS demand_change_pct
  FROM clean_festivals f CROSS JOIN clean_products p
  LEFT JOIN fest_sums x ON x.line_no = f.line_no AND x.product_id = p.product_id)
"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_CTES}\n{body}"


CLEAN_PRODUCTS_SQL = _with(
    "SELECT product_id, product_name, category, cost_price, selling_price, reorder_level FROM clean_products")
CLEAN_CUSTOMERS_SQL = _with("SELECT customer_id, customer_name, phone, customer_type FROM clean_customers")
CLEAN_SUPPLIERS_SQL = _with("SELECT supplier_id, supplier_name FROM clean_suppliers")
CLEAN_FESTIVALS_SQL = _with("SELECT festival_id, festival_name, start_date, end_date FROM clean_festivals")
CLEAN_SALES_SQL = _with(
    "SELECT sale_id, sale_date, product_id, customer_id, quantity, discount_per_unit, sales_amount, payment_method"
    " FROM clean_sales")
CLEAN_PAYMENTS_SQL = _with("SELECT transaction_id, sale_id, transaction_date, amount, status FROM clean_payments")
CLEAN_PURCHASES_SQL = _with(
    "SELECT purchase_id, purchase_date, supplier_id, product_id, quantity, unit_cost, purchase_amount"
    " FROM clean_purchases")
CLEAN_CREDIT_SQL = _with(
    "SELECT credit_id, customer_id, credit_date, due_date, credit_amount, amount_paid, outstanding_amount"
    " FROM clean_credit")

DIM_PRODUCT_SQL = CLEAN_PRODUCTS_SQL
DIM_CUSTOMER_SQL = CLEAN_CUSTOMERS_SQL
DIM_SUPPLIER_SQL = CLEAN_SUPPLIERS_SQL

DIM_DATE_SQL = _with(f"""
, span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT sale_date AS d FROM clean_sales UNION ALL SELECT transaction_date FROM clean_payments
    UNION ALL SELECT purchase_date FROM clean_purchases UNION ALL SELECT credit_date FROM clean_credit)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span WHERE lo IS NOT NULL)
SELECT {_key('full_date')} AS date_id, full_date, CAST(year(full_date) AS INTEGER) AS year,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week, CAST(day(full_date) AS INTEGER) AS day,
       strftime(full_date, '%A') AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM days""")

FACT_SALES_SQL = _with(
    "SELECT sale_id, sale_date, product_id, customer_id, quantity, discount_per_unit, sales_amount, payment_method,"
    " cost_price, revenue, cogs, gross_profit, date_id FROM fact_sales")
FACT_PAYMENTS_SQL = _with("SELECT transaction_id, sale_id, transaction_date, amount, status, date_id FROM fact_payments")
FACT_PURCHASES_SQL = _with(
    "SELECT purchase_id, purchase_date, supplier_id, product_id, quantity, unit_cost, purchase_amount, date_id"
    " FROM fact_purchases")
FACT_CREDIT_SQL = _with(
    "SELECT credit_id, customer_id, credit_date, due_date, credit_amount, amount_paid, outstanding_amount, date_id"
    " FROM fact_credit")

INVENTORY_SNAPSHOT_SQL = _with("SELECT * FROM inventory_snapshot")
PAYMENT_RECONCILIATION_SQL = _with("SELECT * FROM payment_reconciliation")
FESTIVAL_DEMAND_SQL = _with("SELECT * FROM festival_demand")

TOP_PRODUCTS_REVENUE_SQL = _with("""
SELECT product_id, sum(revenue) AS revenue FROM fact_sales GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10""")

WEEKLY_REVENUE_PROFIT_SQL = _with("""
SELECT strftime(sale_date, '%Y-%W') AS year_week,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(sum(gross_profit), 2) AS DECIMAL(38,2)) AS gross_profit
FROM fact_sales GROUP BY year_week ORDER BY year_week""")

OUTSTANDING_BY_CUSTOMER_SQL = _with("""
SELECT customer_id, CAST(round(sum(outstanding_amount), 2) AS DECIMAL(38,2)) AS outstanding
FROM fact_credit WHERE outstanding_amount > 0 GROUP BY customer_id
ORDER BY outstanding DESC, customer_id ASC NULLS LAST""")

STOCKOUT_WITHIN_WEEK_SQL = _with("""
SELECT product_id, product_name, current_stock_estimate, estimated_days_remaining FROM inventory_snapshot
WHERE estimated_days_remaining <= 7 ORDER BY estimated_days_remaining, product_id ASC NULLS LAST""")

RECONCILIATION_MISMATCHES_SQL = _with("""
SELECT * FROM payment_reconciliation WHERE status = 'MISMATCH' ORDER BY abs(difference) DESC, date""")

KPI_SUMMARY_SQL = _with("""
SELECT CAST(coalesce((SELECT sum(revenue) FROM fact_sales), 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce((SELECT sum(gross_profit) FROM fact_sales), 0) AS DECIMAL(38,5)) AS total_gross_profit,
       CAST(coalesce((SELECT sum(outstanding_amount) FROM fact_credit), 0) AS DECIMAL(29,2)) AS total_outstanding,
       (SELECT count(*) FROM inventory_snapshot WHERE stock_status IN ('CRITICAL', 'LOW', 'REORDER'))
         AS low_stock_products""")

DAILY_REVENUE_SQL = _with("""
SELECT sale_date, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM fact_sales GROUP BY sale_date ORDER BY sale_date""")

TOP_PRODUCTS_UNITS_SQL = _with("""
SELECT product_id, CAST(coalesce(sum(quantity), 0) AS DECIMAL(28,3)) AS units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM fact_sales GROUP BY product_id ORDER BY revenue DESC, product_id ASC NULLS LAST LIMIT 10""")

INVENTORY_RISK_SQL = _with("""
SELECT product_id, product_name, units_purchased, units_sold, current_stock_estimate, avg_daily_sales,
       estimated_days_remaining, stock_status
FROM inventory_snapshot ORDER BY estimated_days_remaining, product_id ASC NULLS LAST LIMIT 15""")

LARGEST_DIFFERENCES_SQL = _with("""
SELECT * FROM payment_reconciliation ORDER BY abs(difference) DESC, date LIMIT 15""")

CREDIT_AGING_SQL = _with("""
SELECT customer_id, CAST(sum(outstanding_amount) AS DECIMAL(29,2)) AS outstanding,
       CAST(max(greatest(datediff('day', credit_date, DATE '2026-12-31'), 0)) AS INTEGER) AS max_days
FROM fact_credit WHERE outstanding_amount > 0 GROUP BY customer_id
ORDER BY outstanding DESC, customer_id ASC NULLS LAST LIMIT 15""")

FESTIVAL_LEADERS_SQL = _with("""
, rev AS (SELECT product_id, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue FROM fact_sales GROUP BY product_id)
SELECT d.*, r.revenue FROM festival_demand d LEFT JOIN rev r ON r.product_id = d.product_id
ORDER BY d.demand_change_pct DESC NULLS LAST, d.festival_id ASC NULLS LAST, d.festival_name ASC NULLS LAST,
         d.product_id ASC NULLS LAST
LIMIT 20""")

MONTHLY_CATEGORY_PROFIT_SQL = _with("""
SELECT strftime(sale_date, '%Y-%m') AS month, category, count(*) AS sales,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(cogs) AS DECIMAL(38,5)) AS cogs,
       CAST(sum(gross_profit) AS DECIMAL(38,5)) AS gross_profit
FROM fact_sales GROUP BY ALL""")

PAYMENT_METHOD_MIX_SQL = _with("""
SELECT sale_date, payment_method, count(*) AS sales, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM fact_sales GROUP BY ALL""")

REVENUE_BY_CUSTOMER_TYPE_SQL = _with("""
SELECT strftime(f.sale_date, '%Y-%m') AS month, c.customer_type, count(*) AS sales,
       count(DISTINCT f.customer_id) AS customers, CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(28,2)) AS revenue
FROM fact_sales f LEFT JOIN clean_customers c ON c.customer_id = f.customer_id GROUP BY ALL""")

SUPPLIER_PURCHASE_SPEND_SQL = _with("""
SELECT f.supplier_id, s.supplier_name, count(*) AS purchase_orders, count(DISTINCT f.product_id) AS products,
       CAST(coalesce(sum(f.quantity), 0) AS DECIMAL(28,3)) AS units,
       CAST(coalesce(sum(f.purchase_amount), 0) AS DECIMAL(38,5)) AS spend
FROM fact_purchases f LEFT JOIN clean_suppliers s ON s.supplier_id = f.supplier_id GROUP BY ALL""")

SALE_PAYMENT_MATCH_SQL = _with("""
, paid AS (SELECT sale_id, count(*) AS n, sum(amount) AS amt FROM fact_payments WHERE status = 'SUCCESS' GROUP BY sale_id)
SELECT f.sale_id, f.sale_date, f.sales_amount, coalesce(p.n, 0) AS payments,
       CAST(coalesce(p.amt, 0) AS DECIMAL(28,2)) AS paid_amount,
       CASE WHEN f.sales_amount IS NULL THEN 'UNKNOWN'
            WHEN coalesce(p.n, 0) = 0 THEN 'UNPAID'
            WHEN abs(f.sales_amount - coalesce(p.amt, 0)) <= 1.00 THEN 'MATCHED'
            WHEN coalesce(p.amt, 0) < f.sales_amount THEN 'SHORT'
            ELSE 'OVER' END AS match_status
FROM fact_sales f LEFT JOIN paid p ON p.sale_id = f.sale_id
WHERE f.payment_method IS DISTINCT FROM 'CREDIT'""")

QUALITY_REPORT_SQL = _with("""
, q AS (
  SELECT 'products' AS dataset, (SELECT count(*) FROM products) AS input_rows, 0 AS invalid_rows,
         (SELECT count(*) FROM clean_products) AS output_rows,
         (SELECT count(*) FROM clean_products WHERE product_id IS NULL OR product_name IS NULL) AS missing
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), 0, (SELECT count(*) FROM clean_customers),
         (SELECT count(*) FROM clean_customers WHERE customer_id IS NULL OR customer_name IS NULL)
  UNION ALL SELECT 'suppliers', (SELECT count(*) FROM suppliers), 0, (SELECT count(*) FROM clean_suppliers),
         (SELECT count(*) FROM clean_suppliers WHERE supplier_id IS NULL OR supplier_name IS NULL)
  UNION ALL SELECT 'sales', (SELECT count(*) FROM shop_sales), (SELECT count(*) FROM v_sales WHERE invalid),
         (SELECT count(*) FROM clean_sales), 0
  UNION ALL SELECT 'payments', (SELECT count(*) FROM upi_payments), (SELECT count(*) FROM v_payments WHERE invalid),
         (SELECT count(*) FROM clean_payments), 0
  UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM v_purchases WHERE invalid),
         (SELECT count(*) FROM clean_purchases), (SELECT count(*) FROM clean_purchases WHERE cost_was_missing)
  UNION ALL SELECT 'credit', (SELECT count(*) FROM credit_records), (SELECT count(*) FROM v_credit WHERE invalid),
         (SELECT count(*) FROM clean_credit), 0)
SELECT dataset, input_rows, output_rows, input_rows - invalid_rows - output_rows AS duplicates_removed,
       invalid_rows, missing AS missing_critical_values,
       CASE WHEN invalid_rows = 0 AND missing = 0 THEN 'PASS' ELSE 'WARN' END AS status
FROM q""")

REJECTED_ROWS_SQL = _with("""
SELECT 'shop_sales' AS feed, line_no, typed_id AS record_id, reasons FROM v_sales WHERE invalid
UNION ALL SELECT 'upi_payments', line_no, typed_id, reasons FROM v_payments WHERE invalid
UNION ALL SELECT 'purchases', line_no, typed_id, reasons FROM v_purchases WHERE invalid
UNION ALL SELECT 'credit_records', line_no, typed_id, reasons FROM v_credit WHERE invalid""")

# Typed raw columns per feed, with the SQL parser of each (for the parse-failure profile).
_TYPED = (
    ("products", (("cost_price", _num("cost_price", 2)), ("selling_price", _num("selling_price", 2)),
                  ("reorder_level", _whole("reorder_level")))),
    ("festivals", (("start_date", _date("start_date")), ("end_date", _date("end_date")))),
    ("shop_sales", (("sale_date", _date("sale_date")), ("quantity", _num("quantity", 3)),
                    ("discount_per_unit", _num("discount_per_unit", 2)), ("sales_amount", _num("sales_amount", 2)))),
    ("upi_payments", (("transaction_date", _date("transaction_date")), ("amount", _num("amount", 2)))),
    ("purchases", (("purchase_date", _date("purchase_date")), ("quantity", _num("quantity", 3)),
                   ("unit_cost", _num("unit_cost", 2)), ("purchase_amount", _num("purchase_amount", 2)))),
    ("credit_records", (("credit_date", _date("credit_date")), ("due_date", _date("due_date")),
                        ("credit_amount", _num("credit_amount", 2)), ("amount_paid", _num("amount_paid", 2)))),
)

PARSE_FAILURES_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, '{c}' AS column_name, count(*) FILTER (WHERE {_m(c)} IS NOT NULL) AS present_values, "
    f"count(*) FILTER (WHERE {_m(c)} IS NULL) AS missing_values, "
    f"count(*) FILTER (WHERE {_m(c)} IS NOT NULL AND {p} IS NULL) AS unparseable FROM {t}"
    for t, cols in _TYPED
    for c, p in cols
)

DUPLICATE_KEY_AUDIT_SQL = _with("""
, versions AS (
  SELECT 'shop_sales' AS feed, sale_id AS record_id, count(*) AS n, min(line_no) AS lo, max(line_no) AS hi
  FROM v_sales WHERE NOT invalid
  GROUP BY sale_id, sale_date, product_id, customer_id, quantity, discount_per_unit, sales_amount, payment_method
  UNION ALL
  SELECT 'upi_payments', transaction_id, count(*), min(line_no), max(line_no) FROM v_payments WHERE NOT invalid
  GROUP BY transaction_id, sale_id, transaction_date, amount, status
  UNION ALL
  SELECT 'purchases', purchase_id, count(*), min(line_no), max(line_no) FROM v_purchases WHERE NOT invalid
  GROUP BY purchase_id, purchase_date, supplier_id, product_id, quantity, unit_cost, purchase_amount
  UNION ALL
  SELECT 'credit_records', credit_id, count(*), min(line_no), max(line_no) FROM v_credit WHERE NOT invalid
  GROUP BY credit_id, customer_id, credit_date, due_date, credit_amount, amount_paid)
SELECT feed, record_id, sum(n) AS copies, count(*) AS versions, min(lo) AS kept_line_no, max(hi) AS last_line_no
FROM versions GROUP BY feed, record_id HAVING count(*) > 1""")

_CONTRACT_RULES = (
    ("dim_product", "clean_products", "product_id", ("product_name", "category"),
     (("product_id", 20), ("product_name", 150), ("category", 100))),
    ("dim_customer", "clean_customers", "customer_id", ("customer_name",),
     (("customer_id", 20), ("customer_name", 150), ("phone", 20), ("customer_type", 30))),
    ("dim_supplier", "clean_suppliers", "supplier_id", ("supplier_name",),
     (("supplier_id", 20), ("supplier_name", 150))),
    ("fact_sales", "fact_sales", "sale_id", ("sale_date", "product_id", "quantity"),
     (("sale_id", 30), ("product_id", 20), ("customer_id", 20), ("payment_method", 20))),
)

TABLE_CONTRACT_VIOLATIONS_SQL = _with("\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'primary_key' AS rule, "
     f"(SELECT count(*) FROM {v}) - (SELECT count(DISTINCT {k}) FROM {v}) AS violations"
     for t, v, k, _, _ in _CONTRACT_RULES]
    + [f"SELECT '{t}', '{c}', 'not_null', (SELECT count(*) FROM {v} WHERE {c} IS NULL)"
       for t, v, _, req, _ in _CONTRACT_RULES for c in req]
    + [f"SELECT '{t}', '{c}', 'max_length', (SELECT count(*) FROM {v} WHERE length({c}) > {n})"
       for t, v, _, _, lens in _CONTRACT_RULES for c, n in lens]
))

_RAW_BUSINESS = (
    ("products", ("product_id", "product_name", "category", "cost_price", "selling_price", "reorder_level")),
    ("customers", ("customer_id", "customer_name", "phone", "customer_type")),
    ("suppliers", ("supplier_id", "supplier_name")),
    ("festivals", ("festival_id", "festival_name", "start_date", "end_date")),
    ("shop_sales", ("sale_id", "sale_date", "product_id", "customer_id", "quantity", "discount_per_unit",
                    "sales_amount", "payment_method")),
    ("upi_payments", ("transaction_id", "sale_id", "transaction_date", "amount", "status")),
    ("purchases", ("purchase_id", "purchase_date", "supplier_id", "product_id", "quantity", "unit_cost",
                   "purchase_amount")),
    ("credit_records", ("credit_id", "customer_id", "credit_date", "due_date", "credit_amount", "amount_paid")),
)

RAW_FEED_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, count(*) AS rows_read, "
    + " + ".join(f"count(*) FILTER (WHERE {_m(c)} IS NULL)" for c in cols)
    + f" AS missing_values FROM {t}"
    for t, cols in _RAW_BUSINESS
)

WAREHOUSE_COUNTS_SQL = _with(f"""
, span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT sale_date AS d FROM clean_sales UNION ALL SELECT transaction_date FROM clean_payments
    UNION ALL SELECT purchase_date FROM clean_purchases UNION ALL SELECT credit_date FROM clean_credit))
SELECT 'dim_date' AS table_name, (SELECT coalesce(datediff('day', lo, hi) + 1, 0) FROM span) AS row_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM clean_suppliers)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM fact_payments)
UNION ALL SELECT 'fact_purchases', (SELECT count(*) FROM fact_purchases)
UNION ALL SELECT 'fact_credit', (SELECT count(*) FROM fact_credit)
UNION ALL SELECT 'inventory_snapshot', (SELECT count(*) FROM inventory_snapshot)
UNION ALL SELECT 'payment_reconciliation', (SELECT count(*) FROM payment_reconciliation)
UNION ALL SELECT 'festival_demand', (SELECT count(*) FROM festival_demand)""")

FULL_ETL_RUN_SQL = WAREHOUSE_COUNTS_SQL + "\nUNION ALL SELECT 'data_quality_report', 7"

CLEAN_ALL_FEEDS_SQL = _with("""
SELECT 'products' AS feed, (SELECT count(*) FROM clean_products) AS clean_rows
UNION ALL SELECT 'customers', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'suppliers', (SELECT count(*) FROM clean_suppliers)
UNION ALL SELECT 'sales', (SELECT count(*) FROM clean_sales)
UNION ALL SELECT 'payments', (SELECT count(*) FROM clean_payments)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM clean_purchases)
UNION ALL SELECT 'credit', (SELECT count(*) FROM clean_credit)
UNION ALL SELECT 'festivals', (SELECT count(*) FROM clean_festivals)""")

CSV_REPORTS_EXPORT_SQL = _with("""
SELECT 'data_quality_report' AS report, 7 AS row_count
UNION ALL SELECT 'inventory_snapshot', (SELECT count(*) FROM inventory_snapshot)
UNION ALL SELECT 'payment_reconciliation', (SELECT count(*) FROM payment_reconciliation)
UNION ALL SELECT 'festival_demand', (SELECT count(*) FROM festival_demand)""")

QUALITY_COUNTS_STREAM_SQL = QUALITY_REPORT_SQL.replace(
    "FROM q", "FROM q WHERE dataset IN ('sales', 'payments', 'purchases', 'credit')")

# Per feed: rows read and kept, and the sum of an amount or of the lengths of names.
CSV_SHOP_IMPORT_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, (SELECT count(*) FROM {t}) AS rows_read, count(*) AS rows_kept,"
    f" CAST(coalesce(sum({v}), 0) AS DECIMAL(38,5)) AS control_total FROM {c}"
    for t, c, v in (
        ("products", "clean_products", "selling_price"), ("customers", "clean_customers", "length(customer_name)"),
        ("suppliers", "clean_suppliers", "length(supplier_name)"), ("festivals", "clean_festivals", "length(festival_name)"),
        ("shop_sales", "clean_sales", "sales_amount"), ("upi_payments", "clean_payments", "amount"),
        ("purchases", "clean_purchases", "purchase_amount"), ("credit_records", "clean_credit", "outstanding_amount"),
    )))

INCREMENTAL_WAREHOUSE_LOAD_SQL = _with(f"""
, span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT sale_date AS d FROM clean_sales UNION ALL SELECT transaction_date FROM clean_payments
    UNION ALL SELECT purchase_date FROM clean_purchases UNION ALL SELECT credit_date FROM clean_credit)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM span WHERE lo IS NOT NULL),
dim_date AS (SELECT {_key('full_date')} AS date_id FROM days)
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST(coalesce(sum({c}), 0) AS DECIMAL(38,5)) AS control_total FROM {t}"
    for t, c in (
        ("dim_date", "date_id"), ("fact_sales", "gross_profit"), ("fact_payments", "amount"),
        ("fact_purchases", "purchase_amount"), ("fact_credit", "outstanding_amount"),
        ("inventory_snapshot", "current_stock_estimate"), ("payment_reconciliation", "difference"),
        ("festival_demand", "festival_window_units"),
    )))

STOCK_LEDGER_SQL = _with("""
, moves AS (
  SELECT product_id, purchase_date AS day, coalesce(quantity, 0) AS i, 0 AS o FROM clean_purchases
  UNION ALL SELECT product_id, sale_date, 0, coalesce(quantity, 0) FROM clean_sales),
days AS (SELECT product_id, day, sum(i) AS i, sum(o) AS o FROM moves GROUP BY ALL),
balances AS (SELECT *, sum(i - o) OVER (PARTITION BY product_id ORDER BY day) AS balance FROM days)
SELECT product_id, day, CAST(i AS DECIMAL(28,3)) AS units_in, CAST(o AS DECIMAL(28,3)) AS units_out,
       CAST(balance AS DECIMAL(29,3)) AS balance,
       CASE WHEN balance <= 0 THEN (
         SELECT min(e.day) FROM balances e WHERE e.product_id = b.product_id AND e.day <= b.day
           AND e.day > coalesce((SELECT max(p.day) FROM balances p
                                 WHERE p.product_id = b.product_id AND p.day < b.day AND p.balance > 0), DATE '0001-01-01'))
       END AS short_since
FROM balances b""")

# Units are laid out as ranges on both sides, and every sale meets the purchases it overlaps.
FIFO_SALES_PROFIT_SQL = _with("""
, bought AS (
  SELECT product_id, unit_cost, sum(coalesce(quantity, 0)) OVER w AS hi, sum(coalesce(quantity, 0)) OVER w - coalesce(quantity, 0) AS lo
  FROM clean_purchases WINDOW w AS (PARTITION BY product_id ORDER BY purchase_date, purchase_id ROWS UNBOUNDED PRECEDING)),
sold AS (
  SELECT *, sum(coalesce(quantity, 0)) OVER w AS hi, sum(coalesce(quantity, 0)) OVER w - coalesce(quantity, 0) AS lo
  FROM clean_sales WINDOW w AS (PARTITION BY product_id ORDER BY sale_date, sale_id ROWS UNBOUNDED PRECEDING)),
met AS (
  SELECT s.sale_id, sum((least(s.hi, b.hi) - greatest(s.lo, b.lo)) * b.unit_cost) AS cost,
         sum(least(s.hi, b.hi) - greatest(s.lo, b.lo)) FILTER (WHERE b.unit_cost IS NOT NULL) AS units
  FROM sold s JOIN bought b ON b.product_id = s.product_id AND b.lo < s.hi AND s.lo < b.hi GROUP BY s.sale_id),
costed AS (
  SELECT s.*, CAST(coalesce(m.cost, 0) AS DECIMAL(38,5)) AS fifo_cost,
         CAST(coalesce(s.quantity, 0) - coalesce(m.units, 0) AS DECIMAL(28,3)) AS uncosted_units
  FROM sold s LEFT JOIN met m ON m.sale_id = s.sale_id)
SELECT sale_id, sale_date, product_id, fifo_cost, uncosted_units,
       CASE WHEN quantity IS NOT NULL AND uncosted_units = 0 THEN CAST(sales_amount - fifo_cost AS DECIMAL(38,5)) END AS fifo_profit
FROM costed""")

_LETTERS = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
UNMATCHED_REFERENCES_SQL = _with("\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_id, count(*) AS row_count,
       (SELECT min(r.{k}) FROM {target} r
        WHERE translate(trim(r.{k}, ' '), {_LETTERS}) = translate(trim(f.{c}, ' '), {_LETTERS})) AS likely_id
FROM {source} f WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {target} WHERE {k} IS NOT NULL) GROUP BY {c}"""
    for t, source, c, target, k in (
        ("fact_sales", "clean_sales", "product_id", "clean_products", "product_id"),
        ("fact_sales", "clean_sales", "customer_id", "clean_customers", "customer_id"),
        ("fact_payments", "clean_payments", "sale_id", "clean_sales", "sale_id"),
        ("fact_purchases", "clean_purchases", "product_id", "clean_products", "product_id"),
        ("fact_purchases", "clean_purchases", "supplier_id", "clean_suppliers", "supplier_id"),
        ("fact_credit", "clean_credit", "customer_id", "clean_customers", "customer_id"),
    )))

INCONSISTENT_RECORDS_SQL = _with(f"""
, typed AS (SELECT DISTINCT line_no, {_num('discount_per_unit', 2)} AS discount FROM shop_sales)
, typed_purchases AS (SELECT DISTINCT line_no, {_num('purchase_amount', 2)} AS amount FROM purchases)
, gaps AS (
  SELECT 'sale_amount' AS rule, s.sale_id AS record_id, 1.00 AS more_than,
         s.sales_amount - s.quantity * (p.selling_price - t.discount) AS gap
  FROM clean_sales s JOIN typed t USING (line_no) JOIN clean_products p ON p.product_id = s.product_id
  UNION ALL
  SELECT 'purchase_amount', b.purchase_id, 1.00, t.amount - b.purchase_amount
  FROM clean_purchases b JOIN typed_purchases t USING (line_no) WHERE NOT b.cost_was_missing
  UNION ALL
  SELECT 'overpaid_credit', credit_id, 0, amount_paid - credit_amount FROM clean_credit)
SELECT rule, record_id, CAST(gap AS DECIMAL(38,5)) AS gap FROM gaps
WHERE gap > more_than OR (gap < -more_than AND rule <> 'overpaid_credit')
UNION ALL
SELECT 'paid_before_sale', p.transaction_id, CAST(p.transaction_date - s.sale_date AS DECIMAL(38,5))
FROM clean_payments p JOIN clean_sales s ON s.sale_id = p.sale_id WHERE p.transaction_date < s.sale_date
UNION ALL
SELECT 'due_before_credit', credit_id, CAST(due_date - credit_date AS DECIMAL(38,5)) FROM clean_credit WHERE due_date < credit_date""")

UNCLAIMED_PAYMENTS_SQL = _with("""
, unpaid AS (
  SELECT sale_id, sale_date, sales_amount FROM clean_sales
  WHERE payment_method IS DISTINCT FROM 'CREDIT' AND sales_amount IS NOT NULL
    AND sale_id NOT IN (SELECT sale_id FROM clean_payments WHERE status = 'SUCCESS'))
, lost AS (
  SELECT * FROM clean_payments WHERE status = 'SUCCESS' AND sale_id NOT IN (SELECT sale_id FROM clean_sales))
, pairs AS (
  SELECT l.transaction_id, u.sale_id, abs(u.sales_amount - l.amount) AS off
  FROM lost l JOIN unpaid u ON u.sale_date = l.transaction_date AND abs(u.sales_amount - l.amount) <= 1.00)
, likely AS (
  SELECT transaction_id, count(*) OVER (PARTITION BY transaction_id) AS candidates, sale_id FROM pairs
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY off, sale_id) = 1)
SELECT l.transaction_id, l.transaction_date, l.amount, coalesce(k.candidates, 0) AS candidates, k.sale_id AS likely_sale_id,
       (SELECT count(*) FROM likely o WHERE o.sale_id = k.sale_id) AS claims
FROM lost l LEFT JOIN likely k ON k.transaction_id = l.transaction_id""")

MONTHLY_REVENUE_RESTATEMENT_SQL = _with("""
, landed AS (SELECT DISTINCT line_no, CAST(date_trunc('month', received_at) AS DATE) AS landed FROM shop_sales)
, months AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS m FROM clean_sales)
, ends AS (
  SELECT m, CAST(unnest(generate_series(m, greatest(m, (SELECT max(landed) FROM landed)), INTERVAL 1 MONTH)) AS DATE) AS k FROM months)
, known AS (
  SELECT e.k, v.sale_date, v.sales_amount
  FROM (SELECT DISTINCT k FROM ends) e JOIN landed l ON l.landed <= e.k JOIN v_sales v ON v.line_no = l.line_no
  WHERE NOT v.invalid QUALIFY row_number() OVER (PARTITION BY e.k, v.sale_id ORDER BY v.line_no) = 1)
SELECT strftime(e.m, '%Y-%m') AS sale_month, last_day(e.k) AS known_at, count(n.sale_date) AS sales,
       CAST(coalesce(sum(n.sales_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM ends e LEFT JOIN known n ON n.k = e.k AND date_trunc('month', n.sale_date) = e.m
GROUP BY e.m, e.k""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
, lines AS (SELECT DISTINCT customer_id, sale_date, product_id FROM clean_sales WHERE customer_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
shared AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT (customer_id, sale_date)) FROM lines) / (a.n * b.n) AS lift
FROM shared JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b""")
