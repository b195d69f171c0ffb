from decimal import Decimal

from pyspark.sql import functions as F
from rows import landed

from shopledger.operators import cleaning, quality, star
from shopledger.plans.warehouse import Shop
from shopledger.sources.feeds import CREDIT, CUSTOMERS, PRODUCTS, PURCHASES, SALES


def _products(spark):
    return landed(spark, PRODUCTS, [("A", "Rice 1 kg", "Staples", "10", "12", "5")])


# Made-up till lines covering each rule, in landing order.
SALE_ROWS = [
    ("s1", "2025-03-01", "A", None, "2", None, "30", "CASH"),       # kept, discount defaults to 0
    ("s1", "2025-03-02", "A", None, "9", "0", "135", "CASH"),       # later copy: duplicate
    ("s2", "2025-03-01", "A", None, "0", "0", "15", "UPI"),         # quantity 0: invalid
    ("s2", "2025-03-02", "A", None, "1", "0", "15", "UPI"),         # kept: the invalid copy does not hide it
    ("s3", "2025-02-30", "A", None, "1", "0", "15", "CASH"),        # impossible date: invalid
    ("NA", "2025-03-02", "A", None, "1", "0", "15", "CASH"),        # missing id token: invalid
    ("s4", "2025-03-02", "A", None, "abc", "0", "15", None),        # kept with NULL quantity
    ("s5", "2025-03-03", "Z", "C1", "1.5", "0", "40", "CREDIT"),    # unknown product: NULL cost
    ("s6", "2025-03-03", "A", None, "1", "0", "-5", "CASH"),        # negative amount: invalid
]


def test_sales_rules_order_and_first_valid_line(spark):
    raw = landed(spark, SALES, SALE_ROWS)
    clean = {r.sale_id: r for r in cleaning.clean_sales(raw).collect()}
    assert sorted(clean) == ["s1", "s2", "s4", "s5"]
    assert clean["s1"].quantity == Decimal("2.000") and clean["s1"].discount_per_unit == Decimal("0.00")
    assert clean["s2"].sale_date.isoformat() == "2025-03-02"
    assert clean["s4"].quantity is None and clean["s4"].payment_method is None
    assert clean["s5"].quantity == Decimal("1.500")


def test_sales_quality_row_and_rejections(spark):
    raw = {SALES.table: landed(spark, SALES, SALE_ROWS), PRODUCTS.table: _products(spark)}
    shop = Shop(raw)
    row = quality.quality_row(quality.input_counts(raw[SALES.table], SALES), quality.output_counts(shop.sales, SALES))
    r = row.collect()[0]
    assert (r.input_rows, r.output_rows, r.duplicates_removed, r.invalid_rows, r.missing_critical_values, r.status) == (
        9, 4, 1, 4, 0, "WARN",
    )
    rejected = quality.rejected_rows(raw, (SALES,)).orderBy("line_no").collect()
    assert [(r.line_no, r.record_id, list(r.reasons)) for r in rejected] == [
        (3, "s2", ["bad_quantity"]),
        (5, "s3", ["missing_date"]),
        (6, None, ["missing_id"]),
        (9, "s6", ["bad_amount"]),
    ]


def test_fact_sales_profit_uses_master_cost(spark):
    sales = cleaning.clean_sales(landed(spark, SALES, SALE_ROWS))
    facts = {r.sale_id: r for r in star.fact_sales(sales, cleaning.clean_products(_products(spark))).collect()}
    assert facts["s1"].cogs == Decimal("20.00000") and facts["s1"].gross_profit == Decimal("10.00000")
    assert facts["s5"].cost_price is None and facts["s5"].gross_profit is None and facts["s5"].revenue == Decimal("40.00")
    assert facts["s4"].cogs is None
    assert facts["s1"].date_id == 20250301
    revenue = sum(r.revenue for r in facts.values())
    profit = sum(r.gross_profit for r in facts.values() if r.gross_profit is not None)
    assert revenue == Decimal("100.00") and profit == Decimal("15.00000")


def test_masters_group_null_ids_and_keep_first_line(spark):
    raw = landed(
        spark,
        PRODUCTS,
        [
            (None, "Loose sugar", "Staples", "40", "45", "3"),
            ("P1", "  Tea 250 g ", "Beverages", "1,200", "NA", " 7 "),
            (None, "Loose salt", "Staples", "10", "12", "x"),
            ("P1", "Tea (corrected)", "Beverages", "100", "120", "8"),
            ("p1", "lower-case id", "beverages", "1", "2", "2.5"),
        ],
    )
    rows = {r.product_id: r for r in cleaning.clean_products(raw).collect()}
    assert set(rows) == {None, "P1", "p1"}
    assert rows[None].product_name == "Loose sugar"
    assert rows["P1"].product_name == "  Tea 250 g " and rows["P1"].cost_price is None
    assert rows["P1"].selling_price is None and rows["P1"].reorder_level == 7
    assert rows["p1"].reorder_level is None
    out = quality.output_counts(cleaning.clean_products(raw), PRODUCTS).collect()[0]
    assert (out.output_rows, out.missing_critical_values) == (3, 1)


def test_customer_text_kept_exactly(spark):
    raw = landed(
        spark, CUSTOMERS,
        [("C1", ' "Ravi, Jr." ', "555-0101", "Regular "), ("C1", "Second", "555", "Regular"), ("C2", "সুমন", None, "Wholesale")],
    )
    rows = {r.customer_id: r for r in cleaning.clean_customers(raw).collect()}
    assert rows["C1"].customer_name == ' "Ravi, Jr." ' and rows["C1"].customer_type == "Regular "
    assert rows["C2"].customer_name == "সুমন"


def test_purchases_fill_cost_and_recompute_amount(spark):
    products = cleaning.clean_products(_products(spark))
    raw = landed(
        spark,
        PURCHASES,
        [
            ("PO1", "2025-03-01", "SUP1", "A", "52", None, "2750.8"),
            ("PO2", "2025-03-01", "SUP1", "Z", "3", None, "9"),
            ("PO3", "2025-03-01", "SUP-LOCAL", "A", "2", "7.5", "999"),
            ("PO4", "2025-03-01", "SUP1", "A", "-1", "7.5", "1"),
        ],
    )
    rows = {r.purchase_id: r for r in cleaning.clean_purchases(raw, products).collect()}
    assert set(rows) == {"PO1", "PO2", "PO3"}
    assert rows["PO1"].unit_cost == Decimal("10.00") and rows["PO1"].purchase_amount == Decimal("520.00000")
    assert rows["PO2"].unit_cost is None and rows["PO2"].purchase_amount is None
    assert rows["PO3"].purchase_amount == Decimal("15.00000")
    out = quality.output_counts(cleaning.clean_purchases(raw, products), PURCHASES).collect()[0]
    assert out.missing_critical_values == 2


def test_credit_outstanding(spark):
    raw = landed(
        spark,
        CREDIT,
        [
            ("CR1", "C1", "2025-03-01", "2025-03-31", "100", None),
            ("CR2", "C1", "2025-03-01", "bad date", "100", "120"),
            ("CR3", "C2", "2025-03-01", None, "abc", "10"),
            ("CR4", None, "2025-03-01", None, "50", "0"),
        ],
    )
    rows = {r.credit_id: r for r in cleaning.clean_credit(raw).collect()}
    assert set(rows) == {"CR1", "CR2", "CR3"}
    assert rows["CR1"].outstanding_amount == Decimal("100.00") and rows["CR1"].amount_paid == Decimal("0.00")
    assert rows["CR2"].outstanding_amount == Decimal("0.00") and rows["CR2"].due_date is None
    assert rows["CR3"].outstanding_amount is None


def test_cleaning_survives_repartitioning(spark):
    raw = landed(spark, SALES, SALE_ROWS * 3)
    a = sorted(map(tuple, cleaning.clean_sales(raw).collect()))
    b = sorted(map(tuple, cleaning.clean_sales(raw.repartition(7, F.rand(3))).collect()))
    assert a == b


def test_quarantine_keeps_values_as_typed(spark):
    ids = ["NA", "N/A", "", None, "s1"]
    # Made-up till lines: the ids are missing but for the last, whose quantity is 0.
    rows = [(i, "2025-03-01", "A", "nan", "0" if i == "s1" else "1", None, "30", "CASH") for i in ids]
    raw = landed(spark, SALES, rows, keep_raw=True)
    found = quality.rejected_rows({SALES.table: raw}, (SALES,), keep_raw=True).orderBy("line_no").collect()
    assert [r.record_id for r in found] == ids
    assert [r.raw_values["sale_id"] for r in found] == ids
    assert all(r.raw_values["customer_id"] == "nan" and r.received_at for r in found)
