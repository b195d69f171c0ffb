"""Feed cleaners: coerce -> fill defaults -> reject -> de-duplicate -> derive.

One generic cleaner serves all eight feeds; the feed declarations in
:mod:`shopledger.sources.feeds` say what each column is and what makes a row invalid.

Order matters: invalid rows are dropped *before* de-duplication, so an invalid first copy
of an id never hides a valid later one. Among the surviving rows of an id the smallest
``line_no`` (the landing order) wins. A ``row_number() == 1`` filter lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle, so even an id (or the NULL-id group of a
master) holding a large share of the rows is cut to one row per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopledger.functions.parsing import (
    MONEY as MONEY_TYPE,
    parse_date,
    parse_money,
    parse_quantity,
    parse_whole,
)
from shopledger.sources.feeds import (
    CREDIT,
    CUSTOMERS,
    DATE,
    FESTIVALS,
    LINE_NO,
    MONEY,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    QUANTITY,
    RECEIVED_AT,
    SALES,
    SUPPLIERS,
    WHOLE,
    Feed,
)

INVALID = "is_invalid"
REASONS = "reasons"
COST_WAS_MISSING = "cost_was_missing"

AMOUNT_TYPE = DecimalType(28, 5)


def parse_value(column: str, kind: str) -> Column:
    """The typed value of one raw text column, without any default applied."""
    if kind == MONEY:
        return parse_money(column)
    if kind == QUANTITY:
        return parse_quantity(column)
    if kind == DATE:
        return parse_date(column)
    if kind == WHOLE:
        return parse_whole(column)
    return F.col(column)


def _rule_checks(feed: Feed) -> list[tuple[str, Column]]:
    """(rule name, failing condition) for a transaction feed; conditions are never NULL."""
    checks = [
        ("missing_id", F.col(feed.key).isNull()),
        ("missing_reference", F.col(feed.reference_column).isNull()),
        ("missing_date", F.col(feed.date_column).isNull()),
    ]
    if feed.quantity_column:
        # A NULL quantity is not a failure: only a parsed value <= 0 is.
        checks.append(("bad_quantity", F.coalesce(F.col(feed.quantity_column) <= 0, F.lit(False))))
    if feed.amount_column:
        checks.append(("bad_amount", F.coalesce(F.col(feed.amount_column) <= 0, F.lit(False))))
    return checks


def parse_feed(raw: DataFrame, feed: Feed, keep_raw: bool = False) -> DataFrame:
    """Every raw row, typed, with defaults filled, validity flags and the landing columns.

    Adds ``is_invalid`` (boolean) and ``reasons`` (the failed rules, in report order) for
    transaction feeds; masters are never invalid. Purchases also get ``cost_was_missing``.
    With ``keep_raw`` the texts as typed, which ``raw`` then carries, stay in ``raw_values``.
    """
    typed = []
    for name, kind in feed.columns:
        v = parse_value(name, kind)
        if name in feed.zero_defaults:
            v = F.coalesce(v, F.lit(0).cast(MONEY_TYPE))
        typed.append(v.alias(name))
    landing = [F.col(c) for c in feed.landing_columns]
    if keep_raw:
        landing.append(F.col("raw_values"))
    if not feed.transactional:
        return raw.select(*typed, *landing, F.lit(False).alias(INVALID))
    # The rules read the typed values, so they are evaluated over the typed projection.
    df = raw.select(*typed, *landing)
    checks = _rule_checks(feed)
    invalid = checks[0][1]
    for _, cond in checks[1:]:
        invalid = invalid | cond
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]))
    extra = [invalid.alias(INVALID), reasons.alias(REASONS)]
    if feed is PURCHASES:
        extra.append(F.col("unit_cost").isNull().alias(COST_WAS_MISSING))
    return df.select("*", *extra)


def first_rows(df: DataFrame, key: str, order: str = LINE_NO) -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key``; NULL keys form one group.

    Rows tying on ``order`` are exact re-deliveries, so whichever survives is the same row.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc()))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def first_valid_rows(parsed: DataFrame, key: str, order: str = LINE_NO) -> DataFrame:
    """The first *valid* row per ``key``: valid rows rank before invalid ones, then by ``order``.

    Ranking all rows and dropping an invalid winner afterwards (rather than filtering
    first) keeps the validity test above the window, so the parsed values are computed
    once, in one projection, instead of again inside a filter pushed into the scan. The
    rank-1 filter still becomes a partial per-task limit before the shuffle, which also
    collapses the NULL-id group of rejected rows to one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(INVALID).asc(), F.col(order).asc()))
    return (
        parsed.withColumn("_rank", rank)
        .where((F.col("_rank") == 1) & ~F.col(INVALID))
        .drop("_rank")
    )


def clean_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Typed, valid, first-per-key rows of one feed, keeping ``line_no`` and helper flags.

    Festivals are typed only: nothing is rejected or de-duplicated.
    """
    parsed = parse_feed(raw, feed)
    if feed.key is None:
        return parsed.drop(INVALID)
    if feed.transactional:
        out = first_valid_rows(parsed.drop(REASONS), feed.key)
    else:
        out = first_rows(parsed, feed.key)
    return out.drop(INVALID)


def fill_purchase_costs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Fill a NULL ``unit_cost`` from the product master and recompute ``purchase_amount``.

    The master has at most one row per product id, so the left join never multiplies
    purchases. The typed ``purchase_amount`` is ignored: the amount is always
    ``quantity x unit_cost``.
    """
    costs = products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.col("cost_price").alias("_master_cost")
    )
    return (
        purchases.join(costs, "product_id", "left")
        .withColumn("unit_cost", F.coalesce(F.col("unit_cost"), F.col("_master_cost")))
        .withColumn("purchase_amount", (F.col("quantity") * F.col("unit_cost")).try_cast(AMOUNT_TYPE))
        .drop("_master_cost")
    )


def add_outstanding(credit: DataFrame) -> DataFrame:
    """``credit_amount - amount_paid``; an overpayment gives 0, a NULL amount gives NULL."""
    diff = F.col("credit_amount") - F.col("amount_paid")
    zero = F.lit(0).cast("decimal(19,2)")
    return credit.withColumn("outstanding_amount", F.when(diff < 0, zero).otherwise(diff))


def published_columns(feed: Feed) -> list[str]:
    cols = feed.column_names
    if feed is CREDIT:
        cols = cols + ["outstanding_amount"]
    return cols


# --- one function per feed -------------------------------------------------------------


def clean_products(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, PRODUCTS)


def clean_customers(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, CUSTOMERS)


def clean_suppliers(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, SUPPLIERS)


def clean_festivals(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, FESTIVALS)


def clean_sales(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, SALES)


def clean_payments(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, PAYMENTS)


def clean_purchases(raw: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Clean purchases, then fill missing unit costs from the *clean* product master."""
    ordered = PURCHASES.column_names + [LINE_NO, RECEIVED_AT, COST_WAS_MISSING]
    return fill_purchase_costs(clean_rows(raw, PURCHASES), products_clean).select(*ordered)


def clean_credit(raw: DataFrame) -> DataFrame:
    return add_outstanding(clean_rows(raw, CREDIT))

