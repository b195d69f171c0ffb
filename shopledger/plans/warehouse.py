"""The layered model of one run: raw feeds -> clean feeds -> warehouse -> analysis tables.

``Shop`` only builds logical plans (everything is lazy and memoised per instance); the
actions happen where tables are written or results are collected. The same instance can
start from raw feeds or from clean tables that a previous stage stored, which is how the
end-to-end job reuses written tables instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import analysis, cleaning, quality, star
from shopledger.sources import ingest
from shopledger.sources.feeds import (
    ALL_FEEDS,
    CREDIT,
    CUSTOMERS,
    FESTIVALS,
    LINE_NO,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
    TRANSACTION_FEEDS,
)

CLEAN_FEED_ORDER = ("products", "customers", "suppliers", "sales", "payments", "purchases", "credit", "festivals")
WAREHOUSE_TABLES = (
    "dim_date", "dim_product", "dim_customer", "dim_supplier", "fact_sales", "fact_payments",
    "fact_purchases", "fact_credit", "inventory_snapshot", "payment_reconciliation", "festival_demand",
)
FACT_KEYS = {
    "fact_sales": "sale_id", "fact_payments": "transaction_id", "fact_purchases": "purchase_id", "fact_credit": "credit_id",
}
QUALITY_FEEDS = (PRODUCTS, CUSTOMERS, SUPPLIERS, SALES, PAYMENTS, PURCHASES, CREDIT)


class _LazyClean(dict):
    """Clean feeds of a ``Shop`` built only when looked up."""

    def __init__(self, shop: "Shop"):
        super().__init__()
        self._shop = shop

    def __missing__(self, dataset: str) -> DataFrame:
        return getattr(self._shop, dataset)


class Shop:
    """Lazily built tables of one data set.

    ``raw`` maps raw table names to conformed feeds (see :mod:`shopledger.sources.ingest`).
    ``clean_tables`` optionally maps dataset names to already-clean tables; when given,
    those are used instead of cleaning the raw feeds again.
    """

    def __init__(self, raw=None, clean_tables: dict[str, DataFrame] | None = None):
        self.raw = raw if raw is not None else {}
        self._clean = dict(clean_tables or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, feeds=ALL_FEEDS) -> "Shop":
        return cls(ingest.read_feeds(spark, source_dir, feeds))

    # --- clean layer (with helper columns such as line_no) ------------------------------

    def _cleaned(self, dataset: str, build) -> DataFrame:
        if dataset not in self._clean:
            self._clean[dataset] = build()
        return self._clean[dataset]

    @property
    def products(self) -> DataFrame:
        return self._cleaned("products", lambda: cleaning.clean_products(self.raw[PRODUCTS.table]))

    @property
    def customers(self) -> DataFrame:
        return self._cleaned("customers", lambda: cleaning.clean_customers(self.raw[CUSTOMERS.table]))

    @property
    def suppliers(self) -> DataFrame:
        return self._cleaned("suppliers", lambda: cleaning.clean_suppliers(self.raw[SUPPLIERS.table]))

    @property
    def festivals(self) -> DataFrame:
        return self._cleaned("festivals", lambda: cleaning.clean_festivals(self.raw[FESTIVALS.table]))

    @property
    def sales(self) -> DataFrame:
        return self._cleaned("sales", lambda: cleaning.clean_sales(self.raw[SALES.table]))

    @property
    def payments(self) -> DataFrame:
        return self._cleaned("payments", lambda: cleaning.clean_payments(self.raw[PAYMENTS.table]))

    @property
    def purchases(self) -> DataFrame:
        return self._cleaned(
            "purchases", lambda: cleaning.clean_purchases(self.raw[PURCHASES.table], self.products)
        )

    @property
    def credit(self) -> DataFrame:
        return self._cleaned("credit", lambda: cleaning.clean_credit(self.raw[CREDIT.table]))

    def clean(self, dataset: str) -> DataFrame:
        """A clean feed with exactly its published columns."""
        feed = {f.dataset: f for f in ALL_FEEDS}[dataset]
        return getattr(self, dataset).select(*cleaning.published_columns(feed))

    def with_stored(self, tables: dict[str, DataFrame]) -> "Shop":
        """The same shop, reading the given clean feeds from where they were stored."""
        return Shop(self.raw, clean_tables={**self._clean, **tables})

    def clean_with_helpers(self, dataset: str) -> DataFrame:
        """A clean feed including helper columns (``line_no``, ``cost_was_missing``...)."""
        return getattr(self, dataset)

    # --- quality --------------------------------------------------------------------------

    def quality_report(self) -> DataFrame:
        clean = _LazyClean(self)
        return quality.quality_report(self.raw, clean, QUALITY_FEEDS)

    def rejected_rows(self, keep_raw: bool = False) -> DataFrame:
        return quality.rejected_rows(self.raw, TRANSACTION_FEEDS, keep_raw=keep_raw)

    # --- warehouse ------------------------------------------------------------------------

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.sales, self.payments, self.purchase_lines, self.credit)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.customers)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return star.dim_supplier(self.suppliers)

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Sales for reports that use no product column: the master is neither read nor joined."""
        return star.sales_lines(self.sales)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        """Purchases for reports that use no cost: missing costs are not looked up."""
        if "purchases" in self._clean:
            return self._clean["purchases"]
        return cleaning.clean_rows(self.raw[PURCHASES.table], PURCHASES)

    @cached_property
    def sales_enriched(self) -> DataFrame:
        return star.sales_enriched(self.sales, self.products)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.sales_enriched.select(*star.FACT_SALES_COLUMNS)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.payments)

    @cached_property
    def fact_purchases(self) -> DataFrame:
        return star.fact_purchases(self.purchases)

    @cached_property
    def fact_credit(self) -> DataFrame:
        return star.fact_credit(self.credit)

    @cached_property
    def inventory_snapshot(self) -> DataFrame:
        return analysis.inventory_snapshot(self.products, self.sales_lines, self.purchase_lines)

    @cached_property
    def payment_reconciliation(self) -> DataFrame:
        return analysis.payment_reconciliation(self.sales_lines, self.fact_payments)

    @cached_property
    def festival_demand(self) -> DataFrame:
        return analysis.festival_demand(self.festivals, self.products, self.sales_lines)

    def stored_table(self, name: str) -> DataFrame:
        """A warehouse table as it is stored: facts also carry the ``line_no`` of each row."""
        keep = (LINE_NO,)
        if name == "fact_sales":
            return star.fact_sales(self.sales, self.products, keep)
        if name in FACT_KEYS:
            return getattr(star, name)(getattr(self, name.removeprefix("fact_")), keep)
        return getattr(self, name)

    def warehouse(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

