"""Declarations of the eight shop feeds.

Each feed's rules are data: which columns it must carry, how each typed column parses,
which columns a valid row must have, which measures must be positive, which defaults
apply and which key de-duplicates it. One generic cleaner reads these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TEXT = "text"
MONEY = "money"
QUANTITY = "quantity"
DATE = "date"
WHOLE = "whole"

LINE_NO = "line_no"
RECEIVED_AT = "received_at"


@dataclass(frozen=True)
class Feed:
    """One landed feed.

    ``columns`` lists the business columns in output order with their kind. A transaction
    feed rejects rows whose ``id_column``, ``reference_column`` or ``date_column`` is NULL,
    or whose ``quantity_column`` / ``amount_column`` is zero or negative; a master feed
    rejects nothing.
    """

    dataset: str
    table: str
    columns: tuple[tuple[str, str], ...]
    key: str | None
    transactional: bool = False
    reference_column: str | None = None
    date_column: str | None = None
    quantity_column: str | None = None
    amount_column: str | None = None
    zero_defaults: tuple[str, ...] = ()
    name_column: str | None = None
    extra_landing: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def typed_columns(self) -> list[tuple[str, str]]:
        return [(c, k) for c, k in self.columns if k != TEXT]

    @property
    def landing_columns(self) -> list[str]:
        return [LINE_NO, RECEIVED_AT] if self.transactional else [LINE_NO]

    @property
    def required_columns(self) -> list[str]:
        return self.column_names + self.landing_columns


PRODUCTS = Feed(
    dataset="products",
    table="products",
    columns=(
        ("product_id", TEXT),
        ("product_name", TEXT),
        ("category", TEXT),
        ("cost_price", MONEY),
        ("selling_price", MONEY),
        ("reorder_level", WHOLE),
    ),
    key="product_id",
    name_column="product_name",
)

CUSTOMERS = Feed(
    dataset="customers",
    table="customers",
    columns=(
        ("customer_id", TEXT),
        ("customer_name", TEXT),
        ("phone", TEXT),
        ("customer_type", TEXT),
    ),
    key="customer_id",
    name_column="customer_name",
)

SUPPLIERS = Feed(
    dataset="suppliers",
    table="suppliers",
    columns=(("supplier_id", TEXT), ("supplier_name", TEXT)),
    key="supplier_id",
    name_column="supplier_name",
)

FESTIVALS = Feed(
    dataset="festivals",
    table="festivals",
    columns=(
        ("festival_id", TEXT),
        ("festival_name", TEXT),
        ("start_date", DATE),
        ("end_date", DATE),
    ),
    key=None,
)

SALES = Feed(
    dataset="sales",
    table="shop_sales",
    columns=(
        ("sale_id", TEXT),
        ("sale_date", DATE),
        ("product_id", TEXT),
        ("customer_id", TEXT),
        ("quantity", QUANTITY),
        ("discount_per_unit", MONEY),
        ("sales_amount", MONEY),
        ("payment_method", TEXT),
    ),
    key="sale_id",
    transactional=True,
    reference_column="product_id",
    date_column="sale_date",
    quantity_column="quantity",
    amount_column="sales_amount",
    zero_defaults=("discount_per_unit",),
)

PAYMENTS = Feed(
    dataset="payments",
    table="upi_payments",
    columns=(
        ("transaction_id", TEXT),
        ("sale_id", TEXT),
        ("transaction_date", DATE),
        ("amount", MONEY),
        ("status", TEXT),
    ),
    key="transaction_id",
    transactional=True,
    reference_column="sale_id",
    date_column="transaction_date",
    amount_column="amount",
)

PURCHASES = Feed(
    dataset="purchases",
    table="purchases",
    columns=(
        ("purchase_id", TEXT),
        ("purchase_date", DATE),
        ("supplier_id", TEXT),
        ("product_id", TEXT),
        ("quantity", QUANTITY),
        ("unit_cost", MONEY),
        ("purchase_amount", MONEY),
    ),
    key="purchase_id",
    transactional=True,
    reference_column="product_id",
    date_column="purchase_date",
    quantity_column="quantity",
)

CREDIT = Feed(
    dataset="credit",
    table="credit_records",
    columns=(
        ("credit_id", TEXT),
        ("customer_id", TEXT),
        ("credit_date", DATE),
        ("due_date", DATE),
        ("credit_amount", MONEY),
        ("amount_paid", MONEY),
    ),
    key="credit_id",
    transactional=True,
    reference_column="customer_id",
    date_column="credit_date",
    amount_column="credit_amount",
    zero_defaults=("amount_paid",),
)

MASTER_FEEDS = (PRODUCTS, CUSTOMERS, SUPPLIERS)
TRANSACTION_FEEDS = (SALES, PAYMENTS, PURCHASES, CREDIT)
ALL_FEEDS = (PRODUCTS, CUSTOMERS, SUPPLIERS, FESTIVALS, SALES, PAYMENTS, PURCHASES, CREDIT)
FEEDS_BY_TABLE = {f.table: f for f in ALL_FEEDS}
FEEDS_BY_DATASET = {f.dataset: f for f in ALL_FEEDS}
