"""Declared schemas, string limits and integrity rules of the nine marketplace tables.

Everything that loads, audits or changes the tables reads its column types, keys,
references and checks from here, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "category_names": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "store_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", D),
        ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
}

# Parents before children: every table's references point to tables earlier in this list.
LOAD_ORDER: tuple[str, ...] = (
    "geolocation",
    "category_names",
    "customers",
    "sellers",
    "products",
    "store_orders",
    "order_items",
    "order_payments",
    "order_reviews",
)

# Primary keys. geolocation's zip prefix is a key only once the data allows it.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "geolocation": ("geolocation_zip_code_prefix",),
    "category_names": ("product_category_name",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "store_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
}

# Declared string lengths, in characters, counted after trailing spaces are dropped:
# ids 50, zip prefixes 10, states 2, status and payment type 30, cities and
# category names 100. Free-text review columns have no limit.
STRING_LIMITS: dict[str, dict[str, int]] = {
    "geolocation": {
        "geolocation_zip_code_prefix": 10,
        "geolocation_city": 100,
        "geolocation_state": 2,
    },
    "category_names": {
        "product_category_name": 100,
        "product_category_name_english": 100,
    },
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_zip_code_prefix": 10,
        "customer_city": 100,
        "customer_state": 2,
    },
    "sellers": {
        "seller_id": 50,
        "seller_zip_code_prefix": 10,
        "seller_city": 100,
        "seller_state": 2,
    },
    "products": {
        "product_id": 50,
        "product_category_name": 100,
    },
    "store_orders": {
        "order_id": 50,
        "customer_id": 50,
        "order_status": 30,
    },
    "order_items": {
        "order_id": 50,
        "product_id": 50,
        "seller_id": 50,
    },
    "order_payments": {
        "order_id": 50,
        "payment_type": 30,
    },
    "order_reviews": {
        "review_id": 50,
        "order_id": 50,
    },
}

# The eight order statuses a stored order may carry, compared exactly.
ORDER_STATUSES: tuple[str, ...] = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "unavailable",
    "canceled",
)


@dataclass(frozen=True)
class ForeignKey:
    """A named reference from a child column to a parent column."""

    name: str
    child: str
    child_column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "restrict"
    requires: str | None = None  # rule that must hold before this one can


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fk_customers_geolocation", "customers", "customer_zip_code_prefix",
               "geolocation", "geolocation_zip_code_prefix", "set_null", "pk_geolocation"),
    ForeignKey("fk_sellers_geolocation", "sellers", "seller_zip_code_prefix",
               "geolocation", "geolocation_zip_code_prefix", "set_null", "pk_geolocation"),
    ForeignKey("fk_orders_customers", "store_orders", "customer_id",
               "customers", "customer_id", "restrict"),
    ForeignKey("fk_products_category", "products", "product_category_name",
               "category_names", "product_category_name", "set_null"),
    ForeignKey("fk_order_items_orders", "order_items", "order_id",
               "store_orders", "order_id", "cascade"),
    ForeignKey("fk_order_items_products", "order_items", "product_id",
               "products", "product_id", "restrict"),
    ForeignKey("fk_order_items_sellers", "order_items", "seller_id",
               "sellers", "seller_id", "restrict"),
    ForeignKey("fk_order_payments_orders", "order_payments", "order_id",
               "store_orders", "order_id", "cascade"),
    ForeignKey("fk_order_reviews_orders", "order_reviews", "order_id",
               "store_orders", "order_id", "cascade"),
)

# References a batch load enforces: the ones declared with the tables themselves
# (the zip references need a zip key that the coordinate samples do not have).
LOAD_REFERENCES: tuple[str, ...] = (
    "fk_products_category",
    "fk_orders_customers",
    "fk_order_items_orders",
    "fk_order_items_products",
    "fk_order_items_sellers",
    "fk_order_payments_orders",
    "fk_order_reviews_orders",
)


@dataclass(frozen=True)
class CheckRule:
    """A row predicate. A row violates only when the predicate is false; NULL passes."""

    name: str
    table: str
    sql: str
    guarded: bool  # True: skipped when violated; False: adoption fails
    key_columns: tuple[str, ...]

    def predicate(self) -> Column:
        return F.expr(self.sql)

    def violated(self) -> Column:
        """True exactly when the predicate is false (NULL counts as passing)."""
        return ~F.coalesce(self.predicate(), F.lit(True))


_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)

CHECK_RULES: tuple[CheckRule, ...] = (
    CheckRule("chk_geolocation_lat", "geolocation",
              "geolocation_lat BETWEEN -90 AND 90", False, ("geolocation_zip_code_prefix",)),
    CheckRule("chk_geolocation_lng", "geolocation",
              "geolocation_lng BETWEEN -180 AND 180", False, ("geolocation_zip_code_prefix",)),
    CheckRule("chk_orders_status", "store_orders",
              f"order_status IN ({_STATUS_LIST})", False, ("order_id",)),
    CheckRule("chk_products_weight", "products",
              "product_weight_g >= 0", True, ("product_id",)),
    CheckRule("chk_order_items_price", "order_items",
              "price >= 0 AND freight_value >= 0", True, ("order_id", "order_item_id")),
    CheckRule("chk_payment_installments", "order_payments",
              "payment_installments > 0", True, ("order_id", "payment_sequential")),
    CheckRule("chk_payment_value", "order_payments",
              "payment_value >= 0", True, ("order_id", "payment_sequential")),
    CheckRule("chk_review_score", "order_reviews",
              "review_score BETWEEN 1 AND 5", True, ("review_id",)),
)

NUMERIC_CHECKS: tuple[CheckRule, ...] = tuple(r for r in CHECK_RULES if r.name != "chk_orders_status")


def foreign_key(name: str) -> ForeignKey:
    for fk in FOREIGN_KEYS:
        if fk.name == name:
            return fk
    raise KeyError(name)


def check_rule(name: str) -> CheckRule:
    for rule in CHECK_RULES:
        if rule.name == name:
            return rule
    raise KeyError(name)
