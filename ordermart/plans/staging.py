"""Staging models: typed, renamed, one latest row per key.

Each model projects and types its raw table, drops rows that lack a required
column, and keeps the latest-loaded row of each key. Typing comes before the
deduplication, so a composite key is compared after its cast ('01' and '1' are
one item number) and a value that does not parse fails the job wherever it is.

Ties on the load time are broken by the remaining output columns in declared
order, ascending with NULLs last, so every job sees the same winner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import to_double, to_long, to_timestamp
from ordermart.operators.dedup import latest_per_key
from ordermart.plans.lazy import LazyFrames
from ordermart.sources.tables import LOADED_AT, SOURCE_FILE, RawReader

TEXT, LONG, DOUBLE, TS = "text", "long", "double", "timestamp"
LINEAGE_OUT = ("ingested_at", "source_file")


@dataclass(frozen=True)
class Field:
    name: str
    source: str
    kind: str = TEXT

    def column(self, table: str) -> Column:
        raw = F.col(self.source)
        label = f"{table}.{self.source}"
        if self.kind == LONG:
            typed = to_long(raw, label)
        elif self.kind == DOUBLE:
            typed = to_double(raw, label)
        elif self.kind == TS:
            typed = to_timestamp(raw, label)
        else:
            typed = raw
        return typed.alias(self.name)


@dataclass(frozen=True)
class Model:
    name: str
    table: str
    fields: tuple[Field, ...]
    required: tuple[str, ...]
    keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields] + list(LINEAGE_OUT)


def _f(name: str, source: str | None = None, kind: str = TEXT) -> Field:
    return Field(name, source or name, kind)


STG_ORDERS = Model(
    "stg_orders",
    "raw_orders",
    (
        _f("order_id"),
        _f("customer_id"),
        _f("order_status"),
        _f("purchased_at", "order_purchase_timestamp", TS),
        _f("approved_at", "order_approved_at", TS),
        _f("shipped_at", "order_delivered_carrier_date", TS),
        _f("delivered_at", "order_delivered_customer_date", TS),
        _f("estimated_delivery_at", "order_estimated_delivery_date", TS),
    ),
    required=("order_id",),
    keys=("order_id",),
)

STG_ORDER_ITEMS = Model(
    "stg_order_items",
    "raw_order_items",
    (
        _f("order_id"),
        _f("order_item_id", kind=LONG),
        _f("product_id"),
        _f("seller_id"),
        _f("shipping_limit_at", "shipping_limit_date", TS),
        _f("price", kind=DOUBLE),
        _f("freight_value", kind=DOUBLE),
    ),
    required=("order_id", "product_id"),
    keys=("order_id", "order_item_id"),
)

STG_ORDER_PAYMENTS = Model(
    "stg_order_payments",
    "raw_order_payments",
    (
        _f("order_id"),
        _f("payment_sequential", kind=LONG),
        _f("payment_type"),
        _f("payment_installments", kind=LONG),
        _f("payment_value", kind=DOUBLE),
    ),
    required=("order_id",),
    keys=("order_id", "payment_sequential"),
)

STG_ORDER_REVIEWS = Model(
    "stg_order_reviews",
    "raw_order_reviews",
    (
        _f("review_id"),
        _f("order_id"),
        _f("review_score", kind=LONG),
        _f("review_comment_title"),
        _f("review_comment_message"),
        _f("review_created_at", "review_creation_date", TS),
        _f("review_answered_at", "review_answer_timestamp", TS),
    ),
    required=("review_id", "order_id"),
    keys=("review_id",),
)

STG_CUSTOMERS = Model(
    "stg_customers",
    "raw_customers",
    (
        _f("customer_id"),
        _f("customer_unique_id"),
        _f("customer_zip_code_prefix"),
        _f("customer_city"),
        _f("customer_state"),
    ),
    required=("customer_id",),
    keys=("customer_id",),
)

STG_SELLERS = Model(
    "stg_sellers",
    "raw_sellers",
    (_f("seller_id"), _f("seller_zip_code_prefix"), _f("seller_city"), _f("seller_state")),
    required=("seller_id",),
    keys=("seller_id",),
)

STG_PRODUCTS = Model(
    "stg_products",
    "raw_products",
    (
        _f("product_id"),
        _f("product_category_name"),
        _f("product_category_name_en"),
        _f("product_name_length", "product_name_lenght", LONG),
        _f("product_description_length", "product_description_lenght", LONG),
        _f("product_photos_qty", kind=LONG),
        _f("product_weight_g", kind=DOUBLE),
        _f("product_length_cm", kind=DOUBLE),
        _f("product_height_cm", kind=DOUBLE),
        _f("product_width_cm", kind=DOUBLE),
    ),
    required=("product_id",),
    keys=("product_id",),
)

MODELS: dict[str, Model] = {
    m.name: m
    for m in (
        STG_ORDERS,
        STG_ORDER_ITEMS,
        STG_ORDER_PAYMENTS,
        STG_ORDER_REVIEWS,
        STG_CUSTOMERS,
        STG_SELLERS,
        STG_PRODUCTS,
    )
}


def conform(raw: DataFrame, model: Model) -> DataFrame:
    """Project, rename and type the raw columns, and carry the lineage as ingested_at and source_file."""
    return raw.select(
        *[f.column(model.table) for f in model.fields],
        F.col(LOADED_AT).alias("ingested_at"),
        F.col(SOURCE_FILE).alias("source_file"),
    )


def require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the columns is NULL."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def stage(raw: DataFrame, model: Model) -> DataFrame:
    """Filter on required raw columns, type, then keep the latest row per key."""
    filtered = require(raw, [f.source for f in model.fields if f.name in model.required])
    typed = conform(filtered, model)
    tiebreak = [c for c in model.columns if c not in model.keys and c != "ingested_at"]
    return latest_per_key(typed, model.keys, [F.col("ingested_at").desc_nulls_last()], tiebreak)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return stage(raw_orders, STG_ORDERS)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    return stage(raw_order_items, STG_ORDER_ITEMS)


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    return stage(raw_order_payments, STG_ORDER_PAYMENTS)


def stg_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    return stage(raw_order_reviews, STG_ORDER_REVIEWS)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return stage(raw_customers, STG_CUSTOMERS)


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    return stage(raw_sellers, STG_SELLERS)


def category_lookup(raw_translation: DataFrame) -> DataFrame:
    """One English name per category.

    A category listed twice has two candidate names; the smaller one is taken,
    the same winner the per-product tiebreak would pick after a fan-out join.
    """
    return (
        raw_translation.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(
            F.min(F.coalesce(F.col("product_category_name_english"), F.col("product_category_name"))).alias(
                "_category_en"
            )
        )
    )


def stg_products(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """Products with the English category, falling back to the original name."""
    lookup = category_lookup(raw_translation)
    translated = raw_products.join(lookup, "product_category_name", "left").withColumn(
        "product_category_name_en", F.coalesce(F.col("_category_en"), F.col("product_category_name"))
    )
    return stage(translated, STG_PRODUCTS)


def build_all(raw: RawReader) -> LazyFrames:
    """All seven staging models keyed by name, each built on first use."""
    return LazyFrames(
        {
            "stg_orders": lambda: stg_orders(raw("raw_orders")),
            "stg_order_items": lambda: stg_order_items(raw("raw_order_items")),
            "stg_order_payments": lambda: stg_order_payments(raw("raw_order_payments")),
            "stg_order_reviews": lambda: stg_order_reviews(raw("raw_order_reviews")),
            "stg_customers": lambda: stg_customers(raw("raw_customers")),
            "stg_sellers": lambda: stg_sellers(raw("raw_sellers")),
            "stg_products": lambda: stg_products(raw("raw_products"), raw("raw_category_translation")),
        }
    )
