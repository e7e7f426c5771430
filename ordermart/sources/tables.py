"""The nine raw tables: their landing files, their all-string columns, and how to read them.

A raw table mirrors one landing CSV file: every data column is nullable text,
followed by two lineage columns the loader stamps on every row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"
LINEAGE = (LOADED_AT, SOURCE_FILE)


@dataclass(frozen=True)
class TableSpec:
    """A raw table: its name, its landing file, its data columns in file order.

    multiline marks tables whose free text may hold quoted line breaks; only
    those are parsed as multi-line CSV, because that mode cannot split a file
    across tasks.
    """

    name: str
    file_name: str
    columns: tuple[str, ...]
    multiline: bool = False

    @property
    def data_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            list(self.data_schema.fields)
            + [
                T.StructField(LOADED_AT, T.TimestampNTZType(), True),
                T.StructField(SOURCE_FILE, T.StringType(), True),
            ]
        )


# Column lists of the landing files, in file order; "lenght" is the source's spelling.
RAW_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "raw_orders",
            "orders.csv",
            (
                "order_id",
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ),
        ),
        TableSpec(
            "raw_order_items",
            "order_items.csv",
            (
                "order_id",
                "order_item_id",
                "product_id",
                "seller_id",
                "shipping_limit_date",
                "price",
                "freight_value",
            ),
        ),
        TableSpec(
            "raw_order_payments",
            "order_payments.csv",
            ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        ),
        TableSpec(
            "raw_order_reviews",
            "order_reviews.csv",
            (
                "review_id",
                "order_id",
                "review_score",
                "review_comment_title",
                "review_comment_message",
                "review_creation_date",
                "review_answer_timestamp",
            ),
            multiline=True,
        ),
        TableSpec(
            "raw_customers",
            "customers.csv",
            ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        ),
        TableSpec(
            "raw_sellers",
            "sellers.csv",
            ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        ),
        TableSpec(
            "raw_products",
            "products.csv",
            (
                "product_id",
                "product_category_name",
                "product_name_lenght",
                "product_description_lenght",
                "product_photos_qty",
                "product_weight_g",
                "product_length_cm",
                "product_height_cm",
                "product_width_cm",
            ),
        ),
        TableSpec(
            "raw_category_translation",
            "product_category_name_translation.csv",
            ("product_category_name", "product_category_name_english"),
        ),
        TableSpec(
            "raw_geolocation",
            "geolocation.csv",
            (
                "geolocation_zip_code_prefix",
                "geolocation_lat",
                "geolocation_lng",
                "geolocation_city",
                "geolocation_state",
            ),
        ),
    )
}

# The staging key of each raw table, as raw text; lookup tables use their first column.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_order_reviews": ("review_id",),
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_category_translation": ("product_category_name",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}

RawReader = Callable[[str], DataFrame]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def parquet_catalog(spark: SparkSession, root: str) -> RawReader:
    """Reader of raw tables stored as one Parquet dataset per table under root."""

    def read(name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(f"unknown raw table {name!r}")
        return spark.read.parquet(table_path(root, name))

    return read
