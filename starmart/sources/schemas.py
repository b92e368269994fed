"""Declared schemas of the staging layer and column contracts of the warehouse.

Staging schemas are fixed and permissive: every column is nullable, dates
and product measures stay text exactly as the exports wrote them, money is
``decimal(12,2)``. Nothing is ever inferred from the data.

Warehouse contracts list, per table, the declared type of each column,
whether it may be null and, for text, its maximum length in characters.
They drive both the column checks run before a warehouse is written and the
final casts to the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


STAGING_SCHEMAS: dict[str, T.StructType] = {
    "buyers": T.StructType(_strings(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state")),
    "sellers": T.StructType(_strings(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    "products": T.StructType(_strings(
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")),
    "category_translation": T.StructType(_strings(
        "product_category_name", "product_category_name_english")),
    "purchases": T.StructType(_strings(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")),
    "order_items": T.StructType([
        T.StructField("order_id", T.StringType(), True),
        T.StructField("order_item_id", T.IntegerType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("seller_id", T.StringType(), True),
        T.StructField("shipping_limit_date", T.StringType(), True),
        T.StructField("price", MONEY, True),
        T.StructField("freight_value", MONEY, True),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.StringType(), True),
        T.StructField("payment_sequential", T.IntegerType(), True),
        T.StructField("payment_type", T.StringType(), True),
        T.StructField("payment_installments", T.IntegerType(), True),
        T.StructField("payment_value", MONEY, True),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", T.StringType(), True),
        T.StructField("order_id", T.StringType(), True),
        T.StructField("review_score", T.IntegerType(), True),
        *_strings("review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp"),
    ]),
    "geolocation": T.StructType([
        T.StructField("geolocation_zip_code_prefix", T.StringType(), True),
        T.StructField("geolocation_lat", T.DoubleType(), True),
        T.StructField("geolocation_lng", T.DoubleType(), True),
        T.StructField("geolocation_city", T.StringType(), True),
        T.StructField("geolocation_state", T.StringType(), True),
    ]),
    "seller_changes": T.StructType([
        T.StructField("change_id", T.LongType(), True),
        *_strings("seller_id", "change_type", "changed_at", "seller_zip_code_prefix",
                  "seller_city", "seller_state"),
    ]),
}

# The eight exports that make up staging; geolocation and seller changes are optional extras.
STAGING_TABLES = ("buyers", "sellers", "products", "category_translation",
                  "purchases", "order_items", "order_payments", "order_reviews")

# Tables profiled by the row-count check (the translation table is reference data).
PROFILED_TABLES = ("buyers", "purchases", "order_items", "products", "sellers",
                   "order_payments", "order_reviews")


@dataclass(frozen=True)
class ColumnRule:
    """Declared type of a warehouse column, its nullability, text length and default.

    The default fills a column that the source leaves out, never a null.
    """

    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None
    default: int | None = None


def _col(name, dtype, not_null=False, max_length=None, default=None) -> ColumnRule:
    return ColumnRule(name, dtype, not_null, max_length, default)


INT, BIGINT, SMALLINT, TINYINT = T.IntegerType(), T.LongType(), T.ShortType(), T.ByteType()
STRING, DATE = T.StringType(), T.DateType()

WAREHOUSE_CONTRACTS: dict[str, tuple[ColumnRule, ...]] = {
    "dim_date": (
        _col("date_key", INT, True),
        _col("full_date", DATE, True),
        _col("year", SMALLINT, True),
        _col("quarter", TINYINT, True),
        _col("month", TINYINT, True),
        _col("month_name", STRING, True, 20),
        _col("day", TINYINT, True),
        _col("day_of_week", TINYINT, True),
        _col("day_name", STRING, True, 20),
        _col("iso_week", TINYINT, True),
        _col("is_weekend", TINYINT, True),
    ),
    "dim_customer": (
        _col("customer_key", INT, True),
        _col("customer_id", STRING, True, 50),
        _col("customer_unique_id", STRING, False, 50),
        _col("zip_prefix", STRING, False, 10),
        _col("city", STRING, False, 100),
        _col("state", STRING, False, 5),
    ),
    "dim_seller": (
        _col("seller_key", INT, True),
        _col("seller_id", STRING, True, 50),
        _col("zip_prefix", STRING, False, 10),
        _col("city", STRING, False, 100),
        _col("state", STRING, False, 5),
    ),
    "dim_product": (
        _col("product_key", INT, True),
        _col("product_id", STRING, True, 50),
        _col("category_pt", STRING, False, 100),
        _col("category_en", STRING, False, 100),
        _col("weight_g", INT),
        _col("length_cm", INT),
        _col("height_cm", INT),
        _col("width_cm", INT),
        _col("photo_count", INT),
    ),
    "dim_order_status": (
        _col("status_key", INT, True),
        _col("status", STRING, True, 30),
        _col("is_delivered", TINYINT, True, default=0),
    ),
    "dim_payment_type": (
        _col("payment_key", INT, True),
        _col("payment_type", STRING, True, 30),
    ),
    "fact_sales": (
        _col("sales_key", BIGINT, True),
        _col("order_id", STRING, True, 50),
        _col("order_item_id", INT, True),
        _col("date_key", INT, True),
        _col("customer_key", INT, True),
        _col("product_key", INT, True),
        _col("seller_key", INT, True),
        _col("status_key", INT, True),
        _col("payment_key", INT),
        _col("quantity", INT, True, default=1),
        _col("unit_price", MONEY, True),
        _col("freight", MONEY, True, default=0),
        _col("total_amount", MONEY, True),
        _col("delivery_days", INT),
        _col("days_late", INT),
        _col("review_score", TINYINT),
    ),
}

# Dimensions are built and loaded before the fact that references them.
WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_seller", "dim_product",
                    "dim_order_status", "dim_payment_type", "fact_sales")

# Foreign keys of the fact: column -> (parent table, parent key).
FACT_FOREIGN_KEYS = {
    "date_key": ("dim_date", "date_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product", "product_key"),
    "seller_key": ("dim_seller", "seller_key"),
    "status_key": ("dim_order_status", "status_key"),
    "payment_key": ("dim_payment_type", "payment_key"),
}


def contract_schema(table: str) -> T.StructType:
    """The declared Spark schema of a warehouse table."""
    return T.StructType([T.StructField(c.name, c.dtype, not c.not_null)
                         for c in WAREHOUSE_CONTRACTS[table]])
