"""Dimensions of the star schema.

Each builder takes cleaned staging DataFrames and returns the dimension with
its surrogate key as built (keys as ``long``); :func:`starmart.plans.warehouse.conform`
casts to the declared types once the column checks have run.

Stored dimensions have surrogate keys: dense ranks in ascending binary order of the natural key
(see :mod:`starmart.operators.keys`), so a rebuild from the same input gives
the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.functions.parsing import parse_rounded_int
from starmart.functions.text import UNKNOWN_CATEGORY_EN, UNKNOWN_CATEGORY_PT
from starmart.operators.conform import collated_equals, conformed_labels
from starmart.operators.keys import with_dense_key, with_vocabulary_key

DEFAULT_CALENDAR = (dt.date(2016, 1, 1), dt.date(2019, 12, 31))


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``d``)."""
    start, end = _as_date(start), _as_date(end)
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError(f"empty calendar: {start} .. {end}")
    # Spread the days over partitions by generating a range of offsets.
    slices = max(1, min(days // 100_000 + 1, 1024))
    return (spark.range(0, days, numPartitions=slices)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d")))


def dim_date(spark: SparkSession, start: dt.date | str = DEFAULT_CALENDAR[0],
             end: dt.date | str = DEFAULT_CALENDAR[1]) -> DataFrame:
    """The calendar: key ``yyyymmdd`` and calendar attributes for each day."""
    cols = calendar_columns(F.col("d"))
    return date_spine(spark, start, end).select(*[c.alias(n) for n, c in cols.items()])


def customer_rows(buyers: DataFrame) -> DataFrame:
    """One row per distinct (id, unique id, zip, city, state); null ids left out.

    Distinctness is over all five columns, so an id carrying two attribute
    sets yields two rows and fails the unique-key check instead of one set
    being picked silently.
    """
    return (buyers.filter(F.col("customer_id").isNotNull())
            .select("customer_id", "customer_unique_id",
                    F.col("customer_zip_code_prefix").alias("zip_prefix"),
                    F.col("customer_city").alias("city"),
                    F.col("customer_state").alias("state"))
            .distinct())


def with_member_key(rows: DataFrame, natural: str, name: str, surrogate: bool = True) -> DataFrame:
    """Add a dimension's key: a number by natural id or, with ``surrogate=False``, the id itself.

    Numbers are for tables that are stored. A report that only groups and
    joins by the key works on the id as well, which saves sorting all ids.
    """
    if surrogate:
        return with_dense_key(rows, [natural], name, key_type="long")
    return rows.withColumn(name, F.col(natural))


def dim_customer(buyers: DataFrame, surrogate: bool = True) -> DataFrame:
    """The rows of :func:`customer_rows` with a key."""
    keyed = with_member_key(customer_rows(buyers), "customer_id", "customer_key", surrogate)
    return keyed.select("customer_key", "customer_id", "customer_unique_id",
                        "zip_prefix", "city", "state")


def seller_rows(sellers: DataFrame) -> DataFrame:
    """One row per distinct (id, zip, city, state); null ids left out."""
    return (sellers.filter(F.col("seller_id").isNotNull())
            .select("seller_id",
                    F.col("seller_zip_code_prefix").alias("zip_prefix"),
                    F.col("seller_city").alias("city"),
                    F.col("seller_state").alias("state"))
            .distinct())


def dim_seller(sellers: DataFrame, surrogate: bool = True) -> DataFrame:
    """The rows of :func:`seller_rows` with a key."""
    keyed = with_member_key(seller_rows(sellers), "seller_id", "seller_key", surrogate)
    return keyed.select("seller_key", "seller_id", "zip_prefix", "city", "state")


def category_labels(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Portuguese and English labels for every distinct product category.

    ``category_pt`` is the category as given (untrimmed) or ``inconnu``;
    ``category_en`` is the translation whose name equals it ignoring case,
    accents and trailing spaces, else ``unknown``. The collated match runs on
    the distinct categories only; products pick their labels up by an exact
    join afterwards.
    """
    categories = (products.select("product_category_name").distinct()
                  .filter(F.col("product_category_name").isNotNull()))
    t = translation.select(F.col("product_category_name").alias("_t_pt"),
                           F.col("product_category_name_english").alias("_t_en"))
    matched = categories.join(
        t, collated_equals(categories["product_category_name"], t["_t_pt"]), "left")
    return matched.select(
        "product_category_name",
        F.col("product_category_name").alias("category_pt"),
        F.coalesce("_t_en", F.lit(UNKNOWN_CATEGORY_EN)).alias("category_en"))


def fill_category_labels(products: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach ``category_pt``/``category_en``; a missing category gets the sentinels."""
    joined = products.join(labels, "product_category_name", "left")
    return (joined
            .withColumn("category_pt", F.coalesce("category_pt", F.lit(UNKNOWN_CATEGORY_PT)))
            .withColumn("category_en", F.coalesce("category_en", F.lit(UNKNOWN_CATEGORY_EN))))


def product_rows(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per products row, with labels and parsed measures.

    There is no de-duplication and no null-id filter: a repeated or null
    product id must surface in the key checks.
    """
    labelled = fill_category_labels(products, category_labels(products, translation))
    return labelled.select(
        "product_id", "category_pt", "category_en",
        parse_rounded_int("product_weight_g").alias("weight_g"),
        parse_rounded_int("product_length_cm").alias("length_cm"),
        parse_rounded_int("product_height_cm").alias("height_cm"),
        parse_rounded_int("product_width_cm").alias("width_cm"),
        parse_rounded_int("product_photos_qty").alias("photo_count"))


def dim_product(products: DataFrame, translation: DataFrame, surrogate: bool = True) -> DataFrame:
    """The rows of :func:`product_rows` with a key."""
    keyed = with_member_key(product_rows(products, translation), "product_id", "product_key", surrogate)
    return keyed.select("product_key", "product_id", "category_pt", "category_en",
                        "weight_g", "length_cm", "height_cm", "width_cm", "photo_count")


def status_labels(purchases: DataFrame) -> DataFrame:
    """Spelling-to-label map of order statuses (``order_status`` -> ``status``)."""
    return conformed_labels(purchases, "order_status", "status")


def payment_type_labels(payments: DataFrame) -> DataFrame:
    """Spelling-to-label map of payment types (``payment_type`` -> ``label``)."""
    return conformed_labels(payments, "payment_type", "label")


def dim_order_status(purchases: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """One row per status group, named by its most frequent spelling.

    ``is_delivered`` is 1 for the group of ``delivered``.
    """
    labels = status_labels(purchases) if labels is None else labels
    statuses = labels.select("status").distinct()
    keyed = with_vocabulary_key(statuses, "status", "status_key")
    delivered = collated_equals(F.col("status"), F.lit("delivered"))
    return keyed.select("status_key", "status",
                        F.when(delivered, 1).otherwise(0).alias("is_delivered"))


def dim_payment_type(payments: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """One row per payment type group, named by its most frequent spelling."""
    labels = payment_type_labels(payments) if labels is None else labels
    types = labels.select(F.col("label").alias("payment_type")).distinct()
    keyed = with_vocabulary_key(types, "payment_type", "payment_key")
    return keyed.select("payment_key", "payment_type")
