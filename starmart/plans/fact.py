"""The item-grain sales fact and the order-level values it carries.

Payments and reviews live at order grain while the fact is one row per order
item, so both are first reduced to one row per order (the dominant payment
type, the best review score) and then left-joined: the grain survives and an
order without payments or reviews keeps its items with nulls.

All order-level inputs (orders, payments, reviews) join the items on
``order_id``, so Spark hash-partitions them once on that key and the three
joins run without further shuffles. Aggregations reduce rows map-side
(partial aggregates) before any shuffle, so a hot order or seller does not
funnel its raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.functions.parsing import parse_timestamp
from starmart.operators.aggregates import dominant_value
from starmart.operators.keys import with_row_number

# Reasons an order item does not reach the fact, in the order they are tested.
DROP_REASONS = ("unknown_order", "no_purchase_time", "no_status",
                "unknown_customer", "unknown_product", "unknown_seller")

ORDER_TIMES = {
    "order_purchase_timestamp": "purchased_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "carrier_at",
    "order_delivered_customer_date": "delivered_at",
    "order_estimated_delivery_date": "estimated_at",
}


def parse_order_times(purchases: DataFrame) -> DataFrame:
    """``order_id`` and the five order times parsed to ``timestamp_ntz``."""
    return purchases.select("order_id", *[parse_timestamp(src).alias(dst)
                                          for src, dst in ORDER_TIMES.items()])


def delivery_measures(purchased_at, delivered_at, estimated_at) -> dict:
    """Calendar-day differences: only the date parts count (23:59 to 00:01 is 1)."""
    delivered = F.to_date(delivered_at)
    return {
        "delivery_days": F.datediff(delivered, F.to_date(purchased_at)),
        "days_late": F.datediff(delivered, F.to_date(estimated_at)),
    }


def delivery_metrics(purchases: DataFrame) -> DataFrame:
    """Per order: days from purchase to delivery, and days delivered after the estimate."""
    measures = delivery_measures(parse_timestamp("order_purchase_timestamp"),
                                 parse_timestamp("order_delivered_customer_date"),
                                 parse_timestamp("order_estimated_delivery_date"))
    return purchases.select("order_id", *[c.alias(n) for n, c in measures.items()])


def dominant_payment(payments: DataFrame, type_labels: DataFrame,
                     dim_payment: DataFrame | None = None) -> DataFrame:
    """Per order, the payment type group carrying the largest summed value.

    Payment rows are grouped by order and conformed type label; exact repeats
    count again. The winner has the largest sum (not the largest single
    payment); ties go to the smallest label in binary order; a null type is
    its own group and, if it wins, gives a null label. When ``dim_payment``
    is given, its ``payment_key`` is attached.
    """
    labelled = payments.join(type_labels, "payment_type", "left")
    best = dominant_value(labelled, "order_id", "label", "payment_value", "type_value") \
        .withColumnRenamed("label", "payment_type")
    if dim_payment is not None:
        best = best.join(dim_payment.select("payment_type", "payment_key"),
                         "payment_type", "left")
    return best


def best_review(reviews: DataFrame) -> DataFrame:
    """Per reviewed order, its highest non-null score (null when all are null)."""
    return (reviews.filter(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max("review_score").alias("review_score")))


def order_level(purchases: DataFrame) -> DataFrame:
    """Orders with a parseable purchase time and a status, with order-level measures.

    The purchase time is parsed once here, before any join.
    """
    times = {dst: parse_timestamp(src) for src, dst in ORDER_TIMES.items()
             if dst in ("purchased_at", "delivered_at", "estimated_at")}
    measures = delivery_measures(times["purchased_at"], times["delivered_at"],
                                 times["estimated_at"])
    orders = purchases.select(
        "order_id", "customer_id", "order_status",
        times["purchased_at"].alias("purchased_at"),
        *[c.alias(n) for n, c in measures.items()])
    orders = orders.filter(F.col("purchased_at").isNotNull() & F.col("order_status").isNotNull())
    return orders.select("order_id", "customer_id", "order_status", "purchased_at",
                         date_key(F.to_date("purchased_at")).alias("date_key"),
                         "delivery_days", "days_late")


def lookup_keys(items: DataFrame, purchases: DataFrame, dim_customer: DataFrame,
                dim_product: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Swap the items' natural keys for customer, product and seller keys.

    Inner joins on exact ids: an item whose order, customer, product or seller
    is unknown is left out; lookups never add rows as long as each dimension
    holds its natural key once.
    """
    orders = purchases.select("order_id", "customer_id")
    return (items.select("order_id", "order_item_id", "product_id", "seller_id")
            .join(orders, "order_id")
            .join(dim_customer.select("customer_id", "customer_key"), "customer_id")
            .join(dim_product.select("product_id", "product_key"), "product_id")
            .join(dim_seller.select("seller_id", "seller_key"), "seller_id")
            .select("order_id", "order_item_id", "customer_key", "product_key", "seller_key"))


# Fact columns that come from an order's status, payments and reviews.
ORDER_VALUES = ("status_key", "payment_key", "review_score")


def fact_sales(stg: dict[str, DataFrame], dims: dict[str, DataFrame], *,
               status_labels: DataFrame | None = None, payment_labels: DataFrame | None = None,
               number_rows: bool = True, order_values: Collection[str] = ORDER_VALUES) -> DataFrame:
    """The sales fact, one row per kept order item, as built (before casts).

    ``sales_key`` numbers rows from 1 in ``(order_id, order_item_id)`` order;
    with ``number_rows=False`` it is left out, which saves a range shuffle
    for callers that only aggregate the fact. Of the columns in
    ``ORDER_VALUES`` it has those in ``order_values``; what the others need
    (label maps, payments, reviews) is not read. It may also name
    ``purchased_at``, the time of purchase, which the stored fact lacks. The maps of statuses and payment
    types are vocabularies and are broadcast, as most orders share one status;
    how customers, products and sellers are joined is left to Spark.
    """
    orders = order_level(stg["purchases"])
    if "status_key" in order_values:
        status_keys = (status_labels.join(dims["dim_order_status"].select("status", "status_key"), "status")
                       .select("order_status", "status_key"))
        orders = orders.join(F.broadcast(status_keys), "order_status")
    orders = orders.drop("order_status", *{"purchased_at"} - set(order_values))
    orders = orders.join(dims["dim_customer"].select("customer_id", "customer_key"), "customer_id")
    # Ids give way to keys first, so that items are shuffled to their orders without them.
    items = (stg["order_items"].select("order_id", "order_item_id", "product_id",
                                       "seller_id", "price", "freight_value")
             .join(dims["dim_product"].select("product_id", "product_key"), "product_id")
             .join(dims["dim_seller"].select("seller_id", "seller_key"), "seller_id"))
    fact = items.join(orders, "order_id")
    if "payment_key" in order_values:
        payment = dominant_payment(stg["order_payments"], F.broadcast(payment_labels),
                                   F.broadcast(dims["dim_payment_type"])).select("order_id", "payment_key")
        fact = fact.join(payment, "order_id", "left")
    if "review_score" in order_values:
        fact = fact.join(best_review(stg["order_reviews"]), "order_id", "left")
    fact = fact.select("order_id", "order_item_id", "date_key", "customer_key",
                       "product_key", "seller_key",
                       *[c for c in ("status_key", "payment_key") if c in order_values],
                       F.lit(1).alias("quantity"),
                       F.col("price").alias("unit_price"),
                       F.col("freight_value").alias("freight"),
                       (F.col("price") + F.col("freight_value")).alias("total_amount"),
                       "delivery_days", "days_late",
                       *[c for c in ("review_score", "purchased_at") if c in order_values])
    if not number_rows:
        return fact
    keyed = with_row_number(fact, ["order_id", "order_item_id"], "sales_key")
    return keyed.select("sales_key", *fact.columns)


def fact_drop_report(stg: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Every staged item with the first reason it is left out of the fact, counted.

    Items are matched to orders, customers, products and sellers by left
    joins, so each input row is classified exactly once.
    """
    orders = stg["purchases"].select(
        "order_id", "customer_id", F.lit(True).alias("_order_found"),
        parse_timestamp("order_purchase_timestamp").isNotNull().alias("_has_time"),
        F.col("order_status").isNotNull().alias("_has_status"))
    customers = dims["dim_customer"].select(
        "customer_id", F.lit(True).alias("_customer_found")).distinct()
    orders = orders.join(customers, "customer_id", "left")
    products = dims["dim_product"].select("product_id", F.lit(True).alias("_product_found")) \
        .filter(F.col("product_id").isNotNull()).distinct()
    sellers = dims["dim_seller"].select("seller_id", F.lit(True).alias("_seller_found")).distinct()
    items = (stg["order_items"].select("order_id", "product_id", "seller_id")
             .join(orders.drop("customer_id"), "order_id", "left")
             .join(products, "product_id", "left")
             .join(sellers, "seller_id", "left"))
    reason = (F.when(F.col("_order_found").isNull(), "unknown_order")
              .when(~F.col("_has_time"), "no_purchase_time")
              .when(~F.col("_has_status"), "no_status")
              .when(F.col("_customer_found").isNull(), "unknown_customer")
              .when(F.col("_product_found").isNull(), "unknown_product")
              .when(F.col("_seller_found").isNull(), "unknown_seller")
              .otherwise("kept"))
    return items.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("items"))
