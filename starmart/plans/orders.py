"""Order follow-up: payments split over items, and the daily backlog of open orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import floor_divide
from starmart.functions.parsing import parse_timestamp
from starmart.operators.conform import collated_equals
from starmart.plans.dimensions import DEFAULT_CALENDAR, date_spine, payment_type_labels
from starmart.plans.fact import ORDER_TIMES
from starmart.sources.store import TableStore

# Statuses of orders that were closed at a time nobody recorded.
CLOSED_STATUSES = ("canceled", "unavailable")

BACKLOG_COLUMNS = ("awaiting_approval", "awaiting_carrier", "in_transit", "overdue")


def payment_allocation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's payments per type, split over its items to the cent.

    An item's part follows its price plus freight; a negative total weighs 0,
    and if all weigh 0 the parts are equal. Items are laid end to end in order
    of their number, and each takes the whole cents between its two borders on
    the amount paid, so the parts of a type add up exactly and each is less
    than a cent from its exact share. Exact repeats of a payment count once.
    Orders without items or without payments are left out. One order's items
    are summed up in one task, in a frame that spills.
    """
    paid = (payments.distinct().join(payment_type_labels(payments), "payment_type", "left")
            .groupBy("order_id", F.col("label").alias("payment_type"))
            .agg((F.sum("payment_value") * 100).cast("decimal(38,0)").alias("cents")))
    total = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    weighed = items.select("order_id", "order_item_id",
                           (F.greatest(total, F.lit(0)) * 100).cast("decimal(20,0)").alias("weight"))
    order = Window.partitionBy("order_id")
    in_turn = order.orderBy("order_item_id", "weight").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = weighed.select(
        "order_id", "order_item_id", "weight", F.sum("weight").over(in_turn).alias("upto"),
        F.count(F.lit(1)).over(in_turn).alias("place"), F.sum("weight").over(order).alias("whole"),
        F.count(F.lit(1)).over(order).alias("items"))
    weightless = F.col("whole") == 0
    spans = spans.select("order_id", "order_item_id",
                         F.when(weightless, F.lit(1)).otherwise(F.col("weight")).cast("decimal(20,0)").alias("weight"),
                         F.when(weightless, F.col("place")).otherwise(F.col("upto")).cast("decimal(20,0)").alias("upto"),
                         F.when(weightless, F.col("items")).otherwise(F.col("whole")).cast("decimal(20,0)").alias("whole"))

    def border(position):
        return floor_divide((F.col("cents") * position).cast("decimal(38,0)"), F.col("whole"))

    cents = border(F.col("upto")) - border(F.col("upto") - F.col("weight"))
    return (spans.join(paid, "order_id")
            .select("order_id", "order_item_id", "payment_type", (cents / 100).cast("decimal(22,2)").alias("amount")))


def store_payment_allocation(spark: SparkSession, items: DataFrame, payments: DataFrame, root: str) -> DataFrame:
    """Publish :func:`payment_allocation` as a warehouse table and return it as stored."""
    store = TableStore(spark, root)
    store.publish({"payment_allocation": payment_allocation(items, payments)})
    return store.read("payment_allocation")


def order_backlog(purchases: DataFrame, start: dt.date = DEFAULT_CALENDAR[0],
                  end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """Open orders per day, by the furthest step reached, and those past their promised date.

    An order is open from its purchase until the day before it reaches the
    customer. Left out are orders that were canceled or unavailable, or are
    marked delivered without a delivery time. Every order gives the first and
    last day of each of its waits, never a row per day; these are added up per
    day, and only one row per calendar day is summed over time.
    """
    status = F.col("order_status")
    closed = F.lit(False)
    for name in CLOSED_STATUSES:
        closed = closed | collated_equals(status, F.lit(name))
    unrecorded = collated_equals(status, F.lit("delivered")) & F.col("delivered").isNull()
    days = purchases.select("order_status", *[F.to_date(parse_timestamp(source)).alias(name.removesuffix("_at"))
                                              for source, name in ORDER_TIMES.items()])
    orders = days.filter(F.col("purchased").isNotNull() & ~F.coalesce(closed | unrecorded, F.lit(False)))

    # A step not taken counts as taken after the calendar, as greatest() and least() skip nulls.
    never = F.lit(end + dt.timedelta(days=1))
    approved, carrier, delivered = (F.coalesce(c, never) for c in ("approved", "carrier", "delivered"))
    overdue = F.coalesce(F.date_add("estimated", 1), never)
    waits = {"awaiting_approval": (F.col("purchased"), F.least(approved, carrier, delivered)),
             "awaiting_carrier": (F.greatest("purchased", approved), F.least(carrier, delivered)),
             "in_transit": (F.greatest("purchased", carrier), delivered),
             "overdue": (F.greatest("purchased", overdue), delivered)}
    steps = []
    for name, (first, after) in waits.items():
        first = F.greatest(first, F.lit(start))
        for day, change in ((first, 1), (after, -1)):
            steps.append(F.when(first < after, F.struct(day.alias("full_date"), F.lit(name).alias("wait"),
                                                        F.lit(change).alias("change"))))
    changes = orders.select(F.explode(F.array_compact(F.array(*steps))).alias("s")).select("s.*")
    per_day = changes.groupBy("full_date").agg(*[
        F.sum(F.when(F.col("wait") == name, F.col("change")).otherwise(0)).alias(name) for name in BACKLOG_COLUMNS])
    calendar = date_spine(purchases.sparkSession, start, end).withColumnRenamed("d", "full_date")
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(per_day, "full_date", "left").select(
        "full_date", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in BACKLOG_COLUMNS])
