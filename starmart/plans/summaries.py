"""Summaries for dashboards, campaigns, finance and planning."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.conform import conformed_labels
from starmart.operators.ranks import rank_score
from starmart.plans.reports import NO_PAYMENT_LABEL
from starmart.session import ensure_checkpoint_root
from starmart.sources.store import TableStore

CUBE = ("year", "category_en", "state", "payment_type")
SMOOTHING = (0.1, 0.2, 0.3, 0.4)
HORIZON = 8


def _subsets(combinations: Column) -> Column:
    """The distinct values that an array of :data:`CUBE` structs has in each subset of the attributes.

    ``subset`` tells a null that means "all values" from a missing value.
    """
    def reduced(keep: tuple[bool, ...]) -> Column:
        name = "".join("1" if k else "0" for k in keep)
        return F.array_distinct(F.transform(combinations, lambda c: F.struct(
            F.lit(name).alias("subset"), *[(c[a] if k else F.when(F.lit(False), c[a])).alias(a)
                                           for a, k in zip(CUBE, keep, strict=True)])))
    return F.flatten(F.array(*[reduced(keep) for keep in product((True, False), repeat=len(CUBE))]))


def sales_cube(wh: dict[str, DataFrame]) -> DataFrame:
    """Sales by year, category, customer state and payment method, with every subtotal.

    A row per combination of values, for each of the 16 subsets of the
    attributes; an attribute outside the subset is null. Orders and customers
    are exact distinct counts. They need no shuffle per subset: the
    combinations of one order, or of one customer, are gathered once, each
    subset's distinct values are taken from that short list, and from there on
    plain sums merge before the shuffle.
    """
    sales = (wh["fact_sales"]
             .join(wh["dim_date"].select("date_key", "year"), "date_key")
             .join(wh["dim_product"].select("product_key", "category_en"), "product_key")
             .join(wh["dim_customer"].select("customer_key", "customer_unique_id", F.col("state").alias("raw")), "customer_key")
             .join(F.broadcast(wh["dim_payment_type"]), "payment_key", "left")
             .groupBy("order_id", "customer_unique_id", "year", "category_en", "raw",
                      F.when(F.col("payment_key").isNull(), NO_PAYMENT_LABEL).otherwise(F.col("payment_type")).alias("payment_type"))
             .agg(F.count(F.lit(1)).alias("items"), F.sum("total_amount").alias("revenue")))
    ensure_checkpoint_root(sales.sparkSession)
    sales = sales.checkpoint()
    labels = conformed_labels(sales, "raw", "state", F.col("items"))
    sales = sales.join(labels, "raw", "left").drop("raw")

    amounts = sales.groupBy(*CUBE).agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    amounts = amounts.select("items", "revenue", F.explode(_subsets(F.array(F.struct(*CUBE)))).alias("cell"))

    def members(of: str, name: str) -> DataFrame:
        met = sales.filter(F.col(of).isNotNull()).groupBy(of).agg(F.collect_set(F.struct(*CUBE)).alias("met"))
        return met.select(F.lit(1).alias(name), F.explode(_subsets(F.col("met"))).alias("cell"))

    parts = amounts.unionByName(members("order_id", "orders"), allowMissingColumns=True) \
        .unionByName(members("customer_unique_id", "customers"), allowMissingColumns=True)
    totals = parts.groupBy("cell").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                         for c in ("items", "orders", "customers", "revenue")])
    return totals.select("cell.year", "cell.category_en", "cell.state", "cell.payment_type", "items",
                         "orders", "customers", F.col("revenue").cast("decimal(22,2)").alias("revenue"))


def store_sales_cube(spark: SparkSession, wh: dict[str, DataFrame], report_root: str) -> DataFrame:
    """Publish :func:`sales_cube` as a report table and return it as stored."""
    store = TableStore(spark, report_root)
    store.publish({"sales_cube": sales_cube(wh)})
    return store.read("sales_cube")


def customer_rfm(wh: dict[str, DataFrame]) -> DataFrame:
    """Recency, frequency and revenue of every person who bought, each scored from 1 to 5.

    A score is 1 plus the whole part of 5k/n, where k of the n persons do
    strictly worse, so equal values get equal scores.
    """
    sales = (wh["fact_sales"].join(wh["dim_customer"].select("customer_key", "customer_unique_id"), "customer_key")
             .join(wh["dim_date"].select("date_key", "full_date"), "date_key"))
    persons = (sales.groupBy("customer_unique_id", "order_id")
               .agg(F.max("full_date").alias("day"), F.sum("total_amount").alias("revenue"))
               .groupBy("customer_unique_id")
               .agg(F.max("day").alias("day"), F.count("order_id").alias("orders"),
                    F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
    ensure_checkpoint_root(persons.sparkSession)
    persons = persons.checkpoint()
    last = persons.agg(F.max("day")).first()[0]
    return persons.select(
        "customer_unique_id", F.datediff(F.lit(last), "day").alias("recency_days"), "orders", "revenue",
        rank_score(persons, "day").alias("recency_score"), rank_score(persons, "orders").alias("frequency_score"),
        rank_score(persons, "revenue").alias("revenue_score"))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments don't add up to the price and freight of their items.

    A payment row delivered twice counts once. Both sides are summed per order
    before they meet; orders known from one side only are listed too.
    """
    due = items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("due"), F.lit(True).alias("has_items"))
    paid = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("paid"), F.lit(True).alias("has_payment"))
    both = due.join(paid, "order_id", "full").select(
        "order_id", "has_items", "has_payment",
        F.coalesce("due", F.lit(0)).cast("decimal(23,2)").alias("due"),
        F.coalesce("paid", F.lit(0)).cast("decimal(22,2)").alias("paid"))
    issue = (F.when(F.col("has_payment").isNull(), "no_payment").when(F.col("has_items").isNull(), "no_items")
             .when(F.col("paid") < F.col("due"), "underpaid").when(F.col("paid") > F.col("due"), "overpaid"))
    return both.select("order_id", "due", "paid", (F.col("paid") - F.col("due")).cast("decimal(24,2)").alias("difference"),
                       issue.alias("issue")).filter(F.col("issue").isNotNull())


def category_demand_forecast(wh: dict[str, DataFrame], start: dt.date = dt.date(2018, 9, 3)) -> DataFrame:
    """Expected items per English category in each of the eight weeks from ``start``, a Monday.

    A category's forecast is its exponentially smoothed number of items per
    week. How fast older weeks lose weight is chosen per category: the
    smoothing that would have forecast the last four periods of eight weeks
    best, each from the weeks before it. Only sales before ``start`` are read.
    Weekly counts are the largest table after the first aggregate: one row per
    category and week.
    """
    if start.weekday():
        raise ValueError(f"{start} is not a Monday")
    # Week -1 is the last one before the start.
    week = F.floor(F.datediff("full_date", F.lit(start)) / 7).cast("int")
    sales = (wh["fact_sales"].join(wh["dim_date"].filter(F.col("full_date") < F.lit(start)).select("date_key", "full_date"), "date_key")
             .join(wh["dim_product"].select("product_key", "category_en"), "product_key"))
    ensure_checkpoint_root(sales.sparkSession)
    weekly = sales.groupBy("category_en", week.alias("week")).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    origins = F.array(*[F.lit(-HORIZON * i) for i in range(5)])
    tried = (weekly.select("*", F.explode(origins).alias("origin")).filter(F.col("week") < F.col("origin"))
             .select("*", F.explode(F.array(*map(F.lit, SMOOTHING))).alias("rate")))
    fading = F.pow(1 - F.col("rate"), F.col("origin") - 1 - F.col("week"))
    # All weeks since the first sale have weight, those without sales too.
    weights = (1 - F.pow(1 - F.col("rate"), F.col("origin") - F.min("week"))) / F.col("rate")
    forecasts = tried.groupBy("category_en", "origin", "rate").agg((F.sum(F.col("n") * fading) / weights).alias("expected"))

    past = forecasts.filter("origin < 0")
    period = (F.floor(F.col("week") / HORIZON) * HORIZON).cast("int")
    seen = weekly.groupBy("category_en", period.alias("origin")).agg(F.collect_list("n").alias("counts"))
    missed = F.aggregate(F.coalesce("counts", F.array()), F.lit(0.0), lambda total, n: total + F.abs(n - F.col("expected")))
    empty = HORIZON - F.size(F.coalesce("counts", F.array()))
    errors = (past.join(seen, ["category_en", "origin"], "left")
              .groupBy("category_en", "rate").agg(F.sum(missed + empty * F.col("expected")).alias("error")))
    chosen = (forecasts.filter("origin = 0").join(errors, ["category_en", "rate"], "left")
              .groupBy("category_en").agg(F.min_by("expected", F.struct(
                  F.coalesce("error", F.lit(0.0)), F.abs(F.col("rate") - 0.2))).alias("items_forecast")))
    weeks = F.array(*[F.lit(start + dt.timedelta(weeks=i)) for i in range(HORIZON)])
    return chosen.select("category_en", F.explode(weeks).alias("week_start"), "items_forecast")
