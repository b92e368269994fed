"""Analyses beyond the standard reports: geography, address history, estimates.

Distinct people are estimated with Spark's HyperLogLog++ sketch, which
merges partial results map-side, so its cost stays flat per group however
large the group grows. Delivery-time quantiles are exact: they come from a
histogram whose size is bounded by the distinct day values, not the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import exact_ratio, mean
from starmart.functions.parsing import parse_timestamp
from starmart.operators.geo import haversine_km, zip_locations
from starmart.operators.history import versions
from starmart.plans.reports import label_in_place

DISTANCE_BANDS = ((100, "0-100"), (500, "100-500"), (1000, "500-1000"), (2000, "1000-2000"))
TOP_PRODUCT_SHARE = 0.005


def zip_geolocation(geolocation: DataFrame) -> DataFrame:
    """One location per zip prefix from its in-country observations."""
    return zip_locations(geolocation)


def distance_band(km) -> F.Column:
    """Band label of a distance; each band includes its lower bound."""
    expr = F.lit("2000+")
    for upper, label in reversed(DISTANCE_BANDS):
        expr = F.when(km < upper, label).otherwise(expr)
    return expr


def delivery_by_distance(wh: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """Delivery time and late rate of delivered items by seller-customer distance.

    The fact is first reduced to (customer, seller) pairs, so the zip and
    location lookups run on pairs rather than items.
    """
    pairs = (wh["fact_sales"].filter(F.col("delivery_days").isNotNull())
             .groupBy("customer_key", "seller_key")
             .agg(F.count(F.lit(1)).alias("items"), F.sum("delivery_days").alias("dd"),
                  F.count_if(F.col("days_late") > 0).alias("late")))
    cust = wh["dim_customer"].select("customer_key", F.col("zip_prefix").alias("c_zip"))
    sell = wh["dim_seller"].select("seller_key", F.col("zip_prefix").alias("s_zip"))
    c_loc = locations.select(F.col("zip_prefix").alias("c_zip"), F.col("lat").alias("c_lat"),
                             F.col("lng").alias("c_lng"))
    s_loc = locations.select(F.col("zip_prefix").alias("s_zip"), F.col("lat").alias("s_lat"),
                             F.col("lng").alias("s_lng"))
    located = (pairs.join(cust, "customer_key").join(sell, "seller_key")
               .join(c_loc, "c_zip").join(s_loc, "s_zip")
               .withColumn("km", haversine_km(F.col("c_lat"), F.col("c_lng"),
                                              F.col("s_lat"), F.col("s_lng"))))
    grouped = (located.groupBy(distance_band(F.col("km")).alias("band"))
               .agg(F.sum("items").alias("items"), F.sum(F.col("km") * F.col("items")).alias("km_sum"),
                    F.sum("dd").alias("dd"), F.sum("late").alias("late")))
    return grouped.select(
        "band", "items", (F.col("km_sum") / F.col("items")).alias("avg_distance_km"),
        mean(F.col("dd"), F.col("items"), 1, precision=10).alias("avg_delivery_days"),
        exact_ratio(F.col("late"), F.col("items"), 2, factor=100, precision=5).alias("late_pct"))


def customer_address_history(buyers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Type 2 history of each person's address across their successive customer ids.

    A customer id is placed at its earliest parseable purchase time; a
    person's ids in time order (ties by id) carry addresses, and each run of
    equal consecutive addresses is one version. An id that two persons share
    counts for both. Of several addresses of a person's id, the one with the
    fewest nulls counts, then the smallest, nulls last.
    """
    first_order = (purchases.select("customer_id",
                                    parse_timestamp("order_purchase_timestamp").alias("t"))
                   .filter(F.col("customer_id").isNotNull() & F.col("t").isNotNull())
                   .groupBy("customer_id").agg(F.min("t").alias("t")))
    parts = ["zip_prefix", "city", "state"]
    address = (buyers.filter(F.col("customer_id").isNotNull())
               .select("customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_prefix"),
                       F.col("customer_city").alias("city"), F.col("customer_state").alias("state")))
    nulls = sum(F.col(c).isNull().cast("int") for c in parts)
    rank = F.struct(nulls.alias("nulls"), *[c for p in parts for c in (F.col(p).isNull().alias(f"no_{p}"), p)])
    address = (address.groupBy("customer_unique_id", "customer_id")
               .agg(F.min_by(F.struct(*parts), rank).alias("a")).select("customer_unique_id", "customer_id", "a.*"))
    events = address.join(first_order, "customer_id")
    out = versions(events, "customer_unique_id", "t", "customer_id", ["zip_prefix", "city", "state"])
    return out.select("customer_unique_id", "version", "zip_prefix", "city", "state",
                      "valid_from", "valid_to", "is_current")


def approx_distinct_buyers_by_month(wh: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people (``customer_unique_id``) buying per month."""
    fact = (wh["fact_sales"].select("customer_key", "date_key")
            .join(wh["dim_customer"].select("customer_key", "customer_unique_id"), "customer_key")
            .join(wh["dim_date"].select("date_key", "year", "month"), "date_key"))
    return (fact.groupBy("year", "month")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("persons_estimate"))
            .orderBy("year", "month"))


def approx_delivery_quantiles(wh: dict[str, DataFrame],
                              quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of delivery days per customer state.

    The fact is reduced to a histogram of (state spelling, delivery days)
    counts, whose size is bounded by the spellings times the distinct day
    values, not by the data. State labels, per-state cumulative counts and
    the value of rank ``ceil(q * n)`` all come from windows over that small
    table, so the answer is exact at the cost of an estimate, and the fact is
    built once.
    """
    per_customer = (wh["fact_sales"].groupBy("customer_key", "delivery_days")
                    .agg(F.count(F.lit(1)).alias("n")))
    hist = (per_customer.join(wh["dim_customer"].select("customer_key", "state"), "customer_key")
            .groupBy("state", "delivery_days").agg(F.sum("n").alias("n")))
    weighted = hist.select("*", F.sum("n").over(Window.partitionBy("state")).alias("_spelling_n"))
    labelled = weighted.select(label_in_place(weighted, "state", "_spelling_n", "label"),
                               "delivery_days", "n")
    values = (labelled.filter(F.col("delivery_days").isNotNull())
              .groupBy("label", "delivery_days").agg(F.sum("n").alias("n")))
    by_value = Window.partitionBy("label").orderBy("delivery_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = values.select("label", "delivery_days",
                           F.sum("n").over(by_value).alias("_cum"),
                           F.sum("n").over(Window.partitionBy("label")).alias("_total"))
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col("_total")),
                          F.col("delivery_days"))).cast("int").alias(f"p{round(q * 100)}")
             for q in quantiles]
    return (ranked.groupBy(F.col("label").alias("state"))
            .agg(F.max("_total").cast("long").alias("items"), *picks))


def approx_top_products(wh: dict[str, DataFrame], share: float = TOP_PRODUCT_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all items sold, with their counts.

    Counts come from a partial (map-side) aggregate per product, so each task
    ships at most one row per product it saw, and a best-seller is never
    funnelled through one task; the listed counts are exact, which is within
    any estimate's error.
    """
    fact = wh["fact_sales"]
    per_product = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    total = per_product.agg(F.sum("n")).scalar()
    top = per_product.filter(F.col("n") >= F.lit(share) * total)
    return (top.join(wh["dim_product"].select("product_key", "product_id"), "product_key")
            .select("product_id", F.col("n").cast("double").alias("items_estimate"))
            .orderBy(F.desc("items_estimate"), F.asc("product_id")))


def customer_cohorts(wh: dict[str, DataFrame]) -> DataFrame:
    """Monthly cohorts of first-time buyers and the share active in each later month.

    A person (``customer_unique_id``) belongs to the cohort of the month of
    their first purchase in the fact; ``months_after`` counts calendar months
    from it. ``persons`` is the number of the cohort's people who bought in
    that month and ``retention_pct`` their share of the cohort. The fact is
    reduced to distinct (person, month) pairs first, so a very active person
    never weighs on one task.
    """
    active = (wh["fact_sales"].select("customer_key", "date_key")
              .join(wh["dim_customer"].select("customer_key", "customer_unique_id"), "customer_key")
              .join(wh["dim_date"].select("date_key", "year", "month"), "date_key")
              .select("customer_unique_id",
                      (F.col("year") * 12 + F.col("month") - 1).alias("m"))
              .distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    counted = (active.join(first, "customer_unique_id")
               .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_after"))
               .agg(F.count(F.lit(1)).alias("persons")))
    sizes = counted.filter(F.col("months_after") == 0).select(
        "cohort", F.col("persons").alias("cohort_size"))
    return (counted.join(sizes, "cohort")
            .select(F.floor(F.col("cohort") / 12).cast("smallint").alias("cohort_year"),
                    (F.col("cohort") % 12 + 1).cast("tinyint").alias("cohort_month"),
                    F.col("months_after").cast("int").alias("months_after"),
                    "persons", "cohort_size",
                    exact_ratio(F.col("persons"), F.col("cohort_size"), 2, factor=100,
                                precision=5).alias("retention_pct"))
            .orderBy("cohort_year", "cohort_month", "months_after"))


def seller_delivery_sla(stg: dict[str, DataFrame]) -> DataFrame:
    """Per seller and month of the shipping limit: items handed to the carrier late.

    Counts staged items whose order has a parseable carrier hand-over time
    and whose shipping limit parses; ``late_items`` were handed over after
    the limit. Ids compare exactly.
    """
    handover = stg["purchases"].select(
        "order_id", parse_timestamp("order_delivered_carrier_date").alias("carrier_at"))
    items = (stg["order_items"]
             .select("order_id", "seller_id",
                     parse_timestamp("shipping_limit_date").alias("limit_at"))
             .join(handover, "order_id")
             .filter(F.col("carrier_at").isNotNull() & F.col("limit_at").isNotNull()))
    grouped = (items.groupBy("seller_id",
                             F.year("limit_at").cast("smallint").alias("year"),
                             F.month("limit_at").cast("tinyint").alias("month"))
               .agg(F.count(F.lit(1)).alias("items"),
                    F.count_if(F.col("carrier_at") > F.col("limit_at")).alias("late_items")))
    return grouped.select("seller_id", "year", "month", "items", "late_items",
                          exact_ratio(F.col("late_items"), F.col("items"), 2, factor=100,
                                      precision=5).alias("late_pct"))
