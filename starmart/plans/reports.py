"""Reports over the star schema.

Every report takes the warehouse (a dict of DataFrames in declared types)
and returns a DataFrame; nothing is collected to the driver. "Revenue"
always means ``sum(total_amount)``: price plus freight, every order status
included.

Plan notes:

* Reports aggregate the fact first and join dimension attributes to the
  (much smaller) aggregate where the grouping allows it.
* Windows without a partition key only ever run over aggregated rows whose
  number is bounded by the calendar (months) or by a top-k cut, never over
  the fact.
* Grand totals are windows over the grouped rows where the groups are few
  (payment types, statuses), or scalar subqueries (``DataFrame.scalar()``)
  over the grouped frame, whose shuffle Spark then reuses.
* Conformed state labels come from windows over small per-spelling tables,
  so the fact below a report is built once.
* Means and percentages are rounded half away from zero from the exact
  quotient (:mod:`starmart.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import exact_ratio, mean, money_ratio_pct
from starmart.functions.text import fold

# Labels of the delivery segments and of items without a payment.
ON_TIME, LATE_1_7, LATE_OVER_7 = "A l heure", "Retard 1-7j", "Retard > 7j"
NO_PAYMENT_LABEL = "non renseigne"

TOP_N = 10


def _count() -> F.Column:
    return F.count(F.lit(1))


def _fact_dates(wh: dict[str, DataFrame], *cols: str) -> DataFrame:
    dates = wh["dim_date"].select("date_key", *cols)
    return wh["fact_sales"].join(dates, "date_key")


def fact_totals(wh: dict[str, DataFrame]) -> DataFrame:
    """Number of fact rows and total revenue (null revenue over an empty fact)."""
    return wh["fact_sales"].agg(_count().alias("fact_rows"),
                                F.sum("total_amount").alias("revenue"))


def revenue_by_month(wh: dict[str, DataFrame]) -> DataFrame:
    """Distinct orders and revenue per purchase month, in time order."""
    return (_fact_dates(wh, "year", "month", "month_name")
            .groupBy("year", "month", "month_name")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("total_amount").alias("revenue"))
            .orderBy("year", "month"))


def top_categories(wh: dict[str, DataFrame], n: int = TOP_N) -> DataFrame:
    """The ``n`` English categories with the highest revenue.

    ``avg_item_price`` is the mean unit price (freight excluded). A tie at the
    cut goes to the smaller category name.
    """
    per_product = (wh["fact_sales"].groupBy("product_key")
                   .agg(_count().alias("items"), F.sum("total_amount").alias("revenue"),
                        F.sum("unit_price").alias("price_sum")))
    per_category = (per_product.join(wh["dim_product"].select("product_key", "category_en"),
                                     "product_key")
                    .groupBy("category_en")
                    .agg(F.sum("items").alias("items_sold"), F.sum("revenue").alias("revenue"),
                         F.sum("price_sum").alias("price_sum")))
    return (per_category
            .select("category_en", "items_sold", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                    mean(F.col("price_sum"), F.col("items_sold"), 2, scale=2,
                         precision=16).alias("avg_item_price"))
            .orderBy(F.desc("revenue"), F.asc("category_en"))
            .limit(n))


def label_in_place(df: DataFrame, value: str, weight: str, label: str) -> F.Column:
    """The conformed label of ``value`` computed over the rows of ``df`` itself.

    ``weight`` must already be the total per spelling (constant across a
    spelling's rows). For small aggregated tables only (one row per spelling
    or per pair of spellings): the window keeps the plan to one branch, so
    the fact below is computed once.
    """
    group = Window.partitionBy(fold(value)).orderBy(F.desc(weight), F.col(value).asc())
    return F.first(value).over(group).alias(label)


def _customer_state_rows(wh: dict[str, DataFrame]) -> DataFrame:
    """Fact aggregated per customer (one state each), with the raw state."""
    per_customer = (wh["fact_sales"].groupBy("customer_key")
                    .agg(_count().alias("items"),
                         F.sum("total_amount").alias("revenue"),
                         F.count("delivery_days").alias("delivered"),
                         F.sum("delivery_days").alias("delivery_days_sum"),
                         F.count_if(F.col("delivery_days").isNotNull()
                                    & (F.col("days_late") > 0)).alias("late")))
    return per_customer.join(wh["dim_customer"].select("customer_key", "state"), "customer_key")


def revenue_by_state(wh: dict[str, DataFrame]) -> DataFrame:
    """Revenue and distinct customers per customer state, largest revenue first.

    States are grouped ignoring case, accents and trailing spaces and named by
    their most frequent spelling among the fact rows. Customers are counted
    distinct per group: each customer-level row carries a share of one over
    the number of rows its key has in the same group (a window over tiny
    per-key groups), so the shares of a group sum to its distinct keys. The
    shares travel through the small per-spelling table with the other sums,
    and the fact below is built once.
    """
    rows = _customer_state_rows(wh)
    per_key_group = Window.partitionBy("customer_key", fold("state"))
    shared = rows.withColumn("_share", F.lit(1.0) / F.count(F.lit(1)).over(per_key_group))
    per_spelling = (shared.groupBy("state")
                    .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"),
                         F.sum("_share").alias("customers")))
    labelled = per_spelling.select(label_in_place(per_spelling, "state", "items", "label"),
                                   "revenue", "customers")
    return (labelled.groupBy(F.col("label").alias("state"))
            .agg(F.round(F.sum("customers")).cast("long").alias("customers"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("state")))


def delivery_by_state(wh: dict[str, DataFrame]) -> DataFrame:
    """Mean delivery days and late percentage per state over delivered items.

    Measures are summed per raw spelling first; the few spelling rows then
    take their conformed label from a window over that small table.
    """
    per_spelling = (_customer_state_rows(wh).groupBy("state")
                    .agg(F.sum("items").alias("items"), F.sum("delivered").alias("n"),
                         F.sum("delivery_days_sum").alias("dd"), F.sum("late").alias("late")))
    labelled = per_spelling.select(label_in_place(per_spelling, "state", "items", "label"),
                                   "n", "dd", "late")
    grouped = (labelled.groupBy(F.col("label").alias("state"))
               .agg(F.sum("n").alias("n"), F.sum("dd").alias("dd"), F.sum("late").alias("late"))
               .filter(F.col("n") > 0))
    return (grouped.select(
                "state",
                mean(F.col("dd"), F.col("n"), 1, precision=10).alias("avg_delivery_days"),
                exact_ratio(F.col("late"), F.col("n"), 2, factor=100,
                            precision=5).alias("late_pct"))
            .orderBy(F.desc("late_pct"), F.asc("state")))


def lateness_segment(days_late: F.Column) -> F.Column:
    """Delivery outcome bucket: on time (<= 0), 1-7 days late, more than 7."""
    return (F.when(days_late <= 0, ON_TIME)
            .when(days_late <= 7, LATE_1_7)
            .otherwise(LATE_OVER_7))


def review_by_lateness(wh: dict[str, DataFrame]) -> DataFrame:
    """Mean review score of items per delivery outcome (row order unspecified)."""
    rows = wh["fact_sales"].filter(F.col("review_score").isNotNull()
                                   & F.col("days_late").isNotNull())
    grouped = (rows.groupBy(lateness_segment(F.col("days_late")).alias("segment"))
               .agg(_count().alias("items"), F.sum("review_score").alias("score_sum")))
    return grouped.select("segment", "items",
                          mean(F.col("score_sum"), F.col("items"), 2,
                               precision=6).alias("avg_review"))


def payment_mix(wh: dict[str, DataFrame]) -> DataFrame:
    """Items, revenue and revenue share per dominant payment type, largest first.

    The grand total is summed over the grouped rows, one per payment type.
    """
    fact = wh["fact_sales"]
    per_key = (fact.groupBy("payment_key")
               .agg(_count().alias("items"), F.sum("total_amount").alias("revenue")))
    labelled = per_key.join(wh["dim_payment_type"], "payment_key", "left").select(
        F.when(F.col("payment_key").isNull(), F.lit(NO_PAYMENT_LABEL))
        .otherwise(F.col("payment_type")).alias("payment_type"), "items", "revenue")
    grouped = labelled.groupBy("payment_type").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    # One row per payment type: the grand total is a window over those few rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return (grouped.select("payment_type", "items", "revenue",
                           money_ratio_pct(F.col("revenue"), total, precision=5).alias("share_pct"))
            .orderBy(F.desc("revenue"), F.asc("payment_type")))


def seller_revenue(wh: dict[str, DataFrame]) -> DataFrame:
    """Revenue per seller with its id and state."""
    per_key = wh["fact_sales"].groupBy("seller_key").agg(F.sum("total_amount").alias("revenue"))
    return per_key.join(wh["dim_seller"].select("seller_key", "seller_id", "state"), "seller_key")


def _top_sellers_ordered(wh: dict[str, DataFrame], n: int) -> DataFrame:
    return (seller_revenue(wh)
            .orderBy(F.desc("revenue"), F.asc("seller_id"))
            .limit(n))


def _seller_revenue_total(wh: dict[str, DataFrame]) -> F.Column:
    """Whole-fact revenue as a scalar subquery over the per-seller aggregate.

    Summing the per-seller rows lets Spark reuse the shuffle of the main
    per-seller aggregate instead of scanning the fact again.
    """
    per_key = wh["fact_sales"].groupBy("seller_key").agg(F.sum("total_amount").alias("revenue"))
    return per_key.agg(F.sum("revenue")).scalar()


def top_sellers(wh: dict[str, DataFrame], n: int = TOP_N) -> DataFrame:
    """The ``n`` sellers with the highest revenue and their revenue rank.

    Ties share a rank and leave a gap. Every seller ranked above a top-n row
    is itself in the top n, so ranking after the cut gives the global ranks.
    """
    top = _top_sellers_ordered(wh, n)
    w = Window.orderBy(F.desc("revenue"))
    return (top.select("seller_id", "state", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                       F.rank().over(w).cast("int").alias("rank"))
            .orderBy(F.desc("revenue"), F.asc("seller_id")))


def seller_cumulative_share(wh: dict[str, DataFrame], n: int = TOP_N) -> DataFrame:
    """Top ``n`` sellers with their running share of the whole fact's revenue."""
    top = _top_sellers_ordered(wh, n)
    total = _seller_revenue_total(wh)
    running = Window.orderBy(F.desc("revenue"), F.asc("seller_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (top.select(
                "seller_id", "state", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("rank"),
                money_ratio_pct(F.sum("revenue").over(running), total,
                                precision=5).alias("cumulative_share_pct"))
            .orderBy(F.desc("revenue"), F.asc("seller_id")))


def monthly_revenue(wh: dict[str, DataFrame]) -> DataFrame:
    """Revenue per (year, month) holding fact rows."""
    return (_fact_dates(wh, "year", "month").groupBy("year", "month")
            .agg(F.sum("total_amount").alias("revenue")))


def monthly_growth(wh: dict[str, DataFrame]) -> DataFrame:
    """Monthly revenue, year-to-date total and growth over the previous month present.

    The running total restarts each year; growth compares with the nearest
    earlier month present, across year ends and gaps, and is null on the
    first row or after a zero.
    """
    months = monthly_revenue(wh)
    ytd = Window.partitionBy("year").orderBy("month")
    previous = F.lag("revenue").over(Window.orderBy("year", "month"))
    return (months.select(
                "year", "month", "revenue",
                F.sum("revenue").over(ytd).alias("revenue_ytd"),
                exact_ratio(F.col("revenue") - previous, previous, 2, num_scale=2,
                            den_scale=2, factor=100).alias("growth_pct"))
            .orderBy("year", "month"))


def year_over_year(wh: dict[str, DataFrame]) -> DataFrame:
    """Each month's revenue as a multiple of the same month a year earlier.

    The earlier month is matched by calendar (a join on year - 1), so gaps
    in the series do not shift it.
    """
    months = monthly_revenue(wh)
    earlier = months.select((F.col("year") + 1).cast("smallint").alias("year"), "month",
                            F.col("revenue").alias("prev_year_revenue"))
    return (months.join(earlier, ["year", "month"], "left")
            .select("year", "month", "revenue", "prev_year_revenue",
                    exact_ratio(F.col("revenue"), F.col("prev_year_revenue"), 2,
                                num_scale=2, den_scale=2).alias("yoy_ratio"))
            .orderBy("year", "month"))


def order_trend(wh: dict[str, DataFrame], min_orders: int = 10) -> DataFrame:
    """Month-to-month change in orders after dropping months below ``min_orders``."""
    months = revenue_by_month(wh).filter(F.col("orders") >= min_orders)
    previous = F.lag("orders").over(Window.orderBy("year", "month"))
    return (months.select("year", "month", "orders",
                          exact_ratio(F.col("orders") - previous, previous, 2,
                                      factor=100).alias("order_change_pct"))
            .orderBy("year", "month"))


def warehouse_row_counts(wh: dict[str, DataFrame]) -> DataFrame:
    """Number of rows of each warehouse table."""
    parts = [df.agg(_count().alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in wh.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_by_day(wh: dict[str, DataFrame]) -> DataFrame:
    """Orders, items and revenue per purchase day (days without sales absent)."""
    per_day = (wh["fact_sales"].groupBy("date_key")
               .agg(F.count_distinct("order_id").alias("orders"), _count().alias("items"),
                    F.sum("total_amount").alias("revenue")))
    return (per_day.join(wh["dim_date"].select("date_key", "full_date", "is_weekend"), "date_key")
            .select("full_date", "is_weekend", "orders", "items", "revenue")
            .orderBy("full_date"))


def revenue_by_weekday(wh: dict[str, DataFrame]) -> DataFrame:
    """Orders, items and revenue by day of the week (Sunday 1 .. Saturday 7)."""
    return (_fact_dates(wh, "day_of_week", "day_name")
            .groupBy("day_of_week", "day_name")
            .agg(F.count_distinct("order_id").alias("orders"), _count().alias("items"),
                 F.sum("total_amount").alias("revenue"))
            .orderBy("day_of_week"))


def revenue_by_quarter(wh: dict[str, DataFrame]) -> DataFrame:
    """Orders and revenue per quarter with the quarter's share of its year."""
    quarters = (_fact_dates(wh, "year", "quarter").groupBy("year", "quarter")
                .agg(F.count_distinct("order_id").alias("orders"),
                     F.sum("total_amount").alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return (quarters.select("year", "quarter", "orders", "revenue",
                            money_ratio_pct(F.col("revenue"), year_total,
                                            precision=5).alias("year_share_pct"))
            .orderBy("year", "quarter"))


def category_month_revenue(wh: dict[str, DataFrame]) -> DataFrame:
    """Items, distinct orders and revenue per English category and month."""
    fact = wh["fact_sales"].join(wh["dim_product"].select("product_key", "category_en"),
                                 "product_key")
    fact = fact.join(wh["dim_date"].select("date_key", "year", "month"), "date_key")
    return (fact.groupBy("category_en", "year", "month")
            .agg(_count().alias("items"), F.count_distinct("order_id").alias("orders"),
                 F.sum("total_amount").alias("revenue"))
            .orderBy("category_en", "year", "month"))


def freight_by_category(wh: dict[str, DataFrame]) -> DataFrame:
    """Freight per English category and its share of what customers paid."""
    per_product = (wh["fact_sales"].groupBy("product_key")
                   .agg(_count().alias("items"), F.sum("freight").alias("freight"),
                        F.sum("total_amount").alias("revenue")))
    grouped = (per_product.join(wh["dim_product"].select("product_key", "category_en"),
                                "product_key")
               .groupBy("category_en")
               .agg(F.sum("items").alias("items"),
                    F.sum("freight").cast("decimal(22,2)").alias("freight"),
                    F.sum("revenue").cast("decimal(22,2)").alias("revenue")))
    return (grouped.select("category_en", "items", "freight", "revenue",
                           money_ratio_pct(F.col("freight"), F.col("revenue")).alias("freight_pct"))
            .orderBy(F.desc("revenue"), F.asc("category_en")))


def seller_scorecard(wh: dict[str, DataFrame]) -> DataFrame:
    """Per seller: items, orders, revenue, delivery time, late rate and mean review."""
    per_seller = (wh["fact_sales"].groupBy("seller_key")
                  .agg(_count().alias("items"), F.count_distinct("order_id").alias("orders"),
                       F.sum("total_amount").alias("revenue"),
                       F.count("delivery_days").alias("n_dd"),
                       F.sum("delivery_days").alias("sum_dd"),
                       F.count_if(F.col("delivery_days").isNotNull()
                                  & (F.col("days_late") > 0)).alias("late"),
                       F.count("review_score").alias("n_rev"),
                       F.sum("review_score").alias("sum_rev")))
    joined = per_seller.join(wh["dim_seller"].select("seller_key", "seller_id", "state"),
                             "seller_key")
    return joined.select(
        "seller_id", "state", "items", "orders", "revenue",
        mean(F.col("sum_dd"), F.col("n_dd"), 1, precision=10).alias("avg_delivery_days"),
        exact_ratio(F.col("late"), F.col("n_dd"), 2, factor=100, precision=5).alias("late_pct"),
        mean(F.col("sum_rev"), F.col("n_rev"), 2, precision=6).alias("avg_review"))


def state_flow(wh: dict[str, DataFrame]) -> DataFrame:
    """Items, revenue and mean delivery days per (seller state, customer state).

    The fact is reduced to (seller, customer) key pairs, then to pairs of raw
    state spellings (a table of at most spellings x spellings rows); seller
    and customer labels come from windows over that small table.
    """
    fact = wh["fact_sales"]
    per_pair_keys = (fact.groupBy("seller_key", "customer_key")
                     .agg(_count().alias("items"), F.sum("total_amount").alias("revenue"),
                          F.count("delivery_days").alias("n_dd"),
                          F.sum("delivery_days").alias("sum_dd")))
    sellers = wh["dim_seller"].select("seller_key", F.col("state").alias("seller_raw"))
    customers = wh["dim_customer"].select("customer_key", F.col("state").alias("customer_raw"))
    per_raw = (per_pair_keys.join(sellers, "seller_key").join(customers, "customer_key")
               .groupBy("seller_raw", "customer_raw")
               .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"),
                    F.sum("n_dd").alias("n_dd"), F.sum("sum_dd").alias("sum_dd")))
    weighted = per_raw.select(
        "*", F.sum("items").over(Window.partitionBy("seller_raw")).alias("_s_items"),
        F.sum("items").over(Window.partitionBy("customer_raw")).alias("_c_items"))
    labelled = weighted.select(
        label_in_place(weighted, "seller_raw", "_s_items", "seller_state"),
        label_in_place(weighted, "customer_raw", "_c_items", "customer_state"),
        "items", "revenue", "n_dd", "sum_dd")
    grouped = (labelled.groupBy("seller_state", "customer_state")
               .agg(F.sum("items").alias("items"),
                    F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                    F.sum("n_dd").alias("n_dd"), F.sum("sum_dd").alias("sum_dd")))
    return grouped.select("seller_state", "customer_state", "items", "revenue",
                          mean(F.col("sum_dd"), F.col("n_dd"), 1,
                               precision=10).alias("avg_delivery_days"))


def order_summary(wh: dict[str, DataFrame]) -> DataFrame:
    """One row per order: items, revenue, freight, payment type, review, delivery."""
    per_order = (wh["fact_sales"]
                 .groupBy("order_id")
                 .agg(F.first("customer_key").alias("customer_key"),
                      F.first("date_key").alias("date_key"),
                      _count().alias("items"),
                      F.sum("total_amount").alias("revenue"),
                      F.sum("freight").alias("freight"),
                      F.first("payment_key").alias("payment_key"),
                      F.first("review_score").alias("review_score"),
                      F.first("delivery_days").alias("delivery_days"),
                      F.first("days_late").alias("days_late")))
    return (per_order.join(wh["dim_payment_type"], "payment_key", "left")
            .select("order_id", "customer_key", "date_key", "items", "revenue", "freight",
                    "payment_type", "review_score", "delivery_days", "days_late"))


def repeat_buyers(wh: dict[str, DataFrame]) -> DataFrame:
    """People by number of distinct orders, with their revenue.

    People are counted by ``customer_unique_id``. The fact is first reduced
    to one row per (order, customer key), then to people; orders are counted
    distinct, so an id listed twice in the dimension cannot double them.
    """
    per_order = (wh["fact_sales"].groupBy("order_id", "customer_key")
                 .agg(F.sum("total_amount").alias("revenue")))
    people = (per_order.join(wh["dim_customer"].select("customer_key", "customer_unique_id"),
                             "customer_key")
              .groupBy("customer_unique_id")
              .agg(F.count_distinct("order_id").alias("n"), F.sum("revenue").alias("revenue")))
    return (people.groupBy(F.col("n").alias("orders_per_person"))
            .agg(_count().alias("persons"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .orderBy("orders_per_person"))


def late_order_followup(wh: dict[str, DataFrame], min_days_late: int = 7,
                        max_review: int = 2) -> DataFrame:
    """Orders delivered more than a week late whose best review is 1 or 2."""
    rows = wh["fact_sales"].filter((F.col("days_late") > min_days_late)
                                   & (F.col("review_score") <= max_review))
    per_order = (rows.groupBy("order_id", "customer_key", "days_late", "review_score")
                 .agg(_count().alias("items"), F.sum("total_amount").alias("revenue")))
    return (per_order.join(wh["dim_customer"].select("customer_key", "customer_unique_id", "state"),
                           "customer_key")
            .select("order_id", "customer_unique_id", "state", "days_late", "review_score",
                    "items", "revenue")
            .orderBy(F.desc("days_late"), F.asc("order_id")))


def orders_by_status(purchases: DataFrame) -> DataFrame:
    """Orders and share per conformed status; null statuses form their own group.

    Orders are counted per raw spelling first; the spelling rows take their
    label from a window over that small table.
    """
    counts = purchases.groupBy("order_status").agg(_count().alias("_weight"))
    labelled = counts.select(label_in_place(counts, "order_status", "_weight", "status"),
                             "_weight")
    grouped = labelled.groupBy("status").agg(F.sum("_weight").alias("orders"))
    # One row per status group: the grand total is a window over those rows.
    total = F.sum("orders").over(Window.partitionBy())
    return (grouped.select("status", "orders",
                           exact_ratio(F.col("orders"), total, 2, factor=100,
                                       precision=5).alias("share_pct"))
            .orderBy(F.desc("orders"), F.asc("status")))


def category_review_drivers(wh: dict[str, DataFrame]) -> DataFrame:
    """Mean review per English category, for items delivered on time and late.

    Over fact rows with a review score and a lateness value; ``delivery`` is
    ``on_time`` for ``days_late <= 0``, else ``late``. The fact is aggregated
    per product first and joined to the product dimension afterwards.
    """
    rows = wh["fact_sales"].filter(F.col("review_score").isNotNull()
                                   & F.col("days_late").isNotNull())
    outcome = F.when(F.col("days_late") <= 0, "on_time").otherwise("late")
    per_product = (rows.groupBy("product_key", outcome.alias("delivery"))
                   .agg(_count().alias("items"), F.sum("review_score").alias("score_sum")))
    grouped = (per_product.join(wh["dim_product"].select("product_key", "category_en"),
                                "product_key")
               .groupBy("category_en", "delivery")
               .agg(F.sum("items").alias("items"), F.sum("score_sum").alias("score_sum")))
    return (grouped.select("category_en", "delivery", "items",
                           mean(F.col("score_sum"), F.col("items"), 2,
                                precision=6).alias("avg_review"))
            .orderBy("category_en", "delivery"))
