"""Read-only jobs: each reads the staging tables under ``root`` and returns one result.

A job builds whatever it needs lazily (staging, cleaning, the warehouse) and
returns a DataFrame; Spark plans the whole chain as one query. Jobs that
only aggregate the fact build it without ``sales_key``, which no report
reads, and so skip the range shuffle that numbers the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_rounded_int
from starmart.operators.conform import collated_lookup
from starmart.operators.keys import with_dense_key
from starmart.plans import reports
from starmart.plans.analytics import (
    approx_delivery_quantiles, approx_distinct_buyers_by_month, approx_top_products,
    customer_address_history, customer_cohorts, delivery_by_distance, seller_delivery_sla,
    zip_geolocation)
from starmart.plans.comments import review_terms
from starmart.plans.dimensions import (
    category_labels, dim_order_status, fill_category_labels, payment_type_labels)
from starmart.plans.fact import (
    ORDER_VALUES,
    best_review, delivery_metrics, dominant_payment, fact_drop_report, lookup_keys,
    parse_order_times)
from starmart.plans.orders import order_backlog
from starmart.plans.quality import (
    check_column_contract, check_foreign_keys, check_unique_keys, dq_duplicate_customers,
    dq_duplicate_items, dq_duplicate_products, dq_invalid_amounts, dq_missing_values,
    dq_orphans, dq_row_counts, quality_gate, staging_profile)
from starmart.plans.sellers import fact_seller_version, seller_history, seller_state_mismatch
from starmart.plans.staging import clean_blank_to_null, clean_city_names, clean_staging
from starmart.plans.summaries import category_demand_forecast, customer_rfm, payment_reconciliation
from starmart.plans.warehouse import build_warehouse, build_warehouse_raw
from starmart.sources.tables import read_staging


def staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw staging tables under ``root``."""
    return read_staging(spark, root)


def cleaned_staging(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Staging tables under ``root`` after the cleaning rules."""
    return clean_staging(read_staging(spark, root))


def warehouse(spark: SparkSession, root: str, *, number_fact: bool = True) -> dict[str, DataFrame]:
    """The star schema built from the staging tables under ``root``."""
    return build_warehouse(cleaned_staging(spark, root), number_fact=number_fact)


def reporting_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star schema for reports: no ``sales_key``, and ids as keys of customers, products and sellers."""
    return sales_warehouse(spark, root, *ORDER_VALUES)


def sales_warehouse(spark: SparkSession, root: str, *order_values: str) -> dict[str, DataFrame]:
    """As :func:`reporting_warehouse`, with only the named ones of the fact's ``ORDER_VALUES``."""
    return build_warehouse(cleaned_staging(spark, root), number_fact=False, order_values=order_values,
                           surrogate_keys=())


def fact_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_totals(sales_warehouse(spark, root))


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_month(sales_warehouse(spark, root))


def top_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories(sales_warehouse(spark, root))


def revenue_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_state(sales_warehouse(spark, root))


def delivery_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_by_state(sales_warehouse(spark, root))


def review_by_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_by_lateness(sales_warehouse(spark, root, "review_score"))


def payment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix(sales_warehouse(spark, root, "payment_key"))


def top_sellers_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_sellers(sales_warehouse(spark, root))


def monthly_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_growth(sales_warehouse(spark, root))


def seller_cumulative_share_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_cumulative_share(sales_warehouse(spark, root))


def year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_over_year(sales_warehouse(spark, root))


def order_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_trend(sales_warehouse(spark, root))


def warehouse_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.warehouse_row_counts(sales_warehouse(spark, root))


def revenue_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_day(sales_warehouse(spark, root))


def revenue_by_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_weekday(sales_warehouse(spark, root))


def revenue_by_quarter_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_quarter(sales_warehouse(spark, root))


def category_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_month_revenue(sales_warehouse(spark, root))


def freight_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.freight_by_category(sales_warehouse(spark, root))


def seller_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_scorecard(sales_warehouse(spark, root, "review_score"))


def state_flow_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.state_flow(sales_warehouse(spark, root))


def order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_summary(build_warehouse(
        cleaned_staging(spark, root), number_fact=False, order_values=("payment_key", "review_score"),
        surrogate_keys=("customer_key",)))


def repeat_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_buyers(sales_warehouse(spark, root))


def late_order_followup_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_order_followup(sales_warehouse(spark, root, "payment_key", "review_score"))


# ---------------------------------------------------------------- staging

def clean_city_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Buyers with cities trimmed of spaces and lower-cased (every row kept)."""
    return clean_city_names(staging(spark, root)["buyers"])


def clean_blank_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Products with empty or spaces-only categories turned into null."""
    return clean_blank_to_null(staging(spark, root)["products"])


def clean_fill_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Per product, Portuguese and English category labels with sentinels."""
    stg = cleaned_staging(spark, root)
    products = stg["products"]
    labelled = fill_category_labels(products, category_labels(products, stg["category_translation"]))
    return labelled.select("product_id", "category_pt", "category_en")


def clean_parse_ints_job(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the five text measures parsed to integers."""
    products = staging(spark, root)["products"]
    return products.select(
        "product_id",
        parse_rounded_int("product_photos_qty").alias("photo_count"),
        parse_rounded_int("product_weight_g").alias("weight_g"),
        parse_rounded_int("product_length_cm").alias("length_cm"),
        parse_rounded_int("product_height_cm").alias("height_cm"),
        parse_rounded_int("product_width_cm").alias("width_cm"))


def clean_parse_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the five order dates parsed to zone-less timestamps."""
    return parse_order_times(staging(spark, root)["purchases"])


def collated_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the status dimension row its status matches under the collation."""
    purchases = staging(spark, root)["purchases"]
    dim = dim_order_status(purchases).select(
        F.col("status_key").cast("int").alias("status_key"), "status")
    return (collated_lookup(purchases, "order_status", dim, "status")
            .select("order_id", "order_status", "status_key", "status"))


def surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys for the distinct non-null customer ids, in binary id order."""
    ids = staging(spark, root)["buyers"].select("customer_id").filter(
        F.col("customer_id").isNotNull()).distinct()
    return with_dense_key(ids, ["customer_id"], "customer_key").select(
        "customer_id", "customer_key")


# ---------------------------------------------------------------- dimensions and fact

def _dim_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    return warehouse(spark, root, number_fact=False)[name]


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    return _dim_job(spark, root, "dim_date")


def dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return _dim_job(spark, root, "dim_customer")


def dim_seller_job(spark: SparkSession, root: str) -> DataFrame:
    return _dim_job(spark, root, "dim_seller")


def dim_product_job(spark: SparkSession, root: str) -> DataFrame:
    return _dim_job(spark, root, "dim_product")


def dim_order_status_job(spark: SparkSession, root: str) -> DataFrame:
    return _dim_job(spark, root, "dim_order_status")


def dim_payment_type_job(spark: SparkSession, root: str) -> DataFrame:
    return _dim_job(spark, root, "dim_payment_type")


def dominant_payment_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order, the payment type carrying the largest summed value."""
    payments = staging(spark, root)["order_payments"]
    return dominant_payment(payments, payment_type_labels(payments))


def best_review_job(spark: SparkSession, root: str) -> DataFrame:
    return best_review(staging(spark, root)["order_reviews"])


def delivery_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_metrics(staging(spark, root)["purchases"])


def lookup_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Order items with customer, product and seller surrogate keys."""
    stg = cleaned_staging(spark, root)
    wh = build_warehouse(stg, number_fact=False)
    out = lookup_keys(stg["order_items"], stg["purchases"], wh["dim_customer"],
                      wh["dim_product"], wh["dim_seller"])
    return out


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """The item-grain sales fact with its surrogate key, in declared types."""
    return warehouse(spark, root)["fact_sales"]


def fact_drop_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged items per outcome: kept, or the first reason they were left out."""
    stg = cleaned_staging(spark, root)
    return fact_drop_report(stg, build_warehouse_raw(stg, number_fact=False))


# ---------------------------------------------------------------- quality

def dq_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_row_counts(staging(spark, root))


def dq_duplicate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_duplicate_customers(staging(spark, root))


def dq_duplicate_products_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_duplicate_products(staging(spark, root))


def dq_duplicate_items_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_duplicate_items(staging(spark, root))


def dq_missing_values_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_missing_values(staging(spark, root))


def dq_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_orphans(staging(spark, root))


def dq_invalid_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_invalid_amounts(staging(spark, root))


def staging_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return staging_profile(staging(spark, root))


def dq_quality_gate_job(spark: SparkSession, root: str) -> DataFrame:
    """Each staged item with the quality rules it fails."""
    return quality_gate(staging(spark, root)).select(
        "order_id", "order_item_id", "failed_rules", "passed")


def check_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique_keys(warehouse(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(warehouse(spark, root, number_fact=False))


def check_column_contract_job(spark: SparkSession, root: str) -> DataFrame:
    return check_column_contract(build_warehouse_raw(cleaned_staging(spark, root)))


def orders_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their share per conformed status (null statuses grouped apart)."""
    return reports.orders_by_status(staging(spark, root)["purchases"])


# ---------------------------------------------------------------- analytics

def _geolocation(spark: SparkSession, root: str) -> DataFrame:
    return read_staging(spark, root, ["geolocation"])["geolocation"]


def zip_geolocation_job(spark: SparkSession, root: str) -> DataFrame:
    """One location per zip prefix from its in-country observations."""
    return zip_geolocation(_geolocation(spark, root))


def delivery_by_distance_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time and late rate of items by seller-customer distance band."""
    return delivery_by_distance(sales_warehouse(spark, root),
                                zip_geolocation(_geolocation(spark, root)))


def customer_address_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 address history per person from their successive customer ids."""
    stg = cleaned_staging(spark, root)
    return customer_address_history(stg["buyers"], stg["purchases"])


def approx_distinct_buyers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers_by_month(sales_warehouse(spark, root))


def approx_delivery_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_delivery_quantiles(sales_warehouse(spark, root))


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_products(sales_warehouse(spark, root))


def customer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly buyer cohorts and their share buying again in later months."""
    return customer_cohorts(sales_warehouse(spark, root))


def seller_delivery_sla_job(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and month, items handed to the carrier after the shipping limit."""
    return seller_delivery_sla(staging(spark, root))


def category_review_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean review per English category for on-time and late deliveries."""
    return reports.category_review_drivers(sales_warehouse(spark, root, "review_score"))


# ---------------------------------------------------------------- sellers over time

def _history(spark: SparkSession, root: str) -> DataFrame:
    tables = read_staging(spark, root, ["sellers", "seller_changes"])
    return seller_history(tables["sellers"], tables["seller_changes"])


def fact_seller_version_job(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the seller's address version at the time of purchase."""
    wh = build_warehouse_raw(cleaned_staging(spark, root), number_fact=False, order_values=("purchased_at",),
                             surrogate_keys=())
    return fact_seller_version(wh["fact_sales"].withColumnRenamed("seller_key", "seller_id"), _history(spark, root))


def seller_state_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Sellers whose stored state disagrees with the state of their zip prefix."""
    return seller_state_mismatch(_history(spark, root), _geolocation(spark, root))


# ---------------------------------------------------------------- summaries

def customer_rfm_job(spark: SparkSession, root: str) -> DataFrame:
    """Every person who bought, scored by recency, frequency and revenue."""
    return customer_rfm(sales_warehouse(spark, root))


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments differ from what their items cost."""
    stg = staging(spark, root)
    return payment_reconciliation(stg["order_items"], stg["order_payments"])


def category_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Items each category is expected to sell per week over eight weeks."""
    return category_demand_forecast(sales_warehouse(spark, root))


# ---------------------------------------------------------------- follow-up

def order_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Open orders per day, by the step they wait for, and those past their promised date."""
    return order_backlog(read_staging(spark, root, ["purchases"])["purchases"])


def review_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of the review comments with the share of low scores."""
    return review_terms(read_staging(spark, root, ["order_reviews"])["order_reviews"])
