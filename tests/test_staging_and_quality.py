"""Cleaning, dimensions, fact and quality jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from starmart.plans import jobs
from starmart.plans import reference_sql as R
from tests.frames import assert_same_rows, duckdb_rows

CASES = {
    "clean_city_names": R.CLEAN_CITY_NAMES_SQL,
    "clean_blank_to_null": R.CLEAN_BLANK_TO_NULL_SQL,
    "clean_fill_labels": R.CLEAN_FILL_LABELS_SQL,
    "clean_parse_ints": R.CLEAN_PARSE_INTS_SQL,
    "clean_parse_timestamps": R.CLEAN_PARSE_TIMESTAMPS_SQL,
    "collated_lookup": R.COLLATED_LOOKUP_SQL,
    "surrogate_keys": R.SURROGATE_KEYS_SQL,
    "dim_date": R.DIM_DATE_SQL,
    "dim_customer": R.DIM_CUSTOMER_SQL,
    "dim_seller": R.DIM_SELLER_SQL,
    "dim_product": R.DIM_PRODUCT_SQL,
    "dim_order_status": R.DIM_ORDER_STATUS_SQL,
    "dim_payment_type": R.DIM_PAYMENT_TYPE_SQL,
    "dominant_payment": R.DOMINANT_PAYMENT_SQL,
    "best_review": R.BEST_REVIEW_SQL,
    "delivery_metrics": R.DELIVERY_METRICS_SQL,
    "lookup_keys": R.LOOKUP_KEYS_SQL,
    "fact_sales": R.FACT_SALES_SQL,
    "fact_drop_report": R.FACT_DROP_REPORT_SQL,
    "dq_row_counts": R.DQ_ROW_COUNTS_SQL,
    "dq_duplicate_customers": R.DQ_DUPLICATE_CUSTOMERS_SQL,
    "dq_duplicate_products": R.DQ_DUPLICATE_PRODUCTS_SQL,
    "dq_duplicate_items": R.DQ_DUPLICATE_ITEMS_SQL,
    "dq_missing_values": R.DQ_MISSING_VALUES_SQL,
    "dq_orphans": R.DQ_ORPHANS_SQL,
    "dq_invalid_amounts": R.DQ_INVALID_AMOUNTS_SQL,
    "staging_profile": R.STAGING_PROFILE_SQL,
    "dq_quality_gate": R.DQ_QUALITY_GATE_SQL,
    "orders_by_status": R.ORDERS_BY_STATUS_SQL,
    "check_unique_keys": R.CHECK_UNIQUE_KEYS_SQL,
    "check_foreign_keys": R.CHECK_FOREIGN_KEYS_SQL,
    "check_column_contract": R.CHECK_COLUMN_CONTRACT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_dir, name):
    # The copy with odd rows (nulls, repeats, repeated keys) exercises the checks.
    root = f"{data_dir}/odd"
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same_rows(df, duckdb_rows(CASES[name], root))
