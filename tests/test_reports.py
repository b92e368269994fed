"""Reports and warehouse jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from starmart.plans import jobs
from starmart.plans import reference_sql as R
from tests.frames import assert_same_rows, duckdb_rows

ORDERED = {"revenue_by_month", "top_categories", "revenue_by_state", "delivery_by_state",
           "payment_mix", "top_sellers", "monthly_growth", "seller_cumulative_share",
           "year_over_year", "order_trend", "revenue_by_day", "revenue_by_weekday",
           "revenue_by_quarter", "repeat_buyers", "category_review_drivers"}

CASES = {
    "fact_totals": R.FACT_TOTALS_SQL,
    "revenue_by_month": R.REVENUE_BY_MONTH_SQL,
    "top_categories": R.TOP_CATEGORIES_SQL,
    "revenue_by_state": R.REVENUE_BY_STATE_SQL,
    "delivery_by_state": R.DELIVERY_BY_STATE_SQL,
    "review_by_lateness": R.REVIEW_BY_LATENESS_SQL,
    "payment_mix": R.PAYMENT_MIX_SQL,
    "top_sellers": R.TOP_SELLERS_SQL,
    "monthly_growth": R.MONTHLY_GROWTH_SQL,
    "seller_cumulative_share": R.SELLER_CUMULATIVE_SHARE_SQL,
    "year_over_year": R.YEAR_OVER_YEAR_SQL,
    "order_trend": R.ORDER_TREND_SQL,
    "warehouse_row_counts": R.WAREHOUSE_ROW_COUNTS_SQL,
    "revenue_by_day": R.REVENUE_BY_DAY_SQL,
    "revenue_by_weekday": R.REVENUE_BY_WEEKDAY_SQL,
    "revenue_by_quarter": R.REVENUE_BY_QUARTER_SQL,
    "category_month_revenue": R.CATEGORY_MONTH_REVENUE_SQL,
    "freight_by_category": R.FREIGHT_BY_CATEGORY_SQL,
    "seller_scorecard": R.SELLER_SCORECARD_SQL,
    "state_flow": R.STATE_FLOW_SQL,
    "order_summary": R.ORDER_SUMMARY_SQL,
    "repeat_buyers": R.REPEAT_BUYERS_SQL,
    "late_order_followup": R.LATE_ORDER_FOLLOWUP_SQL,
    "category_review_drivers": R.CATEGORY_REVIEW_DRIVERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference(spark, data_dir, name, folder):
    # The odd copy holds nulls, repeated rows and ids with conflicting rows.
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same_rows(df, duckdb_rows(CASES[name], root), ordered=name in ORDERED)
