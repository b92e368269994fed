"""Geography, address history and estimates against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from starmart.plans import jobs
from starmart.plans import reference_sql as R
from tests.frames import assert_same_rows, duckdb_rows, normalize

EXACT = {
    "zip_geolocation": R.ZIP_GEOLOCATION_SQL,
    "delivery_by_distance": R.DELIVERY_BY_DISTANCE_SQL,
    "customer_address_history": R.CUSTOMER_ADDRESS_HISTORY_SQL,
    "approx_top_products": R.APPROX_TOP_PRODUCTS_SQL,
    "approx_delivery_quantiles": R.EXACT_DELIVERY_QUANTILES_SQL,
    "customer_cohorts": R.CUSTOMER_COHORTS_SQL,
    "seller_delivery_sla": R.SELLER_DELIVERY_SLA_SQL,
}


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same_rows(df, duckdb_rows(EXACT[name], root), rel=1e-9)


def test_distinct_buyer_estimates_within_five_percent(spark, sf_medium):
    got = normalize(jobs.approx_distinct_buyers_by_month_job(spark, sf_medium).collect())
    cols, rows = duckdb_rows(R.EXACT_DISTINCT_BUYERS_BY_MONTH_SQL, sf_medium)
    want = normalize(rows)
    assert [(y, m) for y, m, _ in got] == [(y, m) for y, m, _ in want]
    for (_, _, est), (_, _, exact) in zip(got, want):
        assert abs(est - exact) <= 0.05 * exact
