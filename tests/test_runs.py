"""Self-contained runs of the writing jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from starmart.plans import reference_sql as R
from starmart.plans import runs
from tests.frames import assert_same_rows, duckdb_rows

CASES = {
    "staging_clean_run": R.STAGING_CLEAN_SQL,
    "quality_gate_run": R.DQ_QUALITY_GATE_SQL,
    "full_refresh_run": R.WAREHOUSE_FULL_REFRESH_SQL,
    "roundtrip_run": R.WAREHOUSE_ROUNDTRIP_SQL,
    "report_refresh_run": R.REPORT_REFRESH_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_run_matches_reference(spark, sf_medium, name):
    df = getattr(runs, name)(spark, sf_medium)
    assert_same_rows(df, duckdb_rows(CASES[name], sf_medium))
