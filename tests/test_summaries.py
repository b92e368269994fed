"""The sales cube, customer scores, payment reconciliation and demand forecast."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.ranks import rank_score
from starmart.plans import jobs, runs
from starmart.plans import reference_sql as R
from starmart.plans.summaries import category_demand_forecast, payment_reconciliation
from starmart.sources.schemas import STAGING_SCHEMAS
from tests.frames import assert_same_rows, duckdb_rows

CASES = {
    "sales_cube": (runs.sales_cube_run, R.SALES_CUBE_SQL),
    "customer_rfm": (jobs.customer_rfm_job, R.CUSTOMER_RFM_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation_job, R.PAYMENT_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_dir}/{folder}"), duckdb_rows(sql, f"{data_dir}/{folder}"))


def test_rank_scores_match_brute_force(spark):
    rnd = random.Random(2)
    for values in ([rnd.randint(0, 40) for _ in range(500)], [7] * 20, [1, 2, 3], [0] * 97 + [1, 2, 3]):
        rows = spark.createDataFrame([(v,) for v in values], "v int").repartition(4)
        got = {r["v"]: r["s"] for r in rows.select("v", rank_score(rows, "v").alias("s")).collect()}
        assert got == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}


def test_reconciliation_of_made_up_orders(spark):
    def item(order, n, price, freight):
        return order, n, "p", "s", "", _money(price), _money(freight)

    def payment(order, n, value):
        return order, n, "voucher", 1, _money(value)

    items = spark.createDataFrame([item("even", 1, "5", "1"), item("even", 2, "4", "0"), item("under", 1, "5", "-1"),
                                   item("unpaid", 1, "3", "0"), item("free", 1, "0", "0")], STAGING_SCHEMAS["order_items"])
    payments = spark.createDataFrame([payment("even", 1, "5"), payment("even", 2, "5"), payment("under", 1, "3.99"),
                                      payment("under", 1, "3.99"), payment("lost", 1, "2")], STAGING_SCHEMAS["order_payments"])
    got = {r["order_id"]: (float(r["difference"]), r["issue"]) for r in payment_reconciliation(items, payments).collect()}
    assert got == {"under": (-0.01, "underpaid"), "unpaid": (-3.0, "no_payment"), "free": (0.0, "no_payment"),
                   "lost": (2.0, "no_items")}


def _money(text):
    from decimal import Decimal
    return Decimal(text)


@pytest.mark.parametrize("start", [dt.date(2018, 9, 3), dt.date(2018, 5, 7), dt.date(2017, 10, 2)])
def test_forecast_beats_repeating_the_last_week(spark, data_dir, start):
    wh = jobs.sales_warehouse(spark, f"{data_dir}/sf0.1")
    sales = (wh["fact_sales"].join(wh["dim_date"], "date_key").join(wh["dim_product"], "product_key")
             .groupBy("category_en", F.floor(F.datediff("full_date", F.lit(start)) / 7).alias("week")).count().collect())
    true = {(r["category_en"], r["week"]): r["count"] for r in sales}
    rows = category_demand_forecast(wh, start).collect()
    assert len(rows) == 8 * len({c for c, week in true if week < 0})
    own = last = 0
    for row in rows:
        week = (row["week_start"] - start).days // 7
        assert row["items_forecast"] >= 0 and 0 <= week < 8
        own += abs(row["items_forecast"] - true.get((row["category_en"], week), 0))
        last += abs(true.get((row["category_en"], -1), 0) - true.get((row["category_en"], week), 0))
    assert own < last
