"""The whole pipeline on a seven-item staging set with hand-derived answers.

The rows are made up for the test. Item o3/2 has an unknown product and o5/1
an order without a purchase time, so both are left out; o1 is paid mostly by
voucher (summed value), o2's tie between boleto and credit card goes to the
smaller label, o4 has no payment; January 2018 has no sales.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.plans import quality, refresh, reports
from starmart.operators.quality import ValidationError
from starmart.plans.staging import clean_staging
from starmart.plans.warehouse import build_warehouse
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.store import TableStore

ROWS = {
    "buyers": [("c1", "u1", "01001", "  SAO Paulo ", "SP"), ("c2", "u1", "20010", "Rio de Janeiro", "RJ"),
               ("c3", "u3", "01002", "campinas", "SP"), ("c4", "u4", "30100", "belo horizonte", "MG")],
    "sellers": [("s1", "13010", " Campinas", "SP"), ("s2", "80010", "curitiba", "PR")],
    "products": [("p1", "livros", "10", "100", "1", "500", "20", "5", "15"),
                 ("p2", "  ", "", "", "", "", "", "", ""),
                 ("p3", "jogos", "8", "80", "2", "250", "10", "10", "10")],
    "category_translation": [("livros", "books")],
    "purchases": [
        ("o1", "c1", "delivered", "2017-11-30 23:59:00", "", "", "2017-12-01 00:01:00", "2017-12-01 00:00:00"),
        ("o2", "c2", "delivered", "2017-12-05 10:00:00", "", "", "2017-12-22 08:00:00", "2017-12-15 00:00:00"),
        ("o3", "c3", "delivered", "2018-02-01 09:00:00", "", "", "2018-02-19 12:00:00", "2018-02-11 00:00:00"),
        ("o4", "c1", "canceled", "2018-02-10 12:00:00", "", "", "", "2018-03-01 00:00:00"),
        ("o5", "c3", "created", "", "", "", "", "")],
    "order_items": [("o1", 1, "p1", "s1", None, D("100.00"), D("10.00")),
                    ("o1", 2, "p2", "s2", None, D("50.00"), D("5.00")),
                    ("o2", 1, "p1", "s1", None, D("200.00"), D("20.00")),
                    ("o3", 1, "p3", "s2", None, D("250.00"), D("0.00")),
                    ("o3", 2, "p9", "s1", None, D("0.00"), D("1.00")),
                    ("o4", 1, "p2", "s2", None, D("20.00"), D("5.00")),
                    ("o5", 1, "p1", "s1", None, D("30.00"), D("3.00"))],
    "order_payments": [("o1", 1, "voucher", 1, D("50.00")), ("o1", 2, "voucher", 1, D("50.00")),
                       ("o1", 3, "credit_card", 1, D("65.00")), ("o2", 1, "credit_card", 1, D("110.00")),
                       ("o2", 2, "boleto", 1, D("110.00")), ("o3", 1, "credit_card", 3, D("250.00"))],
    "order_reviews": [("r1", "o1", 5, None, 'fast, "great"', "2017-12-02 00:00:00", None),
                      ("r2", "o1", 3, None, None, "2017-12-09 00:00:00", None),
                      ("r3", "o2", 3, None, None, "2017-12-23 00:00:00", None),
                      ("r4", "o3", 1, None, None, "2018-02-20 00:00:00", None)],
}


def staging(spark, rows=ROWS):
    return {name: spark.createDataFrame(data, STAGING_SCHEMAS[name]) for name, data in rows.items()}


def _rows(df):
    return [tuple(float(v) if isinstance(v, D) else v for v in r) for r in df.collect()]


@pytest.fixture()
def wh(spark):
    return build_warehouse(clean_staging(staging(spark)))


def test_profile(spark):
    raw = staging(spark)
    counts = dict(_rows(quality.dq_row_counts(raw)))
    assert counts == {"buyers": 4, "purchases": 5, "order_items": 7, "products": 3,
                      "sellers": 2, "order_payments": 6, "order_reviews": 4}
    for dupes in (quality.dq_duplicate_customers, quality.dq_duplicate_products,
                  quality.dq_duplicate_items):
        assert dupes(raw).count() == 0
    assert _rows(quality.dq_missing_values(raw)) == [(1,)]
    assert _rows(quality.dq_orphans(raw)) == [(1,)]
    assert _rows(quality.dq_invalid_amounts(raw)) == [(1,)]


def test_reports(wh):
    assert _rows(reports.fact_totals(wh)) == [(5, 660.0)]
    assert _rows(reports.revenue_by_month(wh)) == [
        (2017, 11, "November", 1, 165.0), (2017, 12, "December", 1, 220.0),
        (2018, 2, "February", 2, 275.0)]
    assert _rows(reports.top_categories(wh)) == [("books", 2, 330.0, 150.0),
                                                 ("unknown", 3, 330.0, 106.67)]
    assert _rows(reports.revenue_by_state(wh)) == [("SP", 2, 440.0), ("RJ", 1, 220.0)]
    assert _rows(reports.delivery_by_state(wh)) == [("RJ", 17.0, 100.0), ("SP", 6.7, 33.33)]
    assert sorted(_rows(reports.review_by_lateness(wh))) == [
        ("A l heure", 2, 5.0), ("Retard 1-7j", 1, 3.0), ("Retard > 7j", 1, 1.0)]
    assert _rows(reports.payment_mix(wh)) == [
        ("credit_card", 1, 250.0, 37.88), ("boleto", 1, 220.0, 33.33),
        ("voucher", 2, 165.0, 25.0), ("non renseigne", 1, 25.0, 3.79)]
    assert _rows(reports.top_sellers(wh)) == [("s1", "SP", 330.0, 1), ("s2", "PR", 330.0, 1)]
    assert _rows(reports.monthly_growth(wh)) == [
        (2017, 11, 165.0, 165.0, None), (2017, 12, 220.0, 385.0, 33.33),
        (2018, 2, 275.0, 275.0, 25.0)]


def test_fact_keys_and_cleaning(wh):
    fact = wh["fact_sales"].orderBy("sales_key").collect()
    assert [(r["sales_key"], r["order_id"], r["order_item_id"]) for r in fact] == [
        (1, "o1", 1), (2, "o1", 2), (3, "o2", 1), (4, "o3", 1), (5, "o4", 1)]
    assert [r["delivery_days"] for r in fact] == [1, 1, 17, 18, None]
    assert [r["days_late"] for r in fact] == [0, 0, 7, 8, None]
    cities = {r["customer_id"]: r["city"] for r in wh["dim_customer"].collect()}
    assert cities["c1"] == "sao paulo"
    assert wh["dim_product"].filter(F.col("product_id") == "p2").first()["category_pt"] == "inconnu"
    iso = {str(r["full_date"]): r["iso_week"] for r in wh["dim_date"].filter(
        F.col("full_date").isin("2016-01-01", "2017-01-01", "2018-12-31")).collect()}
    assert iso == {"2016-01-01": 53, "2017-01-01": 52, "2018-12-31": 1}


def test_failed_validation_keeps_the_previous_warehouse(spark, scratch):
    root = f"{scratch}/warehouse"
    refresh.full_refresh(spark, clean_staging(staging(spark)), root)
    store = TableStore(spark, root)
    good = store.current_version()
    bad_rows = dict(ROWS)
    # A product id listed twice with two categories breaks the product keys.
    bad_rows["products"] = ROWS["products"] + [("p1", "jogos", "1", "1", "1", "1", "1", "1", "1")]
    with pytest.raises(ValidationError):
        refresh.full_refresh(spark, clean_staging(staging(spark, bad_rows)), root)
    assert store.current_version() == good
    assert store.read("fact_sales").count() == 5
