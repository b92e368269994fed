"""Payments split over items, the order backlog, words of reviews and the location dimension."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D
from fractions import Fraction

import pytest

from starmart.plans import jobs, runs
from starmart.plans import reference_sql as R
from starmart.plans.comments import review_terms
from starmart.plans.locations import dim_location
from starmart.plans.orders import order_backlog, payment_allocation
from starmart.sources.schemas import STAGING_SCHEMAS
from tests.frames import assert_same_rows, duckdb_rows

CASES = {
    "payment_allocation": (runs.payment_allocation_run, R.PAYMENT_ALLOCATION_SQL),
    "dim_location": (runs.dim_location_run, R.DIM_LOCATION_SQL),
    "order_backlog": (jobs.order_backlog_job, R.ORDER_BACKLOG_SQL),
    "review_terms": (jobs.review_terms_job, R.REVIEW_TERMS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_dir}/{folder}"), duckdb_rows(sql, f"{data_dir}/{folder}"))


def _table(spark, name, rows):
    return spark.createDataFrame(rows, STAGING_SCHEMAS[name])


def test_parts_add_up_and_stay_within_a_cent(spark):
    """Made-up orders: thirds, a refunded item, items that cost nothing, one cent for many items."""
    costs = {"thirds": ["1", "1", "1"], "refund": ["5", "-2", "3.33"], "free": ["0", "0", "-1"], "cent": ["7.01"] * 9,
             "unpaid": ["2"]}
    paid = {("thirds", "voucher"): "10.00", ("thirds", "boleto"): "0.01", ("refund", "boleto"): "8.33",
            ("free", "voucher"): "1.00", ("cent", "boleto"): "0.01", ("lost", "boleto"): "4"}
    items = [(o, n, "p", "s", None, D(c), D(0)) for o, cs in costs.items() for n, c in enumerate(cs, 1)]
    payments = [(o, 1, kind, 1, D(v)) for (o, kind), v in paid.items()]
    rows = payment_allocation(_table(spark, "order_items", items), _table(spark, "order_payments", payments * 2)).collect()
    parts = defaultdict(dict)
    for row in rows:
        parts[row["order_id"], row["payment_type"]][row["order_item_id"]] = row["amount"]
    assert set(parts) == {key for key in paid if key[0] != "lost"}
    for (order, kind), amounts in parts.items():
        weights = [max(Fraction(c), 0) for c in costs[order]]
        weights = weights if sum(weights) else [Fraction(1)] * len(weights)
        assert sum(amounts.values()) == D(paid[order, kind]) and len(amounts) == len(weights)
        for n, weight in enumerate(weights, 1):
            exact = Fraction(paid[order, kind]) * weight / sum(weights)
            assert abs(Fraction(amounts[n]) - exact) < Fraction(1, 100)


def test_backlog_of_made_up_orders(spark):
    purchases = _table(spark, "purchases", [
        ("skips approval", "c", "shipped", "2017-01-01 23:00:00", None, "2017-01-03 01:00:00", "2017-01-05", "2017-01-03"),
        ("never sent", "c", None, "2017-01-02", "2017-01-04", "", "", ""),
        ("same day", "c", "delivered", "2017-01-02", "2017-01-02", "2017-01-02", "2017-01-02", "2017-01-01"),
        ("no end", "c", "Delivered ", "2017-01-02", "2017-01-02", "2017-01-02", "", "2017-01-01"),
        ("dropped", "c", "CANCELED", "2017-01-02", "", "", "", "2017-01-03"),
        ("before the calendar", "c", "shipped", "2016-12-01", "2016-12-02", "2016-12-03", "2017-01-02", "2016-12-20")])
    rows = order_backlog(purchases, dt.date(2017, 1, 1), dt.date(2017, 1, 6)).orderBy("full_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 0, 1, 1), (2, 0, 0, 0), (1, 0, 1, 0), (0, 1, 1, 1), (0, 1, 0, 0),
                                            (0, 1, 0, 0)]


def test_words_of_made_up_reviews(spark):
    composed, decomposed = "n\u00e3o", "na\u0303o"
    reviews = [("r1", "o1", 1, composed.title(), f"{composed} chegou! {composed.upper()}\nchegou2x", None, None),
               ("r1", "o2", 5, None, "nao 👍 chegou", None, None), ("r2", "o3", None, None, "chegou", None, None),
               ("r3", "o4", 2, "", decomposed, None, None)]
    rows = review_terms(_table(spark, "order_reviews", reviews * 2)).collect()
    assert {r["word"]: (r["reviews"], float(r["low_pct"])) for r in rows} == {
        composed: (1, 100.0), decomposed: (1, 100.0), "chegou": (2, 50.0), "x": (1, 100.0), "nao": (1, 0.0)}


def test_locations_of_made_up_places(spark):
    buyers = [("c1", "u", "1", " São  Paulo", "sp"), ("c2", "u", "2", "sao paulo ", "SP"), ("c3", "u", "3", "Santos", "SP"),
              ("c4", "u", "4", "natal", "RN"), ("c5", "u", None, "natal", "RN"), ("c6", "u", "5", " ", " ")]
    tables = {"buyers": _table(spark, "buyers", buyers),
              "sellers": _table(spark, "sellers", [("s1", "1", "osasco", "SP"), ("s2", "1", "Osasco", "RJ"), ("s3", "4", "x", "RN")]),
              "geolocation": _table(spark, "geolocation", [("1", -20.0, -40.0, "osasco", "SP"), ("1", -22.0, -42.0, "são paulo", "SP"),
                                                           ("4", 50.0, -40.0, "natal", "RN")])}
    rows = [tuple(r) for r in dim_location(tables).orderBy("location_key").collect()]
    assert rows == [(1, "1", "SP", "osasco", -21.0, -41.0, "zip"), (2, "2", "SP", "sao paulo", -21.0, -41.0, "state"),
                    (3, "3", "SP", "santos", -21.0, -41.0, "state"), (4, "4", "RN", "natal", None, None, "none"),
                    (5, "5", None, None, None, None, "none")]
