"""Seller history, sales as of a moment, and misplaced sellers.

All sellers and changes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from starmart.operators.asof import version_in_force
from starmart.plans import jobs, runs
from starmart.plans import reference_sql as R
from starmart.plans.sellers import HISTORY, REJECTED, apply_seller_changes, fact_seller_version, seller_history
from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.store import TableStore
from tests.frames import assert_same_rows, duckdb_rows

SELLERS = [("a", "01", " Porto ", "SP"), ("a", "01", " Porto ", "SP"), ("b", "02", "x", "RJ"), ("quiet", "03", "y", "MG")]
CHANGES = [
    (7, "a", "upsert", "2018-03-01 00:00:00", "01", "porto", "SP"),       # same address again: no version
    (2, "a", "upsert", "2017-02-01 00:00:00", "09", "Lima", "SP"),
    (3, "a", "upsert", "2017-02-01 00:00:00", None, "lima", "SP"),        # corrects change 2 within the second
    (5, "a", "upsert", "2018-01-01 00:00:00", "01", "porto", "SP"),
    (4, "b", "delete", "2017-05-01 00:00:00", None, None, None),
    (6, "b", "upsert", "2018-02-01 00:00:00", "02", "X", "RJ"),           # back at the old address
    (8, "b", "delete", "2018-04-01 00:00:00", None, None, None),
    (9, "new", "upsert", "2018-05-01 00:00:00", "05", "z", "BA"),
    (9, "new", "upsert", "2018-05-01 00:00:00", "05", "z", "BA"),
    (10, "b", "upsert", "2018/06/01 00:00:00", "05", "z", "BA"),          # no valid time
    (11, "b", "moved", "2018-06-01 00:00:00", "05", "z", "BA"),           # no known type
]


def _at(text):
    return dt.datetime.fromisoformat(text)


EXPECTED = sorted([
    ("a", 1, "01", "porto", "SP", None, _at("2017-02-01"), False),
    ("a", 2, None, "lima", "SP", _at("2017-02-01"), _at("2018-01-01"), False),
    ("a", 3, "01", "porto", "SP", _at("2018-01-01"), None, True),
    ("b", 1, "02", "x", "RJ", None, _at("2017-05-01"), False),
    ("b", 2, "02", "x", "RJ", _at("2018-02-01"), _at("2018-04-01"), False),
    ("new", 1, "05", "z", "BA", _at("2018-05-01"), None, True),
    ("quiet", 1, "03", "y", "MG", None, None, True),
], key=str)


def _frames(spark, changes):
    return (spark.createDataFrame(SELLERS, STAGING_SCHEMAS["sellers"]),
            spark.createDataFrame(changes, STAGING_SCHEMAS["seller_changes"]).repartition(3))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_history_of_made_up_changes(spark):
    assert _rows(seller_history(*_frames(spark, CHANGES))) == EXPECTED
    assert len(_rows(seller_history(*_frames(spark, [])))) == 3


def test_batches_in_any_order_give_the_same_history_and_repeats_change_nothing(spark, scratch):
    shuffled = random.Random(5).sample(CHANGES, len(CHANGES))
    for batch in (shuffled[:4], shuffled[3:8], shuffled[8:]):
        history = apply_seller_changes(spark, *_frames(spark, batch), scratch)
    assert _rows(history) == EXPECTED
    version = TableStore(spark, scratch).current_version()
    assert _rows(apply_seller_changes(spark, *_frames(spark, CHANGES), scratch)) == EXPECTED
    store = TableStore(spark, scratch)
    assert store.current_version() == version
    assert sorted((r["change_id"], r["reason"]) for r in store.read(REJECTED).collect()) == [(10, "no_time"), (11, "unknown_type")]
    assert store.read(HISTORY).count() == len(EXPECTED)


def test_sales_take_the_version_in_force(spark):
    moments = ["2016-10-01 00:00:00", "2017-01-31 23:59:59", "2017-02-01 00:00:00", "2017-05-01 00:00:00",
               "2018-01-31 00:00:00", "2018-02-01 00:00:00", "2018-07-01 00:00:00"]
    sales = [(f"o{i}", j, seller, Decimal("1.50"), _at(moment), 7) for j, seller in enumerate(["a", "b", "new", "quiet", "none", None])
             for i, moment in enumerate(moments)] * 3
    sales.append(("untimed", 0, "a", Decimal("1.50"), None, 7))
    fact = spark.createDataFrame(sales, "order_id string, order_item_id int, seller_id string, total_amount decimal(12,2), "
                                        "purchased_at timestamp_ntz, version int").repartition(5)
    got = fact_seller_version(fact, seller_history(*_frames(spark, CHANGES))).collect()
    assert len(got) == len(sales)
    for row in got:
        at = None if row["order_id"] == "untimed" else _at(moments[int(row["order_id"][1:])])
        want = [(v[1], v[4]) for v in EXPECTED if at and v[0] == row["seller_id"]
                and (v[5] is None or v[5] <= at) and (v[6] is None or v[6] > at)]
        assert (row["version"], row["seller_state"]) == (want[0] if want else (None, None))


def test_one_busy_key_is_carried_over_partitions(spark):
    start = _at("2018-01-01")
    history = spark.createDataFrame([("k", start + dt.timedelta(days=30 * i), start + dt.timedelta(days=30 * i + 30), i)
                                     for i in range(4)], "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, v int")
    rows = spark.createDataFrame([("k", start + dt.timedelta(hours=i)) for i in range(2880)], "k string, t timestamp_ntz")
    got = {r["t"]: r["v"] for r in version_in_force(rows, "k", "t", history, ["v"]).collect()}
    assert got == {start + dt.timedelta(hours=i): i // 720 for i in range(2880)}


CASES = {
    "seller_history": (runs.seller_history_run, R.SELLER_HISTORY_SQL),
    "fact_seller_version": (jobs.fact_seller_version_job, R.FACT_SELLER_VERSION_SQL),
    "seller_state_mismatch": (jobs.seller_state_mismatch_job, R.SELLER_STATE_MISMATCH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_dir}/{folder}"), duckdb_rows(sql, f"{data_dir}/{folder}"))
