"""Streaming jobs on files written by the test, with repeats and a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.sources.schemas import STAGING_SCHEMAS
from starmart.sources.store import TableStore
from starmart.streaming import jobs as S
from tests.test_golden import ROWS, staging


def _arrive(spark, folder, table, rows):
    spark.createDataFrame(rows, STAGING_SCHEMAS[table]).coalesce(1).write.mode(
        "append").parquet(folder)


def _order(order_id, status, bought):
    return (order_id, "c1", status, bought, "", "", "", "")


def test_order_ingest_writes_each_order_once_across_restarts(spark, scratch):
    source, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    # Made-up orders; o2 arrives again later with another status, o4's date is malformed.
    _arrive(spark, source, "purchases", [_order("o1", "delivered", "2017-11-30 23:59:00"),
                                         _order("o2", "shipped", "2017-12-01 10:00:00")])
    _arrive(spark, source, "purchases", [_order("o3", "delivered", "2017-12-02 10:00:00")])
    S.start_order_ingest(spark, source, sink, ckpt, files_per_batch=1).awaitTermination()
    _arrive(spark, source, "purchases", [_order("o2", "delivered", "2017-12-01 10:00:00"),
                                         _order("o4", "created", "2017/12/03 10:00:00")])
    S.start_order_ingest(spark, source, sink, ckpt, files_per_batch=1).awaitTermination()
    S.start_order_ingest(spark, source, sink, ckpt, files_per_batch=1).awaitTermination()
    rows = {r["order_id"]: r for r in spark.read.parquet(sink).collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o4"]
    assert rows["o2"]["order_status"] == "shipped"
    assert rows["o1"]["purchased_at"] == dt.datetime(2017, 11, 30, 23, 59)
    assert rows["o4"]["purchased_at"] is None


def test_daily_revenue_updates_late_days(spark, scratch):
    source, root, ckpt = f"{scratch}/items", f"{scratch}/daily", f"{scratch}/ckpt"
    purchases = spark.createDataFrame(
        [_order("o1", "delivered", "2017-11-30 23:59:00"),
         _order("o2", "delivered", "2017-12-01 10:00:00"), _order("o3", "created", "")],
        STAGING_SCHEMAS["purchases"])

    def item(order_id, n, price):
        from decimal import Decimal
        return (order_id, n, "p1", "s1", None, Decimal(price), Decimal("1.00"))

    _arrive(spark, source, "order_items", [item("o2", 1, "10.00"), item("o3", 1, "99.00")])
    S.start_daily_revenue(spark, source, purchases, root, ckpt, files_per_batch=1).awaitTermination()
    # An item of the earlier day arrives late, after a restart.
    _arrive(spark, source, "order_items", [item("o1", 1, "5.00"), item("o2", 2, "-2.00")])
    S.start_daily_revenue(spark, source, purchases, root, ckpt, files_per_batch=1).awaitTermination()
    got = {str(r["purchase_date"]): (r["items"], float(r["revenue"]))
           for r in TableStore(spark, root).read("daily_revenue").collect()}
    assert got == {"2017-11-30": (1, 6.0), "2017-12-01": (2, 10.0)}


def test_order_windows_put_each_order_in_seven_windows(spark, scratch):
    source, root, ckpt = f"{scratch}/in", f"{scratch}/win", f"{scratch}/ckpt"
    _arrive(spark, source, "purchases", [_order("o1", "delivered", "2017-11-30 23:59:00"),
                                         _order("o2", "delivered", "")])
    S.start_order_windows(spark, source, root, ckpt).awaitTermination()
    windows = TableStore(spark, root).read("order_windows")
    assert windows.count() == 7
    assert windows.agg(F.min("window_start"), F.max("window_end")).first() == (
        dt.datetime(2017, 11, 24), dt.datetime(2017, 12, 7))


def test_first_arrival_wins_within_a_batch(spark, scratch):
    source, sink = f"{scratch}/in", f"{scratch}/out"
    # Made-up order that arrives four times before the first batch.
    for statuses in (("created", "approved"), ("shipped", "delivered")):
        _arrive(spark, source, "purchases", [_order("o1", status, "2017-12-01 10:00:00") for status in statuses])
    S.start_order_ingest(spark, source, sink, f"{scratch}/ckpt").awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert [(r["order_id"], r["order_status"]) for r in rows] == [("o1", "created")]
    assert "_arrival" not in rows[0].asDict()


def test_review_landing_drops_repeats_in_later_batches(spark, scratch):
    source, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"

    def review(review_id, order_id):
        return review_id, order_id, 5, None, 'Made-up "text",\r\n🙂', "", ""

    _arrive(spark, source, "order_reviews", [review("r1", "o1"), review("r1", "o1"), review("r1", "o2")])
    S.start_review_landing(spark, source, sink, ckpt).awaitTermination()
    _arrive(spark, source, "order_reviews", [review("r1", "o1"), review("r2", "o1")])
    S.start_review_landing(spark, source, sink, ckpt).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    assert sorted((r["review_id"], r["order_id"]) for r in rows) == [("r1", "o1"), ("r1", "o2"), ("r2", "o1")]
    assert {r["review_comment_message"] for r in rows} == {'Made-up "text",\r\n🙂'}


def test_sales_wait_for_the_later_of_order_and_item(spark, scratch):
    raw = staging(spark)
    tables = {name: raw[name] for name in ("buyers", "sellers", "products")}
    sink, ckpt = f"{scratch}/sales", f"{scratch}/ckpt"
    orders, items = ROWS["purchases"], ROWS["order_items"]
    # Items first, then orders; o1 is split over a restart, and a last start brings nothing.
    for some_orders, some_items in ((orders[3:], items[:4]), (orders[:2], items[4:]), (orders[2:3], [])):
        _arrive(spark, f"{scratch}/orders", "purchases", some_orders)
        _arrive(spark, f"{scratch}/items", "order_items", some_items)
        S.start_fact_sales(spark, f"{scratch}/orders", f"{scratch}/items", tables, sink, ckpt, files_per_batch=1).awaitTermination()
    S.start_fact_sales(spark, f"{scratch}/orders", f"{scratch}/items", tables, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    at_once = S.sales_as_they_arrive(raw["purchases"], raw["order_items"], **tables)
    assert got.columns == at_once.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, at_once.collect()), key=str)
    assert sorted((r["order_id"], r["order_item_id"]) for r in got.collect()) == [
        ("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o4", 1)]


def test_a_replayed_batch_writes_only_what_is_missing(spark, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    write = S._append_new(sink, ckpt, ["k"])
    batch = spark.sql("select struct(id as k) as first, 1 as first_seen, if(id = 3, 2, 1) as last_seen from range(4)")
    write(batch.filter("first.k = 0"), 0)
    write(batch, 0)
    write(batch, 0)
    assert sorted(r["k"] for r in spark.read.parquet(sink).collect()) == [0, 1, 2]


def test_streams_save_changes_of_their_state_unless_set_otherwise(spark):
    session = spark.newSession()
    changes, counted = S.STATE_SETTINGS
    session.conf.set(counted, "true")
    S.keep_state_on_disk(session)
    assert session.conf.get(changes) == "true"
    assert session.conf.get(counted) == "true"
