"""Loads into a stored warehouse: changed orders, sources that lack columns, customers, a whole night.

The orders, customers and exports are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.quality import ValidationError
from starmart.plans import refresh
from starmart.plans.dimensions import dim_customer
from starmart.plans.staging import clean_staging
from starmart.plans.warehouse import build_warehouse, conform
from starmart.sources.store import TableStore
from tests.test_golden import ROWS, staging

# As ROWS stood earlier: o2 was on its way and not reviewed, o3 and its customer were unknown.
EARLIER = {
    **ROWS,
    "buyers": ROWS["buyers"][:2],
    "purchases": [ROWS["purchases"][0],
                  ("o2", "c2", "shipped", "2017-12-05 10:00:00", "", "", "", "2017-12-15 00:00:00"), ROWS["purchases"][3]],
    "order_items": [row for row in ROWS["order_items"] if row[0] not in ("o3", "o5")],
    "order_reviews": ROWS["order_reviews"][:2],
}


def test_changed_orders_are_updated_in_place(spark, scratch):
    refresh.full_refresh(spark, clean_staging(staging(spark, EARLIER)), scratch)
    before = {(r["order_id"], r["order_item_id"]): r["sales_key"] for r in refresh.read_warehouse(spark, scratch)["fact_sales"].collect()}
    now = clean_staging(staging(spark))
    rows = {(r["order_id"], r["order_item_id"]): r for r in refresh.load_order_changes(spark, now, scratch).collect()}
    assert {key: r["change"] for key, r in rows.items()} == {
        ("o1", 1): "unchanged", ("o1", 2): "unchanged", ("o2", 1): "updated", ("o3", 1): "inserted", ("o4", 1): "unchanged"}
    changed = rows["o2", 1]
    assert (changed["status"], changed["payment_type"], changed["delivery_days"], changed["days_late"], changed["review_score"]) \
        == ("delivered", "boleto", 17, 7, 3)
    assert rows["o4", 1]["payment_type"] is None and rows["o4", 1]["status"] == "canceled"

    stored = refresh.read_warehouse(spark, scratch)
    keys = {(r["order_id"], r["order_item_id"]): r["sales_key"] for r in stored["fact_sales"].collect()}
    assert keys == {**before, ("o3", 1): max(before.values()) + 1}
    assert refresh.validation_report(stored, stored).filter("violations > 0").count() == 0

    version = TableStore(spark, scratch).current_version()
    again = refresh.load_order_changes(spark, now, scratch)
    assert again.filter("change <> 'unchanged'").count() == 0 and again.count() == 5
    assert TableStore(spark, scratch).current_version() == version


def test_missing_columns_take_defaults_or_fail_the_load(spark, scratch):
    wh = build_warehouse(clean_staging(staging(spark)))
    fact = wh["fact_sales"]
    loaded = refresh.load_tables(spark, {"fact_sales": fact.drop("quantity", "freight", "review_score"),
                                         "dim_order_status": wh["dim_order_status"].drop("is_delivered")}, scratch)
    assert loaded["fact_sales"].select("quantity", "freight", "review_score").distinct().collect() == [(1, Decimal("0.00"), None)]
    assert loaded["dim_order_status"].agg(F.max("is_delivered")).first()[0] == 0
    assert loaded["fact_sales"].dtypes == fact.dtypes

    version = TableStore(spark, scratch).current_version()
    for broken in (fact.drop("unit_price"), fact.withColumn("quantity", F.lit(None).cast("int")),
                   fact.withColumn("freight", F.lit(10**11))):
        with pytest.raises(ValidationError):
            refresh.load_tables(spark, {"dim_order_status": wh["dim_order_status"], "fact_sales": broken}, scratch)
    assert TableStore(spark, scratch).current_version() == version


def test_customers_keep_their_keys_when_they_move(spark, scratch):
    stg = clean_staging(staging(spark))
    existing = conform(dim_customer(stg["buyers"].filter("customer_id <> 'c3'")), "dim_customer")
    batch = spark.createDataFrame([("c1", "u1", "99999", "recife", "PE"), ("c3", "u3", "01002", "campinas", "SP"),
                                   ("c3", "u3", "01002", "campinas", "SP"), (None, "u9", "1", "x", "SP")], stg["buyers"].schema)
    for _ in range(2):
        merged = refresh.upsert_customers(spark, existing, batch, scratch)
        existing = merged
    got = {r["customer_id"]: (r["customer_key"], r["city"]) for r in merged.collect()}
    assert got == {"c1": (1, "recife"), "c2": (2, "rio de janeiro"), "c3": (4, "campinas"), "c4": (3, "belo horizonte")}
    with pytest.raises(ValueError):
        refresh.upsert_customers(spark, merged, batch.union(batch.withColumn("customer_city", F.lit("z"))), scratch)


def test_a_night_that_stops_is_run_again(spark, scratch, monkeypatch):
    for name, table in staging(spark).items():
        table.coalesce(1).write.option("header", True).option("escape", '"').csv(f"{scratch}/exports/{name}")

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "report_refresh", stop)
        with pytest.raises(InterruptedError):
            refresh.nightly_refresh(spark, f"{scratch}/exports", f"{scratch}/out")
    assert TableStore(spark, f"{scratch}/out/reports").current_version() is None
    rows = {(r["layer"], r["table_name"]): r["rows"] for r in refresh.nightly_refresh(
        spark, f"{scratch}/exports", f"{scratch}/out").collect()}
    assert rows["staging", "order_items"] == 7 and rows["warehouse", "fact_sales"] == 5 and rows["report", "fact_totals"] == 1
    totals = TableStore(spark, f"{scratch}/out/reports").read("fact_totals").first()
    assert (totals["fact_rows"], totals["revenue"]) == (5, Decimal("660.00"))
