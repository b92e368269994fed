"""The incremental fact load: restart after a stop, rerun, and the same rows as a full build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs, refresh
from starmart.plans.warehouse import build_warehouse
from starmart.sources.tables import table_path

VALUES = ["order_id", "order_item_id", "date_key", "quantity", "unit_price", "freight",
          "total_amount", "delivery_days", "days_late", "review_score"]


def test_incremental_load_restarts_after_a_stop(spark, sf_small, scratch, monkeypatch):
    stg = jobs.cleaned_staging(spark, sf_small)
    early = stg["purchases"].where("order_purchase_timestamp < '2018'")
    buyers = stg["buyers"].join(early, "customer_id", "left_semi")
    refresh.roundtrip(spark, build_warehouse({**stg, "purchases": early, "buyers": buyers}), scratch)
    before = spark.read.parquet(table_path(scratch, "fact_sales")).count()

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "fact_sales", stop)
        with pytest.raises(InterruptedError):
            refresh.incremental_fact_load(spark, stg, scratch)
    loaded = refresh.incremental_fact_load(spark, stg, scratch)
    full = jobs.warehouse(spark, sf_small)["fact_sales"].select(VALUES).toPandas()
    got = loaded.select("sales_key", *VALUES).toPandas()
    order = ["order_id", "order_item_id"]
    assert 0 < before < len(got)
    assert got[VALUES].sort_values(order, ignore_index=True).equals(full.sort_values(order, ignore_index=True))
    assert sorted(got.sales_key) == list(range(1, len(got) + 1))
    customers = spark.read.parquet(table_path(scratch, "dim_customer"))
    counts = customers.agg(F.count("*"), F.count_distinct("customer_id"), F.max("customer_key")).first()
    assert counts[0] == counts[1] == counts[2]

    assert refresh.incremental_fact_load(spark, stg, scratch).count() == len(got)


@pytest.fixture()
def counted(spark):
    """A function that passes text on, and the number of times it was called."""
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def pass_on(text):
        calls.add(1)
        return text

    return pass_on, calls


def test_new_members_are_looked_for_once(spark, counted):
    pass_on, calls = counted
    existing = spark.createDataFrame([(7, "a")], "seller_key int, seller_id string")
    sellers = spark.createDataFrame([("c", "x"), ("a", "y"), ("b", "z")], "seller_id string, city string")
    new = refresh._append_members(existing, sellers.withColumn("seller_id", pass_on("seller_id")), "seller_id", "seller_key")
    assert sorted(tuple(r) for r in new.select("seller_key", "seller_id", "city").collect()) == [(8, "b", "z"), (9, "c", "x")]
    assert calls.value == 3


def test_known_members_are_not_searched_for_repeats(spark):
    existing = spark.createDataFrame([(7, "a")], "seller_key int, seller_id string")
    sellers = spark.createDataFrame([("a", "y"), ("a", "y"), ("b", "z"), ("b", "z")], "seller_id string, city string")
    given = []

    def rows(candidates):
        given.extend(r.seller_id for r in candidates.collect())
        return candidates.distinct()

    new = refresh._append_members(existing, sellers, "seller_id", "seller_key", rows)
    assert given == ["b", "b"]
    assert [tuple(r) for r in new.select("seller_key", "seller_id", "city").collect()] == [(8, "b", "z")]


def test_upsert_reads_its_batch_once(spark, scratch, counted):
    pass_on, calls = counted
    columns = "customer_key int, customer_id string, customer_unique_id string, zip_prefix string, city string, state string"
    existing = spark.createDataFrame([(1, "a", "p", "01", "x", "SP"), (2, "b", "q", "02", "y", "RJ")], columns)
    batch = spark.createDataFrame([("b", "q", "03", "z", "RJ"), ("d", "s", "04", "w", "BA"), ("c", "r", "05", "v", "SP"),
                                   ("c", "r", "05", "v", "SP"), (None, "t", "06", "u", "SP")],
                                  "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                  "customer_city string, customer_state string")
    batch = batch.filter("customer_id is not null").withColumn("customer_city", pass_on("customer_city"))
    merged = refresh.upsert_customers(spark, existing, batch, scratch)
    assert calls.value == 4
    assert sorted((r["customer_key"], r["customer_id"], r["city"]) for r in merged.collect()) == [
        (1, "a", "x"), (2, "b", "z"), (3, "c", "v"), (4, "d", "w")]
