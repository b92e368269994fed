"""Plan shape checks and laws that tie the reports together."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans import jobs, reports
from starmart.plans.warehouse import conform


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_cartesian(spark, sf_medium):
    plan = _plan(jobs.fact_sales_job(spark, sf_medium))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_prune_columns_and_push_filters(spark, sf_medium):
    plan = _plan(jobs.dq_invalid_amounts_job(spark, sf_medium))
    assert "ReadSchema: struct<price:decimal(12,2),freight_value:decimal(12,2)>" in plan
    plan = _plan(jobs.dim_customer_job(spark, sf_medium))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_fact_is_numbered_from_one_without_gaps(spark, sf_medium):
    fact = jobs.fact_sales_job(spark, sf_medium)
    keys = fact.agg(F.count("*").alias("n"), F.count_distinct("sales_key").alias("d"),
                    F.max("sales_key").alias("m")).first()
    assert keys["n"] == keys["d"] == keys["m"]


def test_orders_are_never_shuffled_by_status(spark, sf_medium):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = jobs.reporting_warehouse(spark, sf_medium)
        joins = [line for line in _plan(tables["fact_sales"]).splitlines() if "SortMergeJoin [order_status" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert joins == []


def test_items_are_shuffled_to_their_orders_without_ids(spark, sf_medium):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(jobs.reporting_warehouse(spark, sf_medium)["fact_sales"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "SortMergeJoin [" in line]
    first = {key: next(i for i, line in enumerate(joins) if f"SortMergeJoin [{key}" in line)
             for key in ("order_id", "seller_id", "product_id")}
    assert first["order_id"] < first["seller_id"] < first["product_id"]


def test_missing_columns_take_their_defaults(spark):
    row = spark.createDataFrame([("delivered", 1)], "status string, status_key int")
    assert conform(row, "dim_order_status").first()["is_delivered"] == 0
    given = row.selectExpr("*", "cast(null as tinyint) as is_delivered")
    assert conform(given, "dim_order_status").first()["is_delivered"] is None


def test_revenue_laws(spark, sf_medium):
    wh = jobs.reporting_warehouse(spark, sf_medium)
    total = reports.fact_totals(wh).first()["revenue"]
    assert reports.revenue_by_month(wh).agg(F.sum("revenue")).first()[0] == total
    assert reports.revenue_by_state(wh).agg(F.sum("revenue")).first()[0] == total
    assert reports.payment_mix(wh).agg(F.sum("revenue")).first()[0] == total
    assert reports.repeat_buyers(wh).agg(F.sum("revenue")).first()[0] == total
    assert reports.revenue_by_day(wh).agg(F.sum("revenue")).first()[0] == total
    growth = reports.monthly_growth(wh).collect()
    by_year = {}
    for r in growth:
        by_year.setdefault(r["year"], []).append(r)
    for rows in by_year.values():
        assert rows[-1]["revenue_ytd"] == sum(r["revenue"] for r in rows)


def test_keys_do_not_depend_on_input_partitioning(spark, sf_medium):
    a = jobs.dim_customer_job(spark, sf_medium).select("customer_id", "customer_key")
    stg = jobs.cleaned_staging(spark, sf_medium)
    from starmart.plans.dimensions import dim_customer
    b = dim_customer(stg["buyers"].repartition(7, "customer_city")).select(
        "customer_id", F.col("customer_key").cast("int").alias("customer_key"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_drop_report_accounts_for_every_item(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        drops = {r["reason"]: r["items"] for r in jobs.fact_drop_report_job(spark, root).collect()}
        assert sum(drops.values()) == jobs.staging(spark, root)["order_items"].count()
    # Kept items equal fact rows when the dimensions hold each id once (the
    # odd copy's repeated customer ids multiply fact rows and fail the key checks).
    root = f"{data_dir}/sf0.01"
    drops = {r["reason"]: r["items"] for r in jobs.fact_drop_report_job(spark, root).collect()}
    assert drops["kept"] == jobs.fact_sales_job(spark, root).count()


def test_order_and_month_laws(spark, sf_medium):
    wh = jobs.reporting_warehouse(spark, sf_medium)
    fact = wh["fact_sales"]
    orders = fact.select("order_id").distinct().count()
    buyers = reports.repeat_buyers(wh).collect()
    assert sum(r["orders_per_person"] * r["persons"] for r in buyers) == orders
    months = {(r["year"], r["month"]): r["revenue"] for r in reports.revenue_by_month(wh).collect()}
    by_category = {}
    for r in reports.category_month_revenue(wh).collect():
        by_category[(r["year"], r["month"])] = by_category.get((r["year"], r["month"]), 0) + r["revenue"]
    assert by_category == months
    by_day = {}
    for r in reports.revenue_by_day(wh).collect():
        key = (r["full_date"].year, r["full_date"].month)
        by_day[key] = by_day.get(key, 0) + r["revenue"]
    assert by_day == months
    summary = reports.order_summary(wh).agg(F.sum("revenue"), F.sum("items")).first()
    totals = reports.fact_totals(wh).first()
    assert (summary[0], summary[1]) == (totals["revenue"], totals["fact_rows"])


def test_cohort_sizes_count_every_buyer_once(spark, sf_medium):
    from starmart.plans.analytics import customer_cohorts
    wh = jobs.reporting_warehouse(spark, sf_medium)
    cohorts = customer_cohorts(wh)
    first_month = cohorts.filter(F.col("months_after") == 0)
    people = (wh["fact_sales"].join(wh["dim_customer"], "customer_key")
              .select("customer_unique_id").distinct().count())
    assert first_month.agg(F.sum("persons")).first()[0] == people
    assert first_month.filter(F.col("retention_pct") != 100).count() == 0
