"""Jobs that write: landing, cleaning, warehouse refresh, reports and increments.

Layers live in :class:`~starmart.sources.store.TableStore` folders, so each
layer is published atomically: a reader sees the previous complete version
until the new one is committed, and a failed validation publishes nothing.

The full refresh pins the built tables with ``checkpoint()`` (in the shared
folder named by ``spark.checkpoint.dir``) so that validation and writing
read the very same rows, computed once, with lineage cut and safe against
lost executors.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.conform import collated_equals, collated_lookup
from starmart.operators.keys import with_dense_key, with_row_number
from starmart.operators.quality import ValidationError, column_rule_checks, row_counts, union_all
from starmart.plans import dimensions as D
from starmart.plans import reports
from starmart.plans.fact import fact_drop_report, fact_sales
from starmart.plans.quality import quality_gate, staging_profile, validation_report
from starmart.plans.staging import clean_staging, cleaning_changes
from starmart.plans.warehouse import conform, with_defaults
from starmart.session import ensure_checkpoint_root
from starmart.sources.csv import read_csv, split_corrupt
from starmart.sources.schemas import MONEY, STAGING_SCHEMAS, STAGING_TABLES, WAREHOUSE_CONTRACTS, WAREHOUSE_TABLES
from starmart.sources.store import TableStore
from starmart.sources.tables import pin, table_path, write_table

# The nine standard reports, recomputed by a report refresh.
STANDARD_REPORTS = {
    "fact_totals": reports.fact_totals,
    "revenue_by_month": reports.revenue_by_month,
    "top_categories": reports.top_categories,
    "revenue_by_state": reports.revenue_by_state,
    "delivery_by_state": reports.delivery_by_state,
    "review_by_lateness": reports.review_by_lateness,
    "payment_mix": reports.payment_mix,
    "top_sellers": reports.top_sellers,
    "monthly_growth": reports.monthly_growth,
}

CLEANED_TABLES = ("buyers", "sellers", "products")


def _counts_of(folder: str, names, spark: SparkSession, count_name: str = "rows") -> DataFrame:
    """Row counts of the tables written under ``folder`` (read back from storage)."""
    return row_counts({n: spark.read.parquet(table_path(folder, n)) for n in names},
                      count_name=count_name)


# ---------------------------------------------------------------- staging

def land_staging(spark: SparkSession, csv_root: str, staging_root: str,
                 names=STAGING_TABLES) -> DataFrame:
    """Land the CSV exports ``csv_root/<table>`` as a new staging version.

    Well-formed records become table ``<table>``; records that do not fit
    the schema go to ``<table>__malformed`` with their raw text. Returns
    ``(table_name, rows_loaded, rows_malformed)`` read back from storage.
    """
    ensure_checkpoint_root(spark)
    tables = {}
    for name in names:
        # Parsed once: both tables below are written from the checkpointed rows.
        landed = read_csv(spark, f"{csv_root.rstrip('/')}/{name}", STAGING_SCHEMAS[name]).checkpoint()
        good, bad = split_corrupt(landed)
        tables[name] = good
        tables[f"{name}__malformed"] = bad
    folder = TableStore(spark, staging_root).publish(tables)
    loaded = _counts_of(folder, names, spark, "rows_loaded")
    malformed = _counts_of(folder, [f"{n}__malformed" for n in names], spark, "rows_malformed")
    malformed = malformed.select(F.regexp_replace("table_name", "__malformed$", "").alias("table_name"),
                                 "rows_malformed")
    return loaded.join(malformed, "table_name")


def read_staging_store(spark: SparkSession, staging_root: str, names=STAGING_TABLES) -> dict[str, DataFrame]:
    """The staging tables of the latest committed staging version."""
    return TableStore(spark, staging_root).read_all(names)


def clean_and_store(spark: SparkSession, raw: dict[str, DataFrame], clean_root: str) -> DataFrame:
    """Profile raw staging, then clean it and publish cleaned buyers, sellers and products.

    The profile is computed on the raw rows and stored beside the cleaned
    tables (``staging_profile``); it rejects nothing. Returns, per cleaned
    column, the number of rows whose value changed.
    """
    cleaned = clean_staging(raw)
    tables = {"staging_profile": staging_profile(raw)}
    tables.update({n: cleaned[n] for n in CLEANED_TABLES})
    TableStore(spark, clean_root).publish(tables)
    return cleaning_changes(raw)


def read_clean_staging(spark: SparkSession, raw: dict[str, DataFrame], clean_root: str) -> dict[str, DataFrame]:
    """Raw staging with the cleaned tables taken from the latest clean version."""
    out = dict(raw)
    out.update(TableStore(spark, clean_root).read_all(CLEANED_TABLES))
    return out


def route_items(spark: SparkSession, raw: dict[str, DataFrame], gate_root: str) -> DataFrame:
    """Send each staged item onward or to the anomaly log, naming the rules it fails.

    Publishes ``passed_items`` (items that pass every rule, with their
    columns) and ``anomaly_log`` (the others, with ``failed_rules``) as one
    version under ``gate_root``; every item row lands in exactly one of them.
    Returns ``(order_id, order_item_id, failed_rules, passed)`` read back
    from both tables.
    """
    gate = quality_gate(raw)
    folder = TableStore(spark, gate_root).publish({
        "passed_items": gate.filter(F.col("passed")).drop("failed_rules", "passed"),
        "anomaly_log": gate.filter(~F.col("passed")).drop("passed"),
    })
    passed = spark.read.parquet(table_path(folder, "passed_items")).select(
        "order_id", "order_item_id", F.array().cast("array<string>").alias("failed_rules"),
        F.lit(True).alias("passed"))
    rejected = spark.read.parquet(table_path(folder, "anomaly_log")).select(
        "order_id", "order_item_id", "failed_rules", F.lit(False).alias("passed"))
    return passed.unionByName(rejected)


# ---------------------------------------------------------------- warehouse

def build_pinned_warehouse(stg: dict[str, DataFrame], *,
                           calendar=D.DEFAULT_CALENDAR) -> dict[str, DataFrame]:
    """Build the warehouse (as built, before casts) with every table checkpointed.

    Dimensions are pinned first and the fact is built from the pinned
    dimensions, so its keys are exactly those stored in the dimensions.
    """
    spark = stg["purchases"].sparkSession
    ensure_checkpoint_root(spark)
    # The label maps and the calendar are small and deterministic: recomputing
    # them is cheaper than pinning them.
    status_labels = D.status_labels(stg["purchases"])
    payment_labels = D.payment_type_labels(stg["order_payments"])
    dims = {
        "dim_date": D.dim_date(spark, *calendar),
        "dim_customer": D.dim_customer(stg["buyers"]),
        "dim_seller": D.dim_seller(stg["sellers"]),
        "dim_product": D.dim_product(stg["products"], stg["category_translation"]),
        "dim_order_status": D.dim_order_status(stg["purchases"], status_labels),
        "dim_payment_type": D.dim_payment_type(stg["order_payments"], payment_labels),
    }
    # The dimensions are independent: pin them concurrently.
    pinned = [n for n in dims if n != "dim_date"]
    with ThreadPoolExecutor(max_workers=len(pinned)) as pool:
        for name, df in zip(pinned, pool.map(lambda n: dims[n].checkpoint(), pinned)):
            dims[name] = df
    # Numbering the fact pins it, so it needs no checkpoint of its own.
    return {**dims, "fact_sales": fact_sales(stg, dims, status_labels=status_labels, payment_labels=payment_labels)}


def full_refresh(spark: SparkSession, stg: dict[str, DataFrame], warehouse_root: str, *,
                 calendar=D.DEFAULT_CALENDAR) -> DataFrame:
    """Rebuild, validate and publish the star schema from cleaned staging.

    Every unique key, foreign key and column rule is checked before anything
    is published; a violation raises :class:`ValidationError` and leaves the
    previous warehouse version current. The drop report (staged items left
    out of the fact, by reason) is published with the tables. Returns
    ``(table_name, rows)`` for the seven tables, read back from storage.
    """
    raw = build_pinned_warehouse(stg, calendar=calendar)
    wh = {n: with_defaults(raw[n], n) for n in WAREHOUSE_TABLES}
    failures = validation_report(raw, wh).filter(F.col("violations") > 0).collect()
    if failures:
        detail = ", ".join(f"{r['check']} {r['rule']}: {r['violations']}" for r in failures)
        raise ValidationError(f"warehouse not published; violations: {detail}")
    tables = dict(wh)
    tables["fact_drop_report"] = fact_drop_report(stg, raw)
    folder = TableStore(spark, warehouse_root).publish(tables)
    return _counts_of(folder, WAREHOUSE_TABLES, spark)


def load_tables(spark: SparkSession, sources: dict[str, DataFrame], warehouse_root: str) -> dict[str, DataFrame]:
    """Publish warehouse tables from sources that may leave out columns; all of them or none.

    Missing columns take their declared defaults (see
    :func:`starmart.plans.warehouse.with_defaults`). A null in a column that
    may not be null, or a value outside its declared length or type, fails the
    load. Returns the tables as stored.
    """
    tables = {name: with_defaults(df, name) for name, df in sources.items()}
    checks = union_all([column_rule_checks(df, name, WAREHOUSE_CONTRACTS[name]) for name, df in sources.items()])
    failures = checks.filter(F.col("violations") > 0).collect()
    if failures:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['violations']}" for r in failures)
        raise ValidationError(f"nothing loaded; violations: {detail}")
    store = TableStore(spark, warehouse_root)
    store.publish(tables)
    return store.read_all(tables)


def read_warehouse(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The seven tables of the latest published warehouse."""
    return TableStore(spark, warehouse_root).read_all(WAREHOUSE_TABLES)


def report_refresh(spark: SparkSession, warehouse_root: str, report_root: str) -> DataFrame:
    """Recompute the nine standard reports from the stored warehouse and publish them."""
    wh = read_warehouse(spark, warehouse_root)
    folder = TableStore(spark, report_root).publish(
        {name: build(wh) for name, build in STANDARD_REPORTS.items()})
    return _counts_of(folder, STANDARD_REPORTS, spark).withColumnRenamed("table_name", "report_name")


def roundtrip(spark: SparkSession, wh: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Store the warehouse tables under ``root`` (replacing copies) and read them back."""
    for name in WAREHOUSE_TABLES:
        write_table(wh[name], root, name)
    return {name: spark.read.parquet(table_path(root, name)) for name in WAREHOUSE_TABLES}


def nightly_refresh(spark: SparkSession, csv_root: str, out_root: str, *,
                    calendar=D.DEFAULT_CALENDAR) -> DataFrame:
    """CSV exports to staging, profile, cleaning, warehouse and reports in one run.

    Each layer is published atomically under ``out_root`` (``staging``,
    ``clean``, ``warehouse``, ``reports``). A run that stops part-way leaves
    the previous versions current; running it again recomputes every step
    from the inputs, so the final tables equal those of one uninterrupted
    run. A validation failure raises before the warehouse and reports are
    published. Returns ``(layer, table_name, rows)`` per table written.
    """
    out = out_root.rstrip("/")
    landed = land_staging(spark, csv_root, f"{out}/staging")
    raw = read_staging_store(spark, f"{out}/staging")
    clean_and_store(spark, raw, f"{out}/clean")
    stg = read_clean_staging(spark, raw, f"{out}/clean")
    warehouse = full_refresh(spark, stg, f"{out}/warehouse", calendar=calendar)
    reports_written = report_refresh(spark, f"{out}/warehouse", f"{out}/reports")
    return union_all([
        landed.select(F.lit("staging").alias("layer"), "table_name",
                      F.col("rows_loaded").alias("rows")),
        warehouse.select(F.lit("warehouse").alias("layer"), "table_name", "rows"),
        reports_written.select(F.lit("report").alias("layer"),
                               F.col("report_name").alias("table_name"), "rows"),
    ])


# ---------------------------------------------------------------- increments

def _max_key(df: DataFrame, key: str) -> int:
    """Largest key of a stored table (0 when empty): one aggregate, one value."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def _append_members(existing: DataFrame, candidates: DataFrame, natural: str, key: str,
                    rows: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Candidate rows whose natural key is new, keyed above the existing maximum.

    ``rows`` turns staged candidates into dimension rows; it is given the new
    ones only, so the known ones are not searched for repeats. A null natural
    key counts as a value, so it is appended once. The new rows are found once
    and stored, as numbering reads them several times.
    """
    known = existing.select(F.col(natural).alias("_known"))
    new = candidates.join(known, candidates[natural].eqNullSafe(known["_known"]), "left_anti")
    new = pin(rows(new) if rows else new, f"new-{natural}")
    start = _max_key(existing, key) + 1
    return with_dense_key(new, [natural], key, start=start, key_type="long")


def _member_candidates(stg: dict[str, DataFrame]) -> list[tuple]:
    """Per dimension of members: its name, natural id, key, candidates and what makes them its rows.

    Category labels depend on all products, so those are labelled beforehand.
    """
    return [("dim_customer", "customer_id", "customer_key", stg["buyers"], D.customer_rows),
            ("dim_seller", "seller_id", "seller_key", stg["sellers"], D.seller_rows),
            ("dim_product", "product_id", "product_key",
             D.product_rows(stg["products"], stg["category_translation"]), None)]


def incremental_fact_load(spark: SparkSession, stg: dict[str, DataFrame],
                          warehouse_root: str) -> DataFrame:
    """Append fact rows for items not yet in the stored fact, and new dimension members.

    ``warehouse_root`` holds plain tables (``<table>.parquet``) written by an
    earlier load. New customers, sellers, products, statuses and payment
    types are appended first, keyed above their dimension's maximum in
    natural-key order. Items whose ``(order_id, order_item_id)`` is stored are
    dropped next, and only the orders, payments and reviews of the others are
    joined; those kept by the fact rules are appended with ``sales_key``
    values above the stored maximum. Existing rows are never rewritten. New
    rows are found by an anti join on natural keys and on the fact grain, so
    a rerun, or a restart after a stop, appends nothing twice.
    Returns the fact as stored after the load.
    """
    def stored(name: str) -> DataFrame:
        return spark.read.parquet(table_path(warehouse_root, name))

    dims = {n: stored(n) for n in WAREHOUSE_TABLES if n.startswith("dim_")}
    for name, natural, key, candidates, rows in _member_candidates(stg):
        new = _append_members(dims[name], candidates, natural, key, rows)
        conform(new, name).write.mode("append").parquet(table_path(warehouse_root, name))

    # Statuses and payment types: a group is new when no stored label matches it.
    status_labels = D.status_labels(stg["purchases"])
    payment_labels = D.payment_type_labels(stg["order_payments"])
    for name, labels, natural, key, label in (
            ("dim_order_status", status_labels, "status", "status_key", "status"),
            ("dim_payment_type", payment_labels, "payment_type", "payment_key", "label")):
        groups = labels.select(F.col(label).alias(natural)).distinct()
        unmatched = collated_lookup(groups.withColumnRenamed(natural, "_g"), "_g",
                                    dims[name].select(F.col(natural).alias("_stored")), "_stored")
        new = unmatched.filter(F.col("_stored").isNull()).select(F.col("_g").alias(natural))
        if name == "dim_order_status":
            new = new.withColumn("is_delivered", F.when(
                F.collate(F.col("status"), "UNICODE_CI_AI_RTRIM")
                == F.collate(F.lit("delivered"), "UNICODE_CI_AI_RTRIM"), 1).otherwise(0))
        keyed = with_dense_key(new, [natural], key, start=_max_key(dims[name], key) + 1,
                               key_type="long")
        conform(keyed, name).write.mode("append").parquet(table_path(warehouse_root, name))

    dims = {n: stored(n) for n in dims}
    # Map every staged spelling onto the stored group it matches.
    status_map = collated_lookup(status_labels.select("order_status"), "order_status",
                                 dims["dim_order_status"].select("status"), "status")
    payment_map = collated_lookup(payment_labels.select("payment_type"), "payment_type",
                                  dims["dim_payment_type"].select(
                                      F.col("payment_type").alias("label")), "label")
    grain = ["order_id", "order_item_id"]
    stored_fact = stored("fact_sales")
    # Stored as files, so that Spark knows their size: a few new orders are broadcast
    # to the orders, payments and reviews instead of shuffling those.
    new_items = pin(stg["order_items"].join(stored_fact.select(*grain), grain, "left_anti"), "new-items")
    new_orders = pin(new_items.select("order_id").distinct(), "new-orders")
    batch = {**stg, "order_items": new_items,
             **{name: stg[name].join(new_orders, "order_id", "left_semi")
                for name in ("purchases", "order_payments", "order_reviews")}}
    new_rows = fact_sales(batch, dims, status_labels=status_map, payment_labels=payment_map, number_rows=False)
    appended = with_row_number(new_rows, grain, "sales_key", start=_max_key(stored_fact, "sales_key") + 1)
    conform(appended, "fact_sales").write.mode("append").parquet(table_path(warehouse_root, "fact_sales"))
    return stored("fact_sales")


def _refreshed_labels(stored: DataFrame, labels: DataFrame, label: str, key: str) -> DataFrame:
    """A stored table of labels brought up to date: ``key`` and ``label``.

    A group that is stored keeps its key and takes the label given now; a new
    one gets a key above the stored maximum; one no longer given stays as it is.
    """
    now = labels.select(F.col(label).alias("_now")).distinct()
    matched = collated_lookup(now, "_now", stored.select(key, F.col(label).alias("_stored")), "_stored")
    known = matched.filter(F.col(key).isNotNull()).select(key, F.col("_now").alias(label))
    new = with_dense_key(matched.filter(F.col(key).isNull()).select(F.col("_now").alias(label)), [label], key,
                         start=_max_key(stored, key) + 1, key_type="long")
    gone = stored.select(key, label).join(known.select(key), key, "left_anti")
    return union_all([known, new.select(key, label), gone])


def load_order_changes(spark: SparkSession, stg: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Bring the published fact up to date with orders that are new or have changed since.

    ``stg`` holds the staging tables as they are now. Stored rows keep their
    ``sales_key`` and take the current values; new items are numbered above
    the stored maximum; items that the fact rules no longer keep leave it.
    Dimension members keep their keys, new ones are added. Returns the fact
    with its status and payment labels and ``change``: ``inserted``, ``updated``
    (status, payment type, delivery or review differ) or ``unchanged``. When
    nothing is new, nothing is published, so a rerun changes nothing.
    """
    ensure_checkpoint_root(spark)
    old = read_warehouse(spark, warehouse_root)
    dims = {"dim_date": old["dim_date"]}
    for name, natural, key, candidates, rows in _member_candidates(stg):
        new = _append_members(old[name], candidates, natural, key, rows)
        dims[name] = old[name].unionByName(conform(new, name)).checkpoint()
    status_labels, payment_labels = D.status_labels(stg["purchases"]), D.payment_type_labels(stg["order_payments"])
    statuses = _refreshed_labels(old["dim_order_status"], status_labels, "status", "status_key")
    delivered = F.when(collated_equals(F.col("status"), F.lit("delivered")), 1).otherwise(0)
    dims["dim_order_status"] = conform(statuses.withColumn("is_delivered", delivered), "dim_order_status").checkpoint()
    types = _refreshed_labels(old["dim_payment_type"], payment_labels.select(F.col("label").alias("payment_type")),
                              "payment_type", "payment_key")
    dims["dim_payment_type"] = conform(types, "dim_payment_type").checkpoint()

    grain, compared = ["order_id", "order_item_id"], ["status_key", "payment_key", "delivery_days", "days_late", "review_score"]
    now = fact_sales(stg, dims, status_labels=status_labels, payment_labels=payment_labels, number_rows=False)
    before = old["fact_sales"].select("sales_key", *grain, *[F.col(c).alias(f"_old_{c}") for c in compared])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in compared])
    change = F.when(F.col("sales_key").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    merged = now.join(before, grain, "left").withColumn("change", change).drop(*[f"_old_{c}" for c in compared]).checkpoint()
    stored, inserted = merged.filter("sales_key is not null"), merged.filter("sales_key is null").drop("sales_key")
    numbered = with_row_number(inserted, grain, "sales_key", start=_max_key(old["fact_sales"], "sales_key") + 1)
    fact = stored.unionByName(numbered)
    if not merged.filter("change <> 'unchanged'").isEmpty() or merged.count() != old["fact_sales"].count():
        TableStore(spark, warehouse_root).publish({**dims, "fact_sales": with_defaults(fact, "fact_sales")})
    return (fact.join(F.broadcast(dims["dim_order_status"]), "status_key")
            .join(F.broadcast(dims["dim_payment_type"]), "payment_key", "left")
            .select(*grain, "change", "status", "payment_type", F.col("total_amount").cast(MONEY).alias("total_amount"),
                    "delivery_days", "days_late", F.col("review_score").cast("tinyint").alias("review_score")))


def upsert_customers(spark: SparkSession, existing: DataFrame, batch: DataFrame,
                     dimension_root: str) -> DataFrame:
    """Merge cleaned buyers rows into a stored customer dimension (type 1).

    Batch rows with null ids are ignored and exact repeats count once; an id
    carrying two attribute sets in the batch raises. Ids in the batch take
    its attributes and keep their key; new ids get keys above the old
    maximum in binary id order; other ids are unchanged. The merged
    dimension is published as a new version of the store at
    ``dimension_root`` (replacing the old one for readers), so applying the
    same batch again gives the same dimension.
    """
    rows = (batch.filter(F.col("customer_id").isNotNull())
            .select("customer_id", "customer_unique_id",
                    F.col("customer_zip_code_prefix").alias("zip_prefix"),
                    F.col("customer_city").alias("city"), F.col("customer_state").alias("state")))
    # Dealt by id once: repeats, conflicts and stored keys are all found there.
    rows = (rows.repartition("customer_id").distinct()
            .withColumn("_sets", F.count(F.lit(1)).over(Window.partitionBy("customer_id"))))
    matched = pin(rows.join(existing.select("customer_key", "customer_id"), "customer_id", "left"), "customer-batch")
    conflicts = matched.filter(F.col("_sets") > 1).select("customer_id").distinct().limit(5).collect()
    if conflicts:
        ids = ", ".join(r["customer_id"] for r in conflicts)
        raise ValueError(f"customer ids with conflicting attributes in the batch: {ids}")
    updated = matched.filter(F.col("customer_key").isNotNull())
    added = with_row_number(matched.filter(F.col("customer_key").isNull()).drop("customer_key"), ["customer_id"],
                            "customer_key", start=_max_key(existing, "customer_key") + 1)
    untouched = existing.join(matched.select("customer_id"), "customer_id", "left_anti")
    cols = ["customer_key", "customer_id", "customer_unique_id", "zip_prefix", "city", "state"]
    merged = union_all([untouched.select(*cols), updated.select(*cols), added.select(*cols)])
    store = TableStore(spark, dimension_root)
    store.publish({"dim_customer": conform(merged, "dim_customer")})
    return store.read("dim_customer")

