"""Self-contained runs of the writing jobs: each reads the staging tables under ``root``.

Every run writes into a new folder from :func:`starmart.session.run_folder`
(beneath the session's shared checkpoint folder) and returns what its job
returns. They suit scheduled one-off runs and smoke checks; production
pipelines call the jobs in :mod:`starmart.plans.refresh` with their own
output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import locations, models, orders, refresh, reports, sellers, summaries
from starmart.plans.jobs import cleaned_staging, reporting_warehouse, sales_warehouse, staging, warehouse
from starmart.session import ensure_checkpoint_root, run_folder
from starmart.sources.tables import pin, read_staging


def staging_clean_run(spark: SparkSession, root: str) -> DataFrame:
    """Profile and clean staging, publish the cleaned tables; changed rows per column."""
    return refresh.clean_and_store(spark, staging(spark, root), run_folder(spark, "clean"))


def quality_gate_run(spark: SparkSession, root: str) -> DataFrame:
    """Route staged items to passed items or the anomaly log; the routing per item."""
    return refresh.route_items(spark, staging(spark, root), run_folder(spark, "gate"))


def full_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Build, validate and publish the warehouse; rows per table."""
    ensure_checkpoint_root(spark)
    return refresh.full_refresh(spark, cleaned_staging(spark, root), run_folder(spark, "warehouse"))


def roundtrip_run(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse twice in one place and read the fact back."""
    folder = run_folder(spark, "roundtrip")
    wh = warehouse(spark, root)
    refresh.roundtrip(spark, wh, folder)
    return refresh.roundtrip(spark, wh, folder)["fact_sales"]


def report_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish a warehouse, then recompute and publish the nine reports from it."""
    ensure_checkpoint_root(spark)
    wh_root = run_folder(spark, "warehouse")
    refresh.full_refresh(spark, cleaned_staging(spark, root), wh_root)
    return refresh.report_refresh(spark, wh_root, run_folder(spark, "reports"))


def review_score_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit and keep the low-review model; scores of the held-out orders."""
    ensure_checkpoint_root(spark)
    wh = dict(reporting_warehouse(spark, root))
    wh["fact_sales"] = pin(wh["fact_sales"], "review-sales")  # the features summarise it twice
    path = run_folder(spark, "review-model")
    return models.review_score_model(wh, reports.order_summary(wh), path)[1]


def late_delivery_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit and keep the late-delivery model; scores of the held-out orders."""
    ensure_checkpoint_root(spark)
    wh = sales_warehouse(spark, root)
    path = run_folder(spark, "late-model")
    return models.late_delivery_model(wh, staging(spark, root)["purchases"], path)[1]


def seller_history_run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed of seller changes to a new history table; the history as stored."""
    tables = read_staging(spark, root, ["sellers", "seller_changes"])
    return sellers.apply_seller_changes(spark, tables["sellers"], tables["seller_changes"], run_folder(spark, "sellers"))


def sales_cube_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sales cube as a report table; the cube as stored."""
    return summaries.store_sales_cube(spark, sales_warehouse(spark, root, "payment_key"), run_folder(spark, "cube"))


def payment_allocation_run(spark: SparkSession, root: str) -> DataFrame:
    """Split payments over items and publish the split; the table as stored."""
    tables = read_staging(spark, root, ["order_items", "order_payments"])
    return orders.store_payment_allocation(spark, tables["order_items"], tables["order_payments"],
                                           run_folder(spark, "allocation"))


def dim_location_run(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the location dimension; the table as stored."""
    tables = read_staging(spark, root, locations.SOURCES)
    return locations.store_dim_location(spark, tables, run_folder(spark, "locations"))


def delivery_promise_run(spark: SparkSession, root: str) -> DataFrame:
    """Learn and keep the delivery days to promise; those of the held-out orders."""
    ensure_checkpoint_root(spark)
    return models.delivery_promise(sales_warehouse(spark, root), run_folder(spark, "promises"))
