"""Profiling of raw staging and validation of the built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_timestamp
from starmart.functions.text import fold
from starmart.operators import quality as Q
from starmart.sources.schemas import (FACT_FOREIGN_KEYS, PROFILED_TABLES,
                                      WAREHOUSE_CONTRACTS, WAREHOUSE_TABLES)

# Unique keys of the warehouse: (table, key columns, compared under the label collation).
UNIQUE_KEYS = (
    ("dim_date", ("date_key",), False),
    ("dim_date", ("full_date",), False),
    ("dim_customer", ("customer_key",), False),
    ("dim_customer", ("customer_id",), False),
    ("dim_seller", ("seller_key",), False),
    ("dim_seller", ("seller_id",), False),
    ("dim_product", ("product_key",), False),
    ("dim_product", ("product_id",), False),
    ("dim_order_status", ("status_key",), False),
    ("dim_order_status", ("status",), True),
    ("dim_payment_type", ("payment_key",), False),
    ("dim_payment_type", ("payment_type",), True),
    ("fact_sales", ("sales_key",), False),
    ("fact_sales", ("order_id", "order_item_id"), False),
)


def invalid_amount(items: DataFrame) -> F.Column:
    return (F.col("price") <= 0) | (F.col("freight_value") < 0)


def dq_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows of each of the seven profiled staging tables."""
    return Q.row_counts(raw, PROFILED_TABLES)


def dq_duplicate_customers(raw: dict[str, DataFrame]) -> DataFrame:
    return Q.duplicate_keys(raw["buyers"], ["customer_id"])


def dq_duplicate_products(raw: dict[str, DataFrame]) -> DataFrame:
    return Q.duplicate_keys(raw["products"], ["product_id"])


def dq_duplicate_items(raw: dict[str, DataFrame]) -> DataFrame:
    return Q.duplicate_keys(raw["order_items"], ["order_id", "order_item_id"])


def dq_missing_values(raw: dict[str, DataFrame]) -> DataFrame:
    return Q.missing_count(raw["products"], "product_category_name", "products_without_category")


def dq_orphans(raw: dict[str, DataFrame]) -> DataFrame:
    return Q.orphan_count(raw["order_items"], raw["products"], "product_id",
                          "items_without_product")


def dq_invalid_amounts(raw: dict[str, DataFrame]) -> DataFrame:
    items = raw["order_items"]
    return Q.violation_count(items, invalid_amount(items), "invalid_items")


def staging_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """The raw-staging profile as one report of ``(check, table_name, value)`` rows."""
    def tagged(df: DataFrame, check: str, table: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                         F.col("value").cast("long").alias("value"))

    counts = Q.row_counts(raw, PROFILED_TABLES, "value").select(
        F.lit("row_count").alias("check"), "table_name", "value")
    parts = [
        counts,
        tagged(Q.duplicate_key_count(raw["buyers"], ["customer_id"]), "duplicate_key", "buyers"),
        tagged(Q.duplicate_key_count(raw["products"], ["product_id"]), "duplicate_key", "products"),
        tagged(Q.duplicate_key_count(raw["order_items"], ["order_id", "order_item_id"]),
               "duplicate_key", "order_items"),
        tagged(Q.missing_count(raw["products"], "product_category_name"),
               "missing_category", "products"),
        tagged(Q.orphan_count(raw["order_items"], raw["products"], "product_id"),
               "orphan_item", "order_items"),
        tagged(Q.violation_count(raw["order_items"], invalid_amount(raw["order_items"])),
               "invalid_amount", "order_items"),
    ]
    return Q.union_all(parts)


def check_unique_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """Violations per unique key of the warehouse, named ``table:col+col``."""
    rules: dict[str, dict[str, list[F.Column]]] = {}
    for table, keys, folded in UNIQUE_KEYS:
        if set(keys) <= set(wh[table].columns):
            rules.setdefault(table, {})[f"{table}:{'+'.join(keys)}"] = [
                fold(k) if folded else F.col(k) for k in keys]
    return Q.union_all([Q.unique_violations(wh[table], keys) for table, keys in rules.items()])


def check_foreign_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null foreign key matches no dimension row, per key."""
    parents = {column: (wh[parent], key) for column, (parent, key) in FACT_FOREIGN_KEYS.items()}
    return Q.foreign_key_violations(wh["fact_sales"], parents).withColumnRenamed("rule", "foreign_key")


def check_column_contract(wh_raw: dict[str, DataFrame]) -> DataFrame:
    """Not-null, length and range violations of the warehouse columns as built."""
    return Q.union_all([Q.column_rule_checks(wh_raw[t], t, WAREHOUSE_CONTRACTS[t])
                        for t in WAREHOUSE_TABLES])


def quality_gate(raw: dict[str, DataFrame]) -> DataFrame:
    """Each staged item (all its columns) with the rules it fails and whether it passes.

    Rules: ``unknown_order``; ``no_purchase_time`` and ``unknown_customer``
    (only for known orders); ``unknown_product``; ``unknown_seller``;
    ``bad_amount`` (a missing amount, a non-positive price or a negative
    freight). Ids compare exactly.
    """
    def present(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(col).filter(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))

    orders = (raw["purchases"].select(
                  "order_id", "customer_id",
                  parse_timestamp("order_purchase_timestamp").isNotNull().alias("_has_time"))
              .join(present(raw["buyers"], "customer_id", "_customer"), "customer_id", "left")
              .select("order_id", "_has_time", "_customer", F.lit(True).alias("_order")))
    items = (raw["order_items"]
             .join(orders, "order_id", "left")
             .join(present(raw["products"], "product_id", "_product"), "product_id", "left")
             .join(present(raw["sellers"], "seller_id", "_seller"), "seller_id", "left"))
    known = F.col("_order").isNotNull()
    rules = F.col("price").isNull() | F.col("freight_value").isNull() | invalid_amount(items)
    failed = Q.failed_rules({
        "bad_amount": rules,
        "no_purchase_time": known & ~F.col("_has_time"),
        "unknown_customer": known & F.col("_customer").isNull(),
        "unknown_order": ~known,
        "unknown_product": F.col("_product").isNull(),
        "unknown_seller": F.col("_seller").isNull(),
    })
    return items.select(*raw["order_items"].columns, failed.alias("failed_rules"),
                        (F.size(failed) == 0).alias("passed"))


def validation_report(wh_raw: dict[str, DataFrame], wh: dict[str, DataFrame]) -> DataFrame:
    """All constraint checks of a built warehouse as ``(check, rule, violations)`` rows."""
    unique = check_unique_keys(wh).select(F.lit("unique").alias("check"), "rule", "violations")
    foreign = check_foreign_keys(wh).select(F.lit("foreign_key").alias("check"),
                                            F.col("foreign_key").alias("rule"), "violations")
    columns = check_column_contract(wh_raw).select(
        F.lit("column").alias("check"),
        F.concat_ws(":", "table_name", "column_name", "rule").alias("rule"), "violations")
    return Q.union_all([unique, foreign, columns])
