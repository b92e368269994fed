"""Staging layer: cleaning rules and the staging profile.

Profiling runs on the raw rows; cleaning then trims and lower-cases the
customer and seller cities and turns blank product categories into null. All
other columns, and every row (repeats included), pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import blank_to_null, normalize_text

# Cleaned columns per staging table.
CLEANED_COLUMNS = {
    "buyers": ("customer_city",),
    "sellers": ("seller_city",),
    "products": ("product_category_name",),
}


def clean_city_names(buyers: DataFrame, column: str = "customer_city") -> DataFrame:
    """Trim U+0020 spaces from both ends of a city and lower-case it; keep accents."""
    return buyers.withColumn(column, normalize_text(column))


def clean_blank_to_null(products: DataFrame,
                        column: str = "product_category_name") -> DataFrame:
    """Null for an empty or spaces-only category; any other value untouched."""
    return products.withColumn(column, blank_to_null(column))


def clean_staging(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staging after the cleaning rules; tables without a rule are unchanged."""
    out = dict(stg)
    out["buyers"] = clean_city_names(stg["buyers"], "customer_city")
    out["sellers"] = clean_city_names(stg["sellers"], "seller_city")
    out["products"] = clean_blank_to_null(stg["products"])
    return out


def cleaning_changes(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows whose cleaned value differs from the raw one, per cleaned column.

    Cleaning is a row-wise projection, so the rule is re-applied to the raw
    column inside one scan per table instead of joining two copies.
    """
    rules = {"customer_city": normalize_text, "seller_city": normalize_text,
             "product_category_name": blank_to_null}
    parts = []
    for table, columns in CLEANED_COLUMNS.items():
        df = raw[table]
        for column in columns:
            changed = ~F.col(column).eqNullSafe(rules[column](column))
            parts.append(df.agg(F.count_if(changed).alias("changed"))
                         .select(F.lit(table).alias("table_name"),
                                 F.lit(column).alias("column_name"), "changed"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
