"""Intermediate tables in the cluster's shared checkpoint folder, and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from starmart.sources.tables import pin


__all__ = ["pin", "with_columns"]


def with_columns(df: DataFrame, **columns: DataType) -> StructType:
    """The schema of ``df`` followed by new columns."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in columns.items())])
