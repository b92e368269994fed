"""Aggregates that pick one row per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dominant_value(df: DataFrame, key: str, label: str, weight: str,
                   total: str = "total") -> DataFrame:
    """Per ``key``, the ``label`` whose rows carry the largest summed ``weight``.

    Rows are summed per (key, label) first, so the winner has the largest
    total, not the largest single row. Ties go to the smallest label in
    binary order, a named label beats a null one, and a group whose weights
    are all null never beats one with a sum. Both steps are partial
    aggregates, so a key with very many rows is reduced before any shuffle.
    Returns ``key``, ``label`` and ``total`` (the winning sum).
    """
    per_label = df.groupBy(key, label).agg(F.sum(weight).alias("_total"))
    winner = F.min(F.struct(
        F.col("_total").isNull().alias("no_total"),
        (-F.col("_total")).alias("neg_total"),
        F.col(label).isNull().alias("no_label"),
        F.col(label).alias("label"),
        F.col("_total").alias("total")))
    return (per_label.groupBy(key).agg(winner.alias("_w"))
            .select(key, F.col("_w.label").alias(label), F.col("_w.total").alias(total)))
