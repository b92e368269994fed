"""Conformed labels: one label per group of spellings equal under a collation.

Statuses, payment types and states arrive as ``delivered``, ``Delivered`` and
``DELIVERED ``. They form one group when case, accents and trailing spaces are
ignored, and the group is named by its most frequent spelling (ties to the
smallest in binary order).

Collation-aware grouping sorts rather than hashes, so it is applied only to
the small table of distinct spellings: the large input is first reduced by a
plain hash aggregate on the raw value, and rows are later matched to their
label by an exact (binary) join on the raw value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import LABEL_COLLATION, fold


def spelling_counts(df: DataFrame, value: str, weight: Column | None = None) -> DataFrame:
    """Distinct non-null spellings of ``value`` with their weight (row count by default)."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (df.filter(F.col(value).isNotNull())
            .groupBy(value).agg(agg.alias("_weight")))


def label_spellings(counts: DataFrame, value: str, label: str) -> DataFrame:
    """Map each spelling in ``counts`` (``value``, ``_weight``) to its group label."""
    group = Window.partitionBy(fold(value)).orderBy(F.desc("_weight"), F.col(value).asc())
    return counts.select(value, F.first(value).over(group).alias(label))


def conformed_labels(df: DataFrame, value: str, label: str,
                     weight: Column | None = None) -> DataFrame:
    """Spelling-to-label map for ``value``: one row per distinct non-null spelling."""
    return label_spellings(spelling_counts(df, value, weight), value, label)


def collated_equals(a: Column, b: Column) -> Column:
    """Equality ignoring case, accents and trailing spaces."""
    return F.collate(a, LABEL_COLLATION) == F.collate(b, LABEL_COLLATION)


def collated_lookup(df: DataFrame, value: str, dim: DataFrame, dim_value: str) -> DataFrame:
    """Left-join ``dim`` to ``df`` where ``df[value]`` equals ``dim[dim_value]`` under the collation.

    The collated comparison runs between the distinct spellings of ``value``
    and the dimension only; rows then pick up the match by an exact join on
    the raw spelling. A null ``value`` matches nothing.
    """
    spellings = df.select(F.col(value).alias("_spelling")).filter(
        F.col("_spelling").isNotNull()).distinct()
    matches = spellings.join(dim, collated_equals(spellings["_spelling"], dim[dim_value]))
    return df.join(matches, df[value] == matches["_spelling"], "left").drop("_spelling")
