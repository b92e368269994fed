"""Scores by rank among all rows, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import over_ranges
from starmart.session import ensure_checkpoint_root


def share_bounds(rows: DataFrame, value: str, groups: int) -> list:
    """The smallest value that at least ``i / groups`` of all rows lie strictly below, for ``i`` from 1.

    Null where no value has so many rows below it. Distinct values are counted,
    sorted over range partitions and summed up there; one number per partition
    and ``groups - 1`` values are all that comes together. Nulls count as rows
    below all others.
    """
    ensure_checkpoint_root(rows.sparkSession)
    counts = over_ranges(rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n")), [value]).checkpoint()
    sizes = counts.groupBy("_part").agg(F.sum("_n").alias("_size"))
    earlier = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
                           F.sum("_size").over(Window.partitionBy()).alias("_all"))
    so_far = F.sum("_n").over(Window.partitionBy("_part").orderBy("_pos")) - F.col("_n")
    below = (counts.withColumn("_below", so_far).join(F.broadcast(earlier), "_part")
             .withColumn("_below", F.col("_below") + F.col("_offset")))
    return list(below.agg(*[F.min(F.when(F.col("_below") * groups >= F.col("_all") * i, F.col(value)))
                            for i in range(1, groups)]).first())


def rank_score(rows: DataFrame, value: str, groups: int = 5) -> Column:
    """A score from 1 (smallest values) to ``groups``; equal values get equal scores.

    The score is 1 plus the whole part of ``groups * k / n``, where ``k`` of the
    ``n`` rows have a smaller value. Evaluates ``rows`` once.
    """
    steps = [F.when(F.col(value) >= F.lit(bound), 1).otherwise(0)
             for bound in share_bounds(rows, value, groups) if bound is not None]
    return sum(steps, F.lit(1)).cast("int")
