"""As-of join: the version of a thing that was in force at the time of each row.

An equi-join on the key would pair every row with every version of its key
before the times are compared, and a window per key would put all rows of a
busy key into one task. Instead, rows and version starts are sorted together by
key and time over range partitions, which split a busy key by time. Each row
takes the last version start before it: mostly from its own partition, else
the one carried over from earlier partitions, a table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import over_ranges
from starmart.session import ensure_checkpoint_root


def version_in_force(rows: DataFrame, key: str, time: str, history: DataFrame, values: list[str]) -> DataFrame:
    """Add ``values`` of the ``history`` row in force for ``key`` at ``time``.

    ``history`` has ``key``, ``valid_from`` (null: since ever) and ``valid_to``
    (null: still), which its version no longer covers. Versions of one key don't
    overlap. Every row stays; without a version in force, a key or a time, the
    values are null. Columns of ``rows`` named as one of ``values`` are replaced.
    """
    rows = rows.drop(*values)
    start = F.struct(F.col(key).alias("key"), "valid_to", *values)
    starts = history.select(F.col(key).alias("_key"), F.col("valid_from").alias("_time"), F.lit(0).alias("_is_row"),
                            F.lit(0).cast("long").alias("_spread"), start.alias("_start"))
    moments = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_is_row"),
                          F.xxhash64(*rows.columns).alias("_spread"), F.struct(*rows.columns).alias("_row"))
    both = starts.unionByName(moments, allowMissingColumns=True)
    ensure_checkpoint_root(rows.sparkSession)
    ordered = over_ranges(both, ["_key", "_time", "_is_row", "_spread"]).checkpoint()

    ends = ordered.groupBy("_part").agg(F.max_by("_start", F.when(F.col("_start").isNotNull(), F.col("_pos"))).alias("_end"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_part", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (ordered.withColumn("_start", F.last("_start", ignorenulls=True).over(so_far))
             .filter(F.col("_is_row") == 1)
             .join(F.broadcast(carried), "_part")
             .withColumn("_start", F.coalesce("_start", "_carried")))
    in_force = ((F.col("_start.key") == F.col("_key")) & F.col("_time").isNotNull()
                & (F.col("_start.valid_to").isNull() | (F.col("_start.valid_to") > F.col("_time"))))
    return found.select("_row.*", *[F.when(in_force, F.col(f"_start.{v}")).alias(v) for v in values])
