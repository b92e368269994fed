"""Dense surrogate keys without a single-partition window.

``row_number() over (order by k)`` would pull every row into one task. The
operator instead takes the distinct natural keys, range-partitions them,
sorts each partition, numbers keys inside their partition and adds the sizes
of all earlier partitions as an offset. The per-partition sizes form a table
with one row per partition, so broadcasting it is bounded by the partition
count, not by the data. The numbered keys are then joined back to the rows.

The sizes and the numbering read the very same range-partitioned key table,
so Spark plans the range shuffle once and reuses it: both sides see the same
sampled range bounds, also when a lost executor forces a stage to re-run.
(Where exchange reuse is switched off, the numbered table is checkpointed
instead.)
Keys are dense ranks from ``start`` in ascending binary order of the natural
key, so they depend only on the set of keys, not on how the input is split or
ordered. Equal natural keys (including nulls, which sort first) share a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_root

_ROW_ID_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_distinct(keys: DataFrame, order_by: list[str], name: str, *,
                    start: int = 1, key_type: str = "int",
                    num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``keys`` (distinct values of ``order_by``) from ``start``.

    ``keys`` must hold each value of ``order_by`` once and nothing else.
    """
    ranged = over_ranges(keys, order_by, num_partitions)
    if keys.sparkSession.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        # Without exchange reuse the two uses below would each sample their own
        # range bounds; pin one numbering in the shared checkpoint folder.
        ensure_checkpoint_root(keys.sparkSession)
        ranged = ranged.checkpoint()
    return _numbered(ranged, name, start, key_type).select(*order_by, name)


def over_ranges(df: DataFrame, order_by: list[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` sorted over range partitions, with each row's partition and place in it."""
    return (df.repartitionByRange(_partition_count(df, num_partitions), *order_by)
            .sortWithinPartitions(*order_by)
            .withColumn("_row_id", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright("_row_id", _ROW_ID_BITS))
            .withColumn("_pos", F.col("_row_id").bitwiseAND((1 << _ROW_ID_BITS) - 1)))


def _numbered(ranged: DataFrame, name: str, start: int, key_type: str) -> DataFrame:
    """Number ranged rows by adding the sizes of all earlier partitions."""
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast(key_type))


def with_dense_key(df: DataFrame, order_by: list[str], name: str, *,
                   start: int = 1, key_type: str = "int",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name``, the dense rank from ``start`` of ``order_by`` in binary order.
    """
    keys = df.select(*order_by).distinct()
    numbered = number_distinct(keys, order_by, name, start=start, key_type=key_type,
                               num_partitions=num_partitions)
    cond = reduce(lambda a, b: a & b,
                  [df[c].eqNullSafe(numbered[c]) for c in order_by])
    return df.join(numbered, cond, "inner").drop(*[numbered[c] for c in order_by])


def with_vocabulary_key(df: DataFrame, label: str, name: str) -> DataFrame:
    """Add ``name``, the rank from 1 of ``label``, to a table of a few known labels.

    One window numbers all rows, so this is for vocabularies (statuses,
    payment types), whose size does not follow the data.
    """
    return df.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(label).asc_nulls_first())).cast("long"))


def with_row_number(df: DataFrame, order_by: list[str], name: str, *,
                    start: int = 1, key_type: str = "long",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering every row from ``start`` in ``order_by`` order.

    Unlike :func:`with_dense_key`, rows sharing a natural key still get
    distinct numbers (in an unspecified order among themselves). The rows are
    range-partitioned once and checkpointed, then numbered in place.
    """
    ensure_checkpoint_root(df.sparkSession)
    ranged = over_ranges(df, order_by, num_partitions).checkpoint()
    return _numbered(ranged, name, start, key_type).select(*df.columns, name)
