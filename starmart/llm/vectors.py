"""Arrow columns of vectors as numpy matrices, and blocks of crowded buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unit_matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of each length that occurs in the column.

    Null, empty and zero vectors are left out, as are those with a component
    that is null or not finite.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = column.offsets.to_numpy()[:-1]
    values = column.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        largest = np.abs(matrix).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        matrix = matrix[good] / largest[good][:, None]
        yield rows[good], matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


def pack(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column of lists, one per row."""
    cuts = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(cuts, pa.array(np.ascontiguousarray(matrix).ravel()))


def unpack(column: pa.Array) -> np.ndarray:
    """The matrix of a column of equally long lists."""
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def in_blocks(rows: DataFrame, keys: list[str], block_rows: int, key: Column) -> DataFrame:
    """Add ``blocks``, how many blocks its bucket is split into, and ``block`` to each row.

    A bucket (rows equal in ``keys``) is split so that a block holds about
    ``block_rows`` rows, however crowded the bucket is.
    """
    crowded = (rows.groupBy(*keys).count().where(F.col("count") > block_rows)
               .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    return (rows.join(crowded, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int")))
