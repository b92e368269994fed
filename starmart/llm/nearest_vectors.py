"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) sends a unit vector to its nearest signed axis, which is its bucket.
Each of several tables has its own rotation. A query also probes the buckets
of its next nearest axes, and all it meets are ranked by exact cosine. A query
that meets too few rows this way is compared with all of them, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.pins import pin
from starmart.llm.vectors import in_blocks, pack, unit_matrices, unpack

BLOCK_ROWS = 4000


def hadamard(matrix: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = matrix.shape[1], 1
    while step < width:
        pairs = matrix.reshape(len(matrix), width // (2 * step), 2, step)
        matrix = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]],
                                axis=2).reshape(len(matrix), width)
        step *= 2
    return matrix / np.sqrt(width)


def nearest_axes(units: np.ndarray, table: int, probes: int, seed: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each rotated vector, nearest first."""
    width = 1 << max(0, int(units.shape[1] - 1).bit_length())
    turned = np.pad(units, ((0, 0), (0, width - units.shape[1])))
    random = np.random.default_rng([seed, table])
    for _ in range(3):
        turned = hadamard(turned * random.choice([-1.0, 1.0], width))
    sides = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-sides, axis=1, kind="stable")[:, :probes]


def _hashed(vectors: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """One row per vector, table and probed bucket, with the unit vector."""

    def place(batches):
        for batch in batches:
            for rows, units in unit_matrices(batch.column("embedding")):
                ids = batch.column("vec_id").take(pa.array(rows))
                for at in range(0, len(rows), 2048):
                    part = units[at:at + 2048]
                    axes = [nearest_axes(part, t, probes, seed) * tables + t for t in range(tables)]
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(at, 2048), pack(np.concatenate(axes, axis=1).astype(np.int64)), pack(part)],
                        ["vec_id", "buckets", "unit"])

    return (vectors.mapInArrow(place, "vec_id bigint, buckets array<bigint>, unit array<double>")
            .select("vec_id", "unit", F.size("unit").alias("size"), F.explode("buckets").alias("bucket")))


def _compared(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of ``stored`` to each of ``asked`` within each block of a common bucket.

    Both have ``bucket``, ``size``, ``vec_id`` and ``unit``. Gives ``query_id``, ``vec_id`` and ``score``.
    """
    keys = ["bucket", "size"]
    stored, asked = (in_blocks(side, keys, BLOCK_ROWS, F.col("vec_id")) for side in (stored, asked))

    def blocks_of(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.max("blocks").alias(name))

    def all_of(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    left = (asked.join(blocks_of(stored, "stored"), keys).withColumn("s", all_of("stored"))
            .select(*keys, F.col("block").alias("a"), "s", F.lit(True).alias("query"), "vec_id", "unit"))
    right = (stored.join(blocks_of(asked, "asked"), keys).withColumn("a", all_of("asked"))
             .select(*keys, "a", F.col("block").alias("s"), F.lit(False).alias("query"), "vec_id", "unit"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches)).combine_chunks()
        query = group.column("query").to_numpy()
        ids, unit = group.column("vec_id").to_numpy(), unpack(group.column("unit").combine_chunks())
        others, those = ids[~query], unit[~query]
        if not len(others):
            return
        for at in range(0, int(query.sum()), 256):
            names, these = ids[query][at:at + 256], unit[query][at:at + 256]
            near = these @ those.T
            near[names[:, None] == others] = -np.inf
            last = np.partition(near, max(0, len(others) - k), axis=1)[:, max(0, len(others) - k)]
            i, j = np.nonzero((near >= last[:, None] - 1e-9) & np.isfinite(near))
            # Row-wise sums give equal vectors equal scores, whatever the block.
            score = (these[i] * those[j]).sum(axis=1)
            order = np.lexsort((others[j], -score, i))
            i, j, score = i[order], j[order], score[order]
            place = np.arange(len(i)) - np.searchsorted(i, i)
            i, j, score = i[place < k], j[place < k], score[place < k]
            yield pa.RecordBatch.from_arrays([pa.array(names[i]), pa.array(others[j]), pa.array(score)],
                                             ["query_id", "vec_id", "score"])

    return (left.unionByName(right).groupBy(*keys, "a", "s")
            .applyInArrow(rank, "query_id bigint, vec_id bigint, score double"))


def _ranked(met: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 8,
                       probes: int = 16, seed: int = 9) -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties
    ranked by smaller id. Every row of ``vectors`` (``vec_id``, ``embedding``)
    is indexed. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do null ids; only vectors of one length are
    compared. The more alike neighbours are, the fewer tables and probes find
    them. A query whose buckets hold fewer than ``k`` other rows is compared
    with all rows, so it gets ``k`` neighbours, or all there are.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", is_query.alias("q"))
    queries = rows.where("q")
    found = pin(_ranked(_compared(_hashed(rows, tables, 1, seed), _hashed(queries, tables, probes, seed), k), k),
                "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    few = pin(queries.join(full, "vec_id", "left_anti"), "short-of-neighbours")
    if few.isEmpty():
        return found
    everywhere = (_hashed(side, 1, 1, seed).withColumn("bucket", F.lit(0)) for side in (rows, few))
    rest = _ranked(_compared(*everywhere, k), k)
    return found.join(few.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(
        found.columns).unionByName(rest)
