"""Near-duplicate vectors by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes give it one bucket
in each of several tables. Vectors that meet in a bucket are compared by exact
cosine, and connected components group those that link. Equal vectors are
compared once. Crowded buckets are split into blocks that are compared
pairwise, and only counts and a spanning set of links leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.pins import pin
from starmart.llm.vectors import in_blocks, pack, unit_matrices, unpack

BLOCK_ROWS = 1000


def table_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables.

    Buckets of unrelated vectors stay at about 64 rows at any size, and a
    pair right at the threshold meets somewhere with probability ``recall``.
    """
    bits = max(8, math.ceil(math.log2(max(vectors, 1) / 64)))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _coded(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """One row per vector and table with its bucket, all its buckets and the unit vector."""

    def code(batches):
        for batch in batches:
            for rows, matrix in unit_matrices(batch.column("embedding")):
                planes = np.random.default_rng(seed).standard_normal((matrix.shape[1], bits * tables))
                signs = (matrix @ planes > 0).reshape(len(matrix), tables, bits)
                codes = signs @ (1 << np.arange(bits, dtype=np.int64))
                taken = batch.select(["id", "weight"]).take(pa.array(rows))
                for at in range(0, len(rows), 4096):
                    part = slice(at, at + 4096)
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(at, 4096) for c in taken.columns), pack(codes[part]), pack(matrix[part])],
                        ["id", "weight", "codes", "unit"])

    coded = vectors.mapInArrow(code, "id bigint, weight bigint, codes array<bigint>, unit array<double>")
    return coded.select("id", "weight", "codes", F.col("unit").cast("array<double>").alias("unit"),
                        F.size("unit").alias("size"), F.posexplode("codes").alias("t", "bucket"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.998,
                           seed: int = 5) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) with cosine >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (true for one vector
    of each component). Vectors that are null, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Rows
    with a null id are left out; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where("vec_id is not null")
    usable = rows.where("embedding is not null and size(embedding) > 0 and "
                        "forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
                        " and exists(embedding, x -> x <> 0)")
    equal = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    equal = pin(equal, "vectors")
    members = pin(usable.join(equal, "embedding").select("vec_id", "id", "weight"), "members")
    bits, tables = table_plan(equal.count(), threshold, recall)

    keys = ["t", "bucket", "size"]
    split = in_blocks(_coded(equal, bits, tables, seed), keys, BLOCK_ROWS, F.col("id"))
    met = (split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("p", F.least("block", "other")).withColumn("q", F.greatest("block", "other"))
           .drop("size", "blocks", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches)).combine_chunks()
        ids, weight, block = (group.column(c).to_numpy() for c in ("id", "weight", "block"))
        table, p, q = (group.column(c)[0].as_py() for c in ("t", "p", "q"))
        unit, codes = (unpack(group.column(c).combine_chunks()) for c in ("unit", "codes"))
        left, right = np.flatnonzero(block == p), np.flatnonzero(block == q)
        i, j = np.nonzero(unit[left] @ unit[right].T >= threshold)
        i, j = left[i], right[j]
        i, j = (i[i < j], j[i < j]) if p == q else (i, j)
        # A pair counts in the first table where it meets.
        new = ~(codes[i, :table] == codes[j, :table]).any(axis=1)
        links = (np.bincount(i[new], weight[j[new]], len(ids)) + np.bincount(j[new], weight[i[new]], len(ids)))
        lowest = ids.copy()
        while True:
            before = lowest.copy()
            np.minimum.at(lowest, i, before[j])
            np.minimum.at(lowest, j, before[i])
            if (lowest == before).all():
                break
        told = (links > 0) | (lowest != ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[told]), pa.array(lowest[told]), pa.array(links[told].astype(np.int64))], ["a", "b", "links"])

    found = pin(met.groupBy("t", "bucket", F.size("unit"), "p", "q")
                .applyInArrow(compare, "a bigint, b bigint, links bigint"), "links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).select(F.col("node").alias("id"), "component")
    linked = (members.join(counts, "id", "left").join(groups, "id", "left")
              .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    alone = rows.join(members.select("vec_id").distinct(), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
