"""Vectors compressed to a few bytes by exact product quantisation.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook. Components become integers first,
so training gives the same codebooks however the rows are split.

Every task lays its vectors out as chunks. In a chunk, each part's points are
sorted along a Hilbert curve and cut into flat blocks that store the smallest
box around their points, and the points' sum. A round of training measures the
distance from every box to the codebook's entries: an entry whose nearest
distance to the box exceeds another entry's farthest one is nearest to no
point in it. A block left with one entry adds its stored sum; the others
compare their points with the entries that are left, in integers. Only sums per
entry leave the tasks, so nothing is shuffled but a few rows per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.pins import pin

BLOCK_ROWS = 128
CHUNK_VALUES = 1_000_000
LARGEST = 2**26  # with larger integers, squared distances would leave 64 bits


@dataclass
class VectorCodes:
    """``codes`` has a row per vector: its id, any kept column, ``code`` and ``error``.

    ``code`` holds one byte per part, ``error`` is the squared distance to the
    entries it names. ``codebooks`` has the shape (parts, entries, part length).
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def restore(self, code: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        return self.codebooks[np.arange(len(self.codebooks)), list(code)].ravel() / self.scale


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers in order along a Hilbert curve through the points' bounding box.

    The curve runs through at most 60 components: a longer part is sorted by its first ones.
    """
    axes = points[:, :60].T.astype(np.int64)
    bits = max(1, min(8, 60 // len(axes)))
    low = axes.min(axis=1, keepdims=True)
    span = np.maximum(axes.max(axis=1, keepdims=True) - low, 1)
    axes = (axes - low) * (2**bits - 1) // span
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            set_here = (axis & bit) != 0
            swapped = np.where(set_here, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(set_here, below, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flips
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> level & 1)
    return np.argsort(key, kind="stable")


def _grids(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and integer components of the vectors of each length."""
    column = batch.column("vector").cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = column.offsets.to_numpy()[:-1]
    values = column.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        good = np.isfinite(matrix).all(axis=1)
        scaled = np.clip(np.floor(matrix[good] * scale), -LARGEST, LARGEST)
        yield rows[good], scaled.astype(np.int32)


def _chunk(keys: pa.Table, grid: np.ndarray, parts: int, entries: int) -> dict:
    """One stored chunk: the vectors' keys, and each part's sorted points and blocks."""
    orders, points, lows, highs, sums = [], [], [], [], []
    for part in np.split(grid, parts, axis=1):
        order = hilbert_order(part)
        part = part[order].astype(np.int64)
        cuts = np.arange(0, len(part), BLOCK_ROWS)
        orders.append(order.astype(np.int32))
        points.append(part.astype(np.int32))
        lows.append(np.minimum.reduceat(part, cuts))
        highs.append(np.maximum.reduceat(part, cuts))
        sums.append(np.add.reduceat(part, cuts))
    ids = keys.column("id").to_pylist()
    first = sorted((i for i, key in enumerate(ids) if key is not None),
                   key=lambda i: (ids[i], grid[i].tobytes()))[:entries]
    return {"length": grid.shape[1], "vectors": len(grid),
            "first": [{"id": ids[i], "vector": grid[i].tolist()} for i in first],
            "ids": ids, "kept": keys.column("kept").to_pylist(),
            "orders": np.stack(orders).tobytes(), "points": np.stack(points).tobytes(),
            "lows": np.stack(lows).tobytes(), "highs": np.stack(highs).tobytes(), "sums": np.stack(sums).tobytes()}


def _chunk_schema(id_type: pa.DataType, kept_type: pa.DataType) -> pa.Schema:
    first = pa.struct([("id", id_type), ("vector", pa.list_(pa.int32()))])
    blocks = [(name, pa.binary()) for name in ("orders", "points", "lows", "highs", "sums")]
    return pa.schema([("length", pa.int32()), ("vectors", pa.int32()), ("first", pa.list_(first)),
                      ("ids", pa.list_(id_type)), ("kept", pa.list_(kept_type)), *blocks])


def _build_chunks(batches, parts: int, entries: int, scale: int):
    """Gather the partition's vectors by length into chunks of about ``CHUNK_VALUES`` components."""
    waiting = defaultdict(list)

    def chunk(length: int) -> pa.RecordBatch:
        keys, grids = zip(*waiting.pop(length), strict=True)
        keys = pa.Table.from_batches(keys)
        row = _chunk(keys, np.concatenate(grids), parts, entries)
        return pa.RecordBatch.from_pylist([row], _chunk_schema(*keys.schema.types))

    for batch in batches:
        for rows, grid in _grids(batch, scale):
            length = grid.shape[1]
            step = max(1, CHUNK_VALUES // length)
            for at in range(0, len(grid) if length % parts == 0 else 0, step):
                keys = batch.select(["id", "kept"]).take(pa.array(rows[at:at + step]))
                waiting[length].append((keys, grid[at:at + step]))
                if sum(len(g) for _, g in waiting[length]) >= step:
                    yield chunk(length)
    for length in list(waiting):
        yield chunk(length)


@dataclass
class _Part:
    """One part of a chunk: points in curve order, and each block's box and sum."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    def nearest(self, book: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Each block's number, its rows, and the nearest entry of every row.

        A single entry is given where the box leaves no other.
        """
        low, high = self.low[:, None], self.high[:, None]
        outside = np.maximum(low - book, 0) + np.maximum(book - high, 0)
        across = np.maximum(np.abs(book - low), np.abs(high - book))
        least, most = (outside**2).sum(axis=2), (across**2).sum(axis=2)
        lengths = (book**2).sum(axis=1)
        for block, listed in enumerate(least <= most.min(axis=1, keepdims=True)):
            entries, rows = np.flatnonzero(listed), slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
            if len(entries) > 1:
                # The point's own length is the same for every entry, so it is left out.
                distances = lengths[entries] - 2 * (self.points[rows] @ book[entries].T)
                entries = entries[distances.argmin(axis=1)]
            yield block, rows, entries


def _parts(row: dict, parts: int) -> list[_Part]:
    width = row["length"] // parts

    def read(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(row[name], dtype=kind).reshape(parts, -1, width).astype(np.int64)

    orders = np.frombuffer(row["orders"], dtype=np.int32).reshape(parts, -1)
    return [_Part(*arrays) for arrays in zip(
        orders, read("points", np.int32), read("lows", np.int64), read("highs", np.int64),
        read("sums", np.int64), strict=True)]


def _sum_entries(batches, books: np.ndarray):
    """Per part and entry, how many points are nearest to it and their sums."""
    parts, entries, width = books.shape
    counts, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            for p, part in enumerate(_parts(row, parts)):
                for block, rows, nearest in part.nearest(books[p]):
                    points = part.points[rows]
                    if len(nearest) == 1:
                        counts[p, nearest[0]] += len(points)
                        sums[p, nearest[0]] += part.total[block]
                    else:
                        chosen = nearest == np.arange(entries)[:, None]
                        counts[p] += chosen.sum(axis=1)
                        sums[p] += chosen.astype(np.int64) @ points
    part, entry, place = (axis.ravel() for axis in np.indices(books.shape))
    used = np.repeat(counts.ravel(), width)
    yield pa.RecordBatch.from_arrays(
        [pa.array(column[used > 0]) for column in (part, entry, place, used, sums.ravel())],
        ["part", "entry", "place", "points", "total"])


def _assign(batches, books: np.ndarray):
    """Code and error of every vector."""
    parts = len(books)
    for batch in batches:
        for row in batch.to_pylist():
            codes = np.zeros((row["vectors"], parts), dtype=np.uint8)
            errors = np.zeros(row["vectors"], dtype=np.int64)
            for p, part in enumerate(_parts(row, parts)):
                for _, rows, nearest in part.nearest(books[p]):
                    own = part.order[rows]
                    codes[own, p] = nearest
                    errors[own] += ((part.points[rows] - books[p][nearest])**2).sum(axis=1)
            ids, kept = (pa.array(row[name], batch.schema.field(name).type.value_type) for name in ("ids", "kept"))
            yield pa.RecordBatch.from_arrays(
                [ids, kept, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)],
                ["id", "kept", "code", "error"])


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     keep_col: str | None = None, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> VectorCodes:
    """Train one codebook per part on all vectors and encode every vector.

    A component ``x`` becomes ``floor(scale * x)``. Codebooks start as the
    vectors with the smallest ids (with fewer than ``entries`` vectors, there
    are fewer entries). Each round moves an entry to the mean, rounded down, of
    the points nearest to it; ties go to the entry listed first, and an entry
    without points stays. Repeated ids and vectors are encoded row by row.

    Vectors that are null or empty or hold a component that is null or not
    finite have no code. The vectors' length is the most common one that
    ``parts`` divides; vectors of another length have no code either.
    Components beyond 2**26 / ``scale`` count as that. ``keep_col`` names a
    column to keep beside the codes.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook holds 1 to 256 entries")
    kept = F.col(keep_col) if keep_col else F.lit(None).cast("int")
    source = vectors.select(F.col(id_col).alias("id"), kept.alias("kept"), F.col(vector_col).alias("vector"))
    id_type, kept_type = (source.schema[name].dataType.simpleString() for name in ("id", "kept"))
    layout = (f"length int, vectors int, first array<struct<id:{id_type},vector:array<int>>>, ids array<{id_type}>, "
              f"kept array<{kept_type}>, orders binary, points binary, lows binary, highs binary, sums binary")
    chunks = pin(source.mapInArrow(lambda b: _build_chunks(b, parts, entries, scale), layout), "chunks")

    common = chunks.groupBy("length").agg(F.sum("vectors").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    length = common["length"] if common else parts
    chunks = chunks.where(F.col("length") == length)
    first = (chunks.select(F.explode("first").alias("v")).select("v.id", "v.vector")
             .orderBy("id", "vector").limit(entries).collect())
    books = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)
    points = chunks.select("length", "vectors", "ids", "kept", "orders", "points", "lows", "highs", "sums")
    for _ in range(rounds if first else 0):
        books = _next_books(points.drop("ids", "kept"), books)

    codes = points.mapInArrow(lambda b, books=books: _assign(b, books),
                              f"id {id_type}, kept {kept_type}, code binary, error bigint")
    columns = [F.col("id").alias(id_col), *([F.col("kept").alias(keep_col)] if keep_col else []), "code", "error"]
    return VectorCodes(codes.select(*columns), books, scale)


def _next_books(points: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; their size bounds what reaches the driver."""
    sums = (points.mapInArrow(lambda b: _sum_entries(b, books),
                              "part bigint, entry bigint, place bigint, points bigint, total bigint")
            .groupBy("part", "entry", "place").agg(F.sum("points").alias("points"), F.sum("total").alias("total")))
    moved = books.copy()
    for row in sums.collect():
        moved[row["part"], row["entry"], row["place"]] = row["total"] // row["points"]
    return moved


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over the rows equal in ``key``, nulls together.

    Groups of a thousandth of all rows or more are at most a thousand, so their
    sums are broadcast and no large group meets its sum in one task.
    """
    rows = pin(rows, "rows")
    sums = pin(rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("_n")), "sums")
    large = F.broadcast(sums.where(F.col("_n") * 1000 >= F.lit(sums.agg(F.sum("_n")).first()[0])))
    same = rows[key].eqNullSafe(F.col("_key"))
    found = rows.join(large, same)
    rest = rows.join(large, same, "left_anti").join(sums, F.col(key).eqNullSafe(F.col("_key")))
    return found.unionByName(rest).drop("_key", "_n")
