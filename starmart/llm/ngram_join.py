"""Similarity join of texts on the Jaccard index of their word n-grams.

Two texts link when their sets of distinct word n-grams (shingles) satisfy
``|x & y| >= t * |x | y|``. The join is exact on 64-bit shingle hashes:

* texts with equal sets form one class, and only its smallest id is joined;
* each set is ordered rarest first by a frequency table over all texts, and
  linking sets must share a shingle of their prefixes (the first
  ``n - ceil(t * n) + 1``), so texts meet only on those;
* length, positional and suffix filters drop pairs that cannot reach ``t``;
* every remaining pair is verified once on the whole sets.

Groups of near copies are not expanded into all pairs. First each text meets
one pivot per prefix shingle, of few per group. A text that is still apart from
the largest component of a shingle then meets several pivots of that component.
After that, texts meet directly only where a shingle still joins different
components. Where many texts share such a shingle, they
are compared block by block inside tasks, and only pairs that pass all filters
leave a block. The links found this way connect exactly the texts that all
links would connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.pins import pin
from starmart.llm.words import distinct, mix, text_chunks
from starmart.session import limit_batch_bytes

SUFFIX_PARTS = 512
#: Random orders that pivots come from.
PIVOT_ORDERS = 8
#: Pivots for each shingle in the first round, and in the second among what is still open.
PIVOTS = (1, 8)
#: Texts that share a shingle meet in blocks of BLOCK_ROWS if there are more than JOINED_TEXTS of them.
JOINED_TEXTS = 50
BLOCK_ROWS = 1000
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for chunk in text_chunks(column):
        words = chunk.hashes()
        rolled = np.zeros(len(words), dtype=np.uint64)
        for j in range(min(width, len(words))):
            rolled[:len(words) - j] += words[j:] * _PLACES[j]
        rolled = mix(rolled + np.uint64(width))
        for lo, hi in zip(chunk.bounds[:-1], chunk.bounds[1:], strict=True):
            if hi - lo >= width:
                yield distinct(rolled[lo:hi - width + 1])
            elif hi > lo:
                whole = (words[lo:hi] * _PLACES[:hi - lo]).sum(dtype=np.uint64)
                yield mix(np.array([whole + np.uint64(hi - lo)]))
            else:
                yield np.zeros(0, dtype=np.uint64)


def shingle_frequencies(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Texts per shingle over all ``texts``, in a table of ``2 ** bits`` cells.

    Shingles that share a cell share a count, so the table has a fixed size;
    the join needs one order for all texts, not exact counts.
    """
    cells, parts = 1 << bits, 16

    def count(batches):
        total, waiting, size = np.zeros(cells, dtype=np.int64), [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                waiting.append(shingles & np.uint64(cells - 1))
                size += len(shingles)
                if size > cells:
                    total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=cells)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=cells)
        for part, counts in enumerate(np.split(total, parts)):
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([counts.tobytes()], pa.binary())],
                                             ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells // parts, dtype=np.int64)
        part = None
        for batch in batches:
            part = batch.column("part")[0]
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([total.tobytes()], pa.binary())],
                                         ["part", "counts"])

    schema = "part bigint, counts binary"
    summed = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    table = np.zeros(cells, dtype=np.int64)
    for row in summed:
        table[row.part * (cells // parts):(row.part + 1) * (cells // parts)] = np.frombuffer(row.counts, np.int64)
    return np.minimum(table, 2**32 - 1).astype(np.uint32)


def _prefixes(docs: DataFrame, width: int, percent: int, table: np.ndarray) -> DataFrame:
    """Per text: set size, two hashes of the set, its rarest shingles and its suffix parts."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def build(batches):
        frequency = shared.value
        mask = np.uint64(len(frequency) - 1)
        for batch in batches:
            sizes, first, second, prefixes, parts = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                n = len(shingles)
                sizes.append(n)
                first.append(mix(shingles + np.uint64(3)).sum(dtype=np.uint64).astype(np.int64))
                second.append(mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).astype(np.int64))
                rarest = np.argsort(frequency[(shingles & mask).astype(np.int64)], kind="stable")
                keep = n - (percent * n + 99) // 100 + 1 if n else 0
                prefixes.append(shingles[rarest[:keep]].view(np.int64))
                counts = np.bincount((shingles % np.uint64(SUFFIX_PARTS)).astype(np.int64), minlength=SUFFIX_PARTS)
                parts.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(parts, pa.binary())],
                ["doc", "n", "h1", "h2", "prefix", "parts"])

    return docs.mapInArrow(build, "doc bigint, n bigint, h1 bigint, h2 bigint, prefix array<bigint>, parts binary")


def _part_counts(column: pa.Array) -> np.ndarray:
    """How many shingles of each text fall into each part, one row per text."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SUFFIX_PARTS)


def _parts_fit(one: np.ndarray, two: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these part counts, ``both`` shingles in all, can reach the threshold.

    ``|x ^ y| = |x| + |y| - 2 |x & y|`` is at least the distance of the counts
    (capping them only lowers it), and ``|x & y| >= t / (1 + t) * (|x| + |y|)``.
    """
    apart = (np.maximum(one, two) - np.minimum(one, two)).sum(axis=1, dtype=np.int64)
    return apart * (100 + percent) <= (100 - percent) * both


def _suffix_filter(pairs: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sets differ too much already in the sizes of their parts."""
    left = info.select(F.col("doc").alias("a"), F.col("n").alias("na"), F.col("parts").alias("pa"))
    right = info.select(F.col("doc").alias("b"), F.col("n").alias("nb"), F.col("parts").alias("pb"))

    def keep(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            na, nb = (batch.column(c).to_numpy() for c in ("na", "nb"))
            fits = _parts_fit(_part_counts(batch.column("pa")), _part_counts(batch.column("pb")), na + nb, percent)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return pairs.join(left, "a").join(right, "b").mapInArrow(keep, "a bigint, b bigint")


def _pairs_in_blocks(rows: DataFrame, info: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts of different components that share a crowded shingle and pass all filters.

    Texts of a shingle's largest component never need to meet each other, so
    their blocks meet only those of the shingle's other texts.
    """
    main = F.col("main")
    mains, others = (F.ceil(n / BLOCK_ROWS).cast("int") for n in (
        F.col("largest.count"), F.col("texts") - F.col("largest.count")))
    block = F.pmod(F.xxhash64("doc"), F.when(main, mains).otherwise(others)).cast("int")

    def meets(p: Column, q: Column) -> Column:
        return F.struct(p.alias("p"), q.alias("q"))

    other_blocks = F.sequence(F.lit(0), others - 1)
    groups = F.when(main, F.transform(other_blocks, lambda o: meets(o, F.col("block")))).otherwise(F.concat(
        F.transform(other_blocks, lambda o: meets(F.least(o, "block"), F.greatest(o, "block"))),
        F.transform(F.sequence(F.lit(0), mains - 1), lambda m: meets(F.col("block"), -1 - m))))
    met = (rows.withColumn("block", F.when(main, -1 - block).otherwise(block))
           .withColumn("met", F.explode(groups)).select("token", "met.p", "met.q", "block", "doc", "n", "i", "component")
           .join(info.select("doc", "parts"), "doc"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches)).combine_chunks()
        doc, n, i, component, block = (group.column(c).to_numpy() for c in ("doc", "n", "i", "component", "block"))
        parts, (p, q) = _part_counts(group.column("parts")), (group.column(c)[0].as_py() for c in ("p", "q"))
        right, low, high = np.flatnonzero(block == q), [], []
        for x in np.flatnonzero(block == p):
            y = right[right > x] if p == q else right
            y = y[(component[x] != component[y])
                  & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y]))
                  & ((100 + percent) * np.minimum(n[x] - i[x], n[y] - i[y]) >= percent * (n[x] + n[y]))]
            y = y[_parts_fit(parts[x], parts[y], n[x] + n[y], percent)]
            low.append(np.minimum(doc[x], doc[y]))
            high.append(np.maximum(doc[x], doc[y]))
        if low:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(low)), pa.array(np.concatenate(high))], ["a", "b"])

    return met.groupBy("token", "p", "q").applyInArrow(compare, "a bigint, b bigint")


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets reach the threshold."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()

    def sets(batches):
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             ["doc", "shingles"])

    whole = pin(docs.join(needed, "doc", "left_semi").select("doc", "text")
                .mapInArrow(sets, "doc bigint, shingles array<bigint>"), "shingles")

    def check(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return (pairs.join(whole.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a")
            .join(whole.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint"))


def similar_text_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        width: int = 5, percent: int = 75, table_bits: int = 20) -> DataFrame:
    """Group texts linked by a Jaccard index of at least ``percent`` hundredths.

    Returns per row of ``documents``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id`` (smallest id reachable by links, itself
    included). Null texts and texts without words have an empty set and link
    with nothing; rows with a null id are left out; a repeated id counts once
    per row. Other columns are ignored.
    """
    limit_batch_bytes(documents.sparkSession)
    docs = documents.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")).where(
        "doc is not null")
    table = shingle_frequencies(docs.select("text"), width, table_bits)
    info = pin(_prefixes(docs, width, percent, table), "prefixes")
    classes = info.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc").alias("first"))
    members = pin(info.where("n > 0").select("doc", "n", "h1", "h2").join(classes, ["n", "h1", "h2"])
                  .select("doc", "first"), "members")
    copies = pin(members.where("doc <> first"), "copies")
    alone = info.where("n > 0").join(copies.select("doc"), "doc", "left_anti")
    # Set size and place share a column, as these rows are the bulk of what is shuffled.
    tokens = alone.select("doc", "n", F.posexplode("prefix").alias("i", "token")).select(
        "token", "doc", (F.shiftleft("n", 32) + F.col("i")).alias("spot"))
    several = tokens.groupBy("token").count().where("count > 1").select("token")
    shared = pin(tokens.join(several, "token").select(
        "token", "doc", F.shiftright("spot", 32).alias("n"), F.expr("spot & 4294967295L").alias("i")), "shared")
    def possible(n, i, m, j):
        """Length and positional filters for a shingle at places i and j of sets of n and m.

        From the first shingle that linking sets share on, both must still
        hold the whole overlap, ``t / (1 + t) * (n + m)``.
        """
        return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
                & ((100 + percent) * F.least(n - i, m - j) >= percent * (n + m)))

    at = F.col
    open_rows, groups, tried = shared.withColumn("component", F.col("doc")).withColumn("main", F.lit(True)), None, None
    for count in PIVOTS:
        # Texts of a shingle's largest component are dealt into slots. Each slot gives one pivot,
        # its first text in one of several random orders, so a large group meets few pivots.
        shuffled = F.xxhash64("doc", F.pmod("token", F.lit(PIVOT_ORDERS)), F.lit(count))
        pivots = open_rows.where("main").groupBy("token", F.pmod(F.xxhash64("doc"), F.lit(count)).alias("slot")).agg(
            F.min(F.struct(shuffled.alias("h"), "doc", "n", "i", "component")).alias("p"))
        stars = pin(open_rows.join(pivots, "token").where(at("component") != at("p.component"))
                    .where(possible(at("n"), at("i"), at("p.n"), at("p.i")))
                    .select(F.least("p.doc", "doc").alias("a"), F.greatest("p.doc", "doc").alias("b")).distinct(),
                    "stars")
        tried = stars if tried is None else tried.unionByName(stars)
        near = _verified(_suffix_filter(stars, info, percent), docs, width, percent)
        groups = connected_components(near if groups is None else near.unionByName(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

        # Only shingles that still join different components stay open.
        labelled = (shared.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                    .withColumn("component", F.coalesce("component", "doc")))
        mixed = (labelled.groupBy("token", "component").count().groupBy("token")
                 .agg(F.sum("count").alias("texts"), F.max(F.struct("count", "component")).alias("largest"))
                 .where("texts > largest.count"))
        open_rows = pin(labelled.join(mixed, "token")
                        .withColumn("main", F.col("component") == F.col("largest.component")), "open")

    # There, texts of different components meet directly.
    joined = open_rows.where(F.col("texts") <= JOINED_TEXTS)
    x, y = joined.alias("x"), joined.alias("y")
    direct = pin(x.join(y, (at("x.token") == at("y.token")) & (at("x.doc") < at("y.doc"))
                        & (at("x.component") != at("y.component"))
                        & possible(at("x.n"), at("x.i"), at("y.n"), at("y.i")))
                 .select(at("x.doc").alias("a"), at("y.doc").alias("b"))
                 .unionByName(_pairs_in_blocks(open_rows.where(F.col("texts") > JOINED_TEXTS), info, percent))
                 .distinct().join(tried, ["a", "b"], "left_anti"), "direct")
    rest = pin(_verified(_suffix_filter(direct, info, percent), docs, width, percent), "links")

    equal = copies.select(F.col("first").alias("a"), F.col("doc").alias("b"))
    joined_before = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(joined_before.unionByName(rest).unionByName(equal))
    return (info.select("doc", "n").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
            .select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))
