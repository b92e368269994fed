"""Vector operators against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.near_vectors import near_duplicate_vectors
from starmart.llm.nearest_vectors import nearest_neighbours

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]


def _vectors(spark):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((60, 16))
    rows = [*base, *(base[:20] + 0.15 * rng.standard_normal((20, 16))), *base[:5], *base[:5], -base[0], 3 * base[1]]
    data = [(i, [float(x) for x in row], 1) for i, row in enumerate(rows)]
    data += [(len(rows) + i, odd, 1) for i, odd in enumerate(ODD)]
    frame = spark.createDataFrame(data, "vec_id bigint, embedding array<double>, weight int").repartition(3)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    return frame, unit, len(data)


def test_near_duplicates_match_brute_force(spark):
    frame, unit, total = _vectors(spark)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(linked, group[None, :], len(unit)).min(axis=1)
    rows = {r.vec_id: r for r in near_duplicate_vectors(frame, recall=0.99999).collect()}
    assert len(rows) == total
    for i in range(total):
        want = (linked[i].sum() - 1, group[i]) if i < len(unit) else (0, i)
        assert (rows[i].n_links, rows[i].component_id, rows[i].kept) == (*want, want[1] == i)


def test_nearest_neighbours_match_brute_force(spark):
    frame, unit, _ = _vectors(spark)
    found = nearest_neighbours(frame, F.col("vec_id") % 10 == 0, k=3, tables=12, probes=32).collect()
    for query in range(0, len(unit), 10):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        near = np.round(unit @ unit[query], 12)
        order = [i for i in np.lexsort((np.arange(len(unit)), -near)) if i != query][:3]
        assert [r.vec_id for r in own] == order
        assert np.allclose([r.score for r in own], near[order])
    assert {r.query_id for r in found} == set(range(0, len(unit), 10))


def test_queries_with_thin_buckets_get_all_neighbours_there_are(spark):
    unit = np.random.default_rng(3).standard_normal((6, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    rows = [(i, row.tolist()) for i, row in enumerate(unit)] + [(8, [1.0, 0.0]), (9, [0.6, 0.8]), (10, None), (11, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in sorted(nearest_neighbours(frame, F.lit(True)).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    near = unit @ unit.T - 9 * np.eye(6)
    assert found == {i: np.argsort(-near[i])[:5].tolist() for i in range(6)} | {8: [9], 9: [8]}
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(3, 9), (9, 7), (7, 3), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(100, 161), 100), 3: 3, 7: 3, 9: 3}
    assert len(found) == 64
