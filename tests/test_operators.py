"""Operators on small rows built here, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starmart.functions.numeric import exact_ratio
from starmart.functions.parsing import parse_rounded_int, parse_timestamp
from starmart.functions.text import blank_to_null, normalize_text
from starmart.operators import keys as K
from starmart.operators.conform import collated_lookup, conformed_labels
from starmart.operators.history import versions
from starmart.functions.text import fold
from starmart.operators.quality import failed_rules, foreign_key_violations, unique_violations


def _ids(spark, n=300, seed=7):
    rnd = random.Random(seed)
    ids = [f"{rnd.getrandbits(64):016x}" for _ in range(n)]
    rows = [(i,) for i in ids] + [(ids[3],), (ids[10],), (None,), ("",), ("Zz",), ("zz",)]
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "k string").repartition(5)


def test_dense_keys_agree_with_brute_force(spark):
    df = _ids(spark)
    keyed = K.with_dense_key(df, ["k"], "key", num_partitions=4).collect()
    distinct = sorted({r["k"] for r in keyed}, key=lambda v: (v is not None, (v or "").encode()))
    want = {v: i + 1 for i, v in enumerate(distinct)}
    assert len(keyed) == df.count()
    assert all(r["key"] == want[r["k"]] for r in keyed)


def test_row_number_gives_distinct_ordered_numbers(spark):
    rows = [("o1", 1), ("o1", 2), ("o1", 2), ("o2", 1), ("o0", 5), ("o2", 1), ("o2", 1)]
    df = spark.createDataFrame(rows, "order_id string, item int").repartition(3)
    out = K.with_row_number(df, ["order_id", "item"], "n", start=11).collect()
    got = sorted((r["n"], r["order_id"], r["item"]) for r in out)
    assert [g[0] for g in got] == list(range(11, 18))
    assert [(g[1], g[2]) for g in got] == sorted(rows)


def test_parse_timestamp_is_strict(spark):
    # Made-up order dates, including malformed ones.
    cases = {
        "2017-10-15 00:30:00": dt.datetime(2017, 10, 15, 0, 30),
        "2017-10-01": dt.datetime(2017, 10, 1),
        "2017/08/13 05:38:50": None, "17/08/2017 18:42:20": None,
        "2017-09-31 10:00:00": None, "2017-02-29 01:00:00": None,
        " 2017-10-01 00:00:00": None, "2017-10-01T10:00:00": None, "2017-01-01\n": None, "": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_parse_rounded_int(spark):
    cases = {"1250.5": 1251, "-2.5": -3, " 42 ": 42, "007": 7, "2.4999999999": 2,
             "+3.50": 4, "2147483647": 2147483647, "2147483648": None, "-2147483648": -2147483648,
             "99999999999999999999": None, "1e3": None, "abc": None, "": None, "  ": None,
             "1.": None, ".5": None, "12\n": None, "12\r": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_rounded_int("s").alias("v")).collect()}
    assert got == cases


def test_exact_ratio_matches_decimal_rounding(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(-10 ** 9, 10 ** 9), rnd.randint(1, 10 ** 7)) for _ in range(500)]
    rows += [(1, 200), (201, 200), (-1, 8), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select("n", "d", exact_ratio(F.col("n"), F.col("d"), 2, factor=100).alias("r")).collect()
    for r in out:
        if r["n"] is None or r["d"] == 0:
            assert r["r"] is None
            continue
        exact = Decimal(100 * r["n"]) / Decimal(r["d"])
        sign = -1 if exact < 0 else 1
        want = sign * abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["r"] == want, (r, want)


def test_text_cleaning(spark):
    # Made-up city spellings.
    rows = [("  São Tarima ",), ("SAO TARIMA",), ("\tx ",), ("",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select(normalize_text("c").alias("n"), blank_to_null("c").alias("b")).collect()
    assert [r["n"] for r in out] == ["são tarima", "sao tarima", "\tx", "", "", None]
    assert [r["b"] for r in out] == ["  São Tarima ", "SAO TARIMA", "\tx ", None, None, None]


def test_conformed_labels_and_lookup(spark):
    rows = [("delivered",)] * 3 + [("Delivered",), ("DELIVERED ",), (" canceled",),
                                   ("canceled",), ("canceled",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    labels = {r["s"]: r["label"] for r in conformed_labels(df, "s", "label").collect()}
    assert labels == {"delivered": "delivered", "Delivered": "delivered",
                      "DELIVERED ": "delivered", " canceled": " canceled",
                      "canceled": "canceled"}
    dim = spark.createDataFrame([(1, "canceled"), (2, "delivered")], "key int, status string")
    found = {r["s"]: r["key"] for r in collated_lookup(df, "s", dim, "status").collect()}
    assert found == {"delivered": 2, "Delivered": 2, "DELIVERED ": 2, "canceled": 1,
                     " canceled": None, None: None}


def test_history_versions_match_brute_force(spark):
    rnd = random.Random(11)
    events = []
    for person in range(30):
        t = dt.datetime(2017, 1, 1)
        for j in range(rnd.randint(1, 6)):
            t += dt.timedelta(days=rnd.randint(0, 3))
            events.append((f"p{person:02d}", t, f"c{person:02d}{j}", rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(events, "who string, t timestamp_ntz, cid string, addr string")
    got = sorted(tuple(r) for r in versions(df.repartition(4), "who", "t", "cid", ["addr"]).collect())
    want = []
    for person in sorted({e[0] for e in events}):
        evs = sorted((e for e in events if e[0] == person), key=lambda e: (e[1], e[2]))
        starts = [e for i, e in enumerate(evs) if i == 0 or evs[i - 1][3] != e[3]]
        for v, e in enumerate(starts):
            nxt = starts[v + 1][1] if v + 1 < len(starts) else None
            want.append((person, v + 1, e[3], e[1], nxt, nxt is None))
    assert got == sorted(want)


def test_unique_violations_count_values_and_null_rows(spark):
    rows = [("a",), ("a",), ("a",), ("b",), ("c",), ("c",), (None,), (None,)]
    df = spark.createDataFrame(rows, "k string")
    assert unique_violations(df, {"k": [F.col("k")]}).first()["violations"] == 2 + 2
    folded = spark.createDataFrame([("x",), ("X ",), ("y",)], "k string")
    assert unique_violations(folded, {"k": [fold("k")]}).first()["violations"] == 1


def test_unique_keys_of_one_table_are_counted_apart(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "a", None), (3, "b", 2), (None, "b", 3)],
                               "id int, k string, n int")
    rules = {"id": [F.col("id")], "pair": [F.col("k"), F.col("n")], "again": [F.col("k")]}
    assert {tuple(r) for r in unique_violations(df, rules).collect()} == {("id", 2), ("pair", 2), ("again", 2)}
    assert {tuple(r) for r in unique_violations(df.limit(0), rules).collect()} == {("id", 0), ("pair", 0), ("again", 0)}


def test_foreign_keys_count_rows_without_a_parent(spark):
    child = spark.createDataFrame([(1, 7), (2, 7), (2, None), (9, 8), (9, 8)], "a int, b bigint")
    a = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    b = spark.createDataFrame([(8,), (9,)], "key int")
    parents = {"a": (a, "id"), "b": (b, "key")}
    assert {tuple(r) for r in foreign_key_violations(child, parents).collect()} == {("a", 2), ("b", 2)}
    assert {tuple(r) for r in foreign_key_violations(child.limit(0), parents).collect()} == {("a", 0), ("b", 0)}


def test_failed_rules_sorted_without_nulls(spark):
    df = spark.createDataFrame([(1, None), (0, 5), (None, None)], "a int, b int")
    out = df.select(failed_rules({"z_rule": F.col("a") == 1, "a_rule": F.col("b") > 1,
                                  "m_rule": F.col("a").isNull()}).alias("f")).collect()
    assert [r["f"] for r in out] == [["z_rule"], ["a_rule"], ["m_rule"]]


def test_dense_keys_without_exchange_reuse(spark):
    df = _ids(spark)
    want = {(r["k"], r["key"]) for r in K.with_dense_key(df, ["k"], "key", num_partitions=4).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {(r["k"], r["key"]) for r in
               K.with_dense_key(df, ["k"], "key", num_partitions=4).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == want
