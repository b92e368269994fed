"""Vector codes, fill-in-the-middle texts and license matches against brute force.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.llm import vector_codes
from starmart.llm.infilling import fill_in_middle, restore_texts
from starmart.llm.license_scan import rules, scan_licenses
from starmart.llm.vector_codes import compress_vectors, hilbert_order, with_group_total

TEXTS = [None, "", " ", "x", "One two, THREE.", "é 漢字 🙂 mixed-in words", "a" * 3000, "with <S> inside", "word, " * 5000,
         "<", "P>", *[f"Text number {i} has {i * i} things; <M" for i in range(60)]]
DOCS = "doc_id bigint, text string, form string, units string, id int, matches int"


def _docs(spark, texts):
    """Documents with extra columns named like the operators' own, one of them repeated."""
    rows = [(i, text, "f", "u", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "f", "u", 1, 2)], DOCS).repartition(3)


def _plain_codes(vectors: dict[int, list[float]], rounds=6, parts=8, entries=16):
    """Codebooks and assignment by comparing every point with every entry."""
    grid = np.array([[math.floor(4096 * x) for x in vectors[i]] for i in sorted(vectors)]).reshape(len(vectors), parts, -1)
    books = grid[:entries].copy()
    for step in range(rounds + 1):
        distances = ((grid[:, None] - books[None])**2).sum(axis=3)
        codes = distances.argmin(axis=1)
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p]):
                    own = grid[codes[:, p] == e, p]
                    books[e, p] = [int(total) // len(own) for total in own.sum(axis=0)]
    return {i: (bytes(codes[n].tolist()), int(distances[n].min(axis=0).sum())) for n, i in enumerate(sorted(vectors))}, \
        books.swapaxes(0, 1)


@pytest.mark.parametrize("n, values", [(400, 1_000_000), (400, 3000), (5, 1_000_000)])
def test_vector_codes_match_brute_force(spark, monkeypatch, n, values):
    monkeypatch.setattr(vector_codes, "CHUNK_VALUES", values)
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    kept = {i: (centres[i % 12] + 0.05 * rng.standard_normal(16)).tolist() for i in range(10, 10 + n)}
    kept |= {i: kept[10] for i in range(1000, 1000 + n // 3)}  # a third are copies of one vector
    odd = [None, [], [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1.0] * 8]
    rows = [(i, v, i % 3 or None, "x") for i, v in kept.items()] + [(i, v, 1, "x") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, code string").repartition(3)
    found = compress_vectors(frame, keep_col="label")
    want, books = _plain_codes(kept)
    assert np.array_equal(found.codebooks, books)
    got = with_group_total(found.codes, "label", "error", "label_error").collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(want)
    totals = {label: sum(r.error for r in got if r.label == label) for label in (None, 1, 2)}
    assert all(r.label_error == totals[r.label] for r in got)
    near = found.restore(want[10][0])
    assert math.isclose(((np.floor(4096 * np.array(kept[10])) / 4096 - near)**2).sum() * 4096**2, want[10][1], abs_tol=1e-3)


def test_no_vectors_give_no_codes(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    assert compress_vectors(frame).codes.count() == compress_vectors(frame.limit(0)).codes.count() == 0


def test_hilbert_order_steps_between_neighbours():
    grid = np.array([(x, y) for x in range(256) for y in range(256)])
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_infilled_texts_match_plain_cutting_and_restore(spark):
    docs = _docs(spark, TEXTS)
    arranged = fill_in_middle(docs)
    got = arranged.collect()
    assert len(got) == len(TEXTS) + 2
    forms = set()
    for row in got:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            want = "plain", None, None, text
        elif h4 % 100 < 20:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        forms.add(want[0])
        assert (row.units, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(units), *want)
        assert row.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()
    assert forms == {"plain", "psm", "spm"}
    for row in restore_texts(arranged).collect():
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert (row.text, row.text_sha256) == (text, hashlib.sha256(text.encode()).hexdigest())


LICENSED = {
    "Released under the MIT license.": {"mit"},
    "# Licensed under the Apache\n#   License, Version 2.0 (the \"License\")": {"apache", "apache-2.0"},
    "CC BY-NC 4.0, and cc_by": {"cc-by", "cc-by-nc"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
    "the GNU Lesser General Public License": {"lgpl"},
    "Use GPLv2 or BSD-3-Clause": {"gpl-2.0", "bsd-3-clause"},
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": {"mit"},
    "he came mit licenses and an apache": set(),
    "GNU General Public Licenses of the emit license": set(),
}


def test_license_matches(spark):
    texts = [*LICENSED, *TEXTS, "mit license " * 3000]
    rows = {r.doc_id: r for r in scan_licenses(_docs(spark, texts)).collect()}
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((at, label) for phrase, label in phrases.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        found = [m for m in rows[i].matches if m.kind == "phrase"]
        assert rows[i].n_words == len(words)
        assert sorted((m.first_word, m.label) for m in found) == want
        assert rows[i].score == 0 if not rows[i].matches else 0 < rows[i].score <= 1
        if text in LICENSED:
            assert {m.label for m in rows[i].matches} == LICENSED[text], text


@given(st.data())
@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
def test_every_match_holds_its_keyword(data):
    assert len(rules()) > 200
    for rule in rules():
        match = data.draw(st.from_regex(rule.pattern.pattern.removesuffix("(?= )"), fullmatch=True))
        assert rule.keyword in match, (rule.label, match)
