"""Licenses that texts name or quote, found by ordered signature rules.

The rules (:mod:`starmart.llm.license_rules`) are regular expressions over a
text's words, so line breaks, comment signs and punctuation don't matter. One
pass over a block of texts looks for the rules' keywords; only texts that hold
a rule's keyword are searched for its pattern. Where matches overlap, one that
lies inside the match of a rule with priority is dropped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm import license_rules
from starmart.llm.words import row_chunks

# Plain phrases that are always reported, also inside another match.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# How sure a match makes it that the text is under a license, or quotes one.
CONFIDENCE = {"passage": 1.0, "version": 0.9, "name": 0.7, "phrase": 0.7}
CHUNK_BYTES = 500_000

# Lower case for ASCII letters, and a space for every ASCII character that is no letter or digit.
_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class Rule:
    label: str
    kind: str
    keyword: str
    pattern: re.Pattern


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, those with priority first. A match starts with the space before its first word."""
    tables = {"passage": license_rules.PASSAGES, "version": license_rules.VERSIONS, "name": license_rules.NAMES}
    lines = [("phrase", label, phrase, phrase) for phrase, label in PHRASES.items()]
    lines += [(kind, *line.split("; ")) for kind, table in tables.items() for line in table.strip().splitlines()]
    return tuple(Rule(label, kind, f" {keyword}", re.compile(f" (?:{pattern})(?= )"))
                 for kind, label, keyword, pattern in lines)


@cache
def _keywords() -> ahocorasick.Automaton:
    """Finds keywords; each carries the numbers of its rules."""
    users = defaultdict(list)
    for number, rule in enumerate(rules()):
        users[rule.keyword].append(number)
    automaton = ahocorasick.Automaton()
    for keyword, numbers in users.items():
        automaton.add_word(keyword, numbers)
    automaton.make_automaton()
    return automaton


def _word_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The folded bytes of all texts with one space around every word, and where each text starts.

    Texts are kept apart by a line feed, so that no match runs from one into the next.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    folded = _FOLD[np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]]
    gaps = np.repeat(ends - ends[0], 3)
    folded = np.insert(folded, gaps, np.tile(np.array([32, 10, 32], dtype=np.uint8), len(ends)))
    after_space = np.append(True, folded[:-1] == 32)
    folded = folded[(folded != 32) | ~after_space]
    return folded, np.flatnonzero(folded == 10) + 1


class _Cover:
    """Intervals that can tell whether one of them holds another interval."""

    def __init__(self, spans: list[tuple[int, int]]):
        spans = np.array(sorted(spans)).reshape(-1, 2)
        self.starts, self.ends = spans[:, 0], np.maximum.accumulate(spans[:, 1])

    def holds(self, start: int, end: int) -> bool:
        before = np.searchsorted(self.starts, start, side="right")
        return before > 0 and self.ends[before - 1] >= end


def find_matches(text: str, numbers: set[int]) -> list[tuple[int, int, Rule]]:
    """Matches of the numbered rules in ``text`` that no rule with priority covers.

    Phrases always stay, and cover nothing.
    """
    phrases, found = [], []
    for number in sorted(numbers):
        rule = rules()[number]
        spans = [match.span() for match in rule.pattern.finditer(text)]
        if rule.kind == "phrase":
            phrases += [(*span, rule) for span in spans]
        elif spans:
            earlier = _Cover([(start, end) for start, end, _ in found])
            found += [(*span, rule) for span in spans if not earlier.holds(*span)]
    return sorted(phrases + found, key=lambda match: match[:2])


def _scan(texts: pa.Array) -> Iterator[tuple[int, list[dict]]]:
    """The number of words and the matches of each text."""
    folded, starts = _word_texts(texts)
    joined = folded.tobytes().decode("latin-1")  # one character per byte
    spaces = np.flatnonzero(folded == 32)
    bounds = np.searchsorted(spaces, starts)
    called = defaultdict(set)
    for end, numbers in _keywords().iter(joined):
        called[int(np.searchsorted(starts, end, side="right")) - 1].update(numbers)
    for row in range(len(texts)):
        own = spaces[bounds[row]:bounds[row + 1]] - starts[row]
        matches = find_matches(joined[starts[row]:starts[row + 1] - 1], called[row]) if row in called else []
        yield max(len(own) - 1, 0), [
            {"label": rule.label, "kind": rule.kind, "first_word": int(np.searchsorted(own, start)),
             "end_word": int(np.searchsorted(own, end))} for start, end, rule in matches]


MATCHES = "array<struct<label:string,kind:string,first_word:bigint,end_word:bigint>>"


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``matches`` and ``score``.

    A match has the license's ``label``, the ``kind`` of its rule (``passage`` of
    a license, name with ``version``, plain ``name``, or fixed ``phrase``) and its
    words, counted from 0, the end excluded. ``score`` is the confidence of
    the surest match, 0 without any. Null and empty texts have no words and no
    matches; repeated rows each give a row. Other columns are not returned.
    """
    kind = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()),
                               ("first_word", pa.int64()), ("end_word", pa.int64())]))

    def scan(batches):
        for batch in batches:
            for first, last in row_chunks(batch.column("text"), CHUNK_BYTES):
                words, matches = zip(*_scan(batch.column("text")[first:last]), strict=True)
                scores = [max((CONFIDENCE[match["kind"]] for match in own), default=0.0) for own in matches]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[first:last], pa.array(words, pa.int64()), pa.array(matches, kind), pa.array(scores)],
                    [id_col, "n_words", "matches", "score"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return source.mapInArrow(scan, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, n_words bigint, "
                                   f"matches {MATCHES}, score double")
