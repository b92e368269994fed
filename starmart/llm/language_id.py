"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters, most
frequent first. A text gets the language whose profile is nearest to its own
by out-of-place distance: the sum over the text's n-grams of how far their
ranks lie apart, an n-gram missing from the profile costing its whole length.
Letters are lower-cased; a run of other characters is one boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from starmart.llm.pins import with_columns
from starmart.llm.words import row_chunks
from starmart.session import limit_batch_bytes

UNKNOWN = "und"
_BREAK = 32


@cache
def _letters() -> np.ndarray:
    """Every code point's lower-case letter, or the boundary character."""
    folded = np.full(0x110000, _BREAK, dtype=np.uint64)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            low = char.lower()
            folded[point] = ord(low) if len(low) == 1 else point
    return folded


def text_ngrams(column: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams of each text as integers of 21 bits per character, repeats kept."""
    for first, last in row_chunks(column):
        texts = column.slice(first, last - first).to_pylist()
        joined = "\n" + "".join(f"{text or ''}\n" for text in texts)
        folded = _letters()[np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)]
        ends = np.cumsum([0] + [len(text or "") + 1 for text in texts])
        letter = folded != _BREAK
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[ends] = True
        line, at = folded[keep], (np.cumsum(keep) - 1)[ends]
        two = line[:-1] | line[1:] << np.uint64(21)
        three = two[:-1] | line[2:] << np.uint64(42)
        inner = line == _BREAK
        for lo, hi in zip(at[:-1], at[1:], strict=True):
            # Both ends are boundaries; a boundary alone or inside is no n-gram.
            one = line[lo:hi + 1]
            pairs = two[lo:hi][~(inner[lo:hi] & inner[lo + 1:hi + 1])]
            triples = three[lo:max(lo, hi - 1)]
            yield np.concatenate([one[one != _BREAK], pairs, triples[~inner[lo + 1:max(lo + 1, hi)]]])


def _ranked(grams: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, ties in code order."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(texts: DataFrame, length: int = 400) -> DataFrame:
    """Profiles (``lang``, ``gram``, ``rank``) counted over all ``texts`` (``text``, ``lang``)."""

    def summed(lang: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.concatenate(parts, axis=1)
        order = np.argsort(values)
        values, counts = values[order], counts[order]
        firsts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(firsts), pa.string()), pa.array(values[firsts]),
             pa.array(np.add.reduceat(counts, firsts))], ["lang", "gram", "n"])

    def count(batches):
        waiting: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, found in zip(batch.column("lang").to_pylist(), text_ngrams(batch.column("text")), strict=True):
                values, counts = np.unique(found, return_counts=True)
                if len(values):
                    waiting.setdefault(lang, []).append(np.stack([values.view(np.int64), counts]))
                    size += len(values)
                if size > 1_000_000:
                    yield from (summed(*item) for item in waiting.items())
                    waiting, size = {}, 0
        yield from (summed(*item) for item in waiting.items())

    limit_batch_bytes(texts.sparkSession)
    counted = (texts.where("lang is not null").select("text", "lang")
               .mapInArrow(count, "lang string, gram bigint, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length).drop("n")


def identify_languages(texts: DataFrame, profiles: DataFrame, length: int = 400) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``texts`` (``text``).

    ``score`` is 1 for a perfect match of ranks and 0 for no common n-gram.
    A null text, one without letters, or an empty set of profiles gives
    ``und`` and 0. Equal distances go to the first language name. The profiles
    (``length`` rows per language) are sent to every task. Columns named like
    the new ones are replaced.
    """
    rows = profiles.toArrow()
    langs = sorted(set(rows.column("lang").to_pylist()))
    grams = np.unique(rows.column("gram").to_numpy()) if rows.num_rows else np.zeros(1, np.int64)
    ranks = np.full((len(grams) + 1, max(1, len(langs))), length + 1, dtype=np.int64)
    index = np.array([langs.index(x) for x in rows.column("lang").to_pylist()], dtype=np.int64)
    ranks[np.searchsorted(grams, rows.column("gram").to_numpy()), index] = rows.column("rank").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast((langs, grams, ranks))

    def predict(batches):
        langs, grams, ranks = shared.value
        for batch in batches:
            names, scores = [], []
            for found in text_ngrams(batch.column("text")):
                own = _ranked(found, length).view(np.int64)
                if not len(own) or not langs:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(grams, own)
                at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
                place = np.arange(1, len(own) + 1)[:, None]
                apart = np.where(ranks[at] > length, length, np.abs(ranks[at] - place)).sum(axis=0)
                best = int(np.argmin(apart))
                names.append(langs[best])
                scores.append(1 - float(apart[best]) / (length * len(own)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    limit_batch_bytes(texts.sparkSession)
    texts = texts.drop("lang_pred", "score")
    return texts.mapInArrow(predict, with_columns(texts, lang_pred=StringType(), score=DoubleType()))
