"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier is trained with the non-negative positive-unlabelled
risk: with class prior ``p``, the risk of calling texts clean is measured on
unlabelled text, less ``p`` times the same risk on the toxic examples, and is
kept from going below zero. No text has to be confirmed as clean.

Features are the distinct words of a whole text and their first 4 to 6 bytes,
so that inflected forms share what their stem has taught.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import distinct, text_chunks

PREFIXES = (None, 4, 5, 6)
CELLS = 1 << 22


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct feature cells of each text, only the ``wanted`` ones if given."""
    for chunk in text_chunks(column):
        places = chunk.places()
        texts = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(chunk.bounds))
        keys = []
        for prefix in PREFIXES:
            hashes = chunk.hashes(places, prefix) + np.uint64(prefix or 0)
            cells = (hashes >> np.uint64(42)).astype(np.int64)
            keep = slice(None) if wanted is None else wanted[cells]
            keys.append(texts[keep] * CELLS + cells[keep])
        found = distinct(np.concatenate(keys))
        cuts = np.searchsorted(found, np.arange(len(chunk.bounds)) * CELLS)
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            yield found[lo:hi] % CELLS


@dataclass
class ToxicityModel:
    """Weights of the feature cells, and the weight that every text starts from."""

    weights: np.ndarray
    bias: float


def fit_pu(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
           features: int = 1500, steps: int = 300, decay: float = 1e-4) -> ToxicityModel:
    """Fit the linear classifier on the feature cells of both samples.

    The cells whose share of toxic texts most exceeds their share of
    unlabelled texts, in standard errors, become features. Without any toxic
    example every text gets the prior.
    """
    weights, prior = np.zeros(CELLS, dtype=np.float32), min(max(prior, 1e-3), 0.999)
    if not toxic or not unlabelled:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    share = [np.bincount(np.concatenate(part), minlength=CELLS) / len(part) for part in (toxic, unlabelled)]
    spread = np.sqrt((share[0] + share[1] + 1 / len(toxic)) / len(toxic))
    chosen = np.sort(np.argsort(-np.abs(share[0] - share[1]) / spread, kind="stable")[:features])

    def matrix(part: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(part), len(chosen)), dtype=np.float32)
        for row, cells in enumerate(part):
            out[row, np.flatnonzero(np.isin(chosen, cells, assume_unique=True))] = 1
        return out

    x_p, x_u = matrix(toxic), matrix(unlabelled)
    w = np.zeros(len(chosen) + 1, dtype=np.float64)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z_p, z_u = x_p @ w[:-1].astype(np.float32) + w[-1], x_u @ w[:-1].astype(np.float32) + w[-1]
        s_p, s_u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        clean_risk = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        # Where the estimated risk on clean texts is negative, step back from overfitting it.
        sign = 1.0 if clean_risk >= 0 else -1.0
        to_p = (prior * (s_p - 1) * (sign > 0) - sign * prior * s_p) / len(s_p)
        to_u = sign * s_u / len(s_u)
        slope = np.append(x_p.T @ to_p.astype(np.float32) + x_u.T @ to_u.astype(np.float32),
                          to_p.sum() + to_u.sum())
        slope[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity(texts: DataFrame, labels: DataFrame, max_toxic: int = 3000,
                   max_unlabelled: int = 6000) -> ToxicityModel:
    """Learn from ``texts`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``max_toxic`` confirmed examples and ``max_unlabelled`` texts of
    any kind are used, picked by a hash of their ids; the class prior is the
    toxic share of all labelled rows. Rows with a null id or label teach
    nothing; an id labelled twice counts as toxic if either row says so.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    known = known.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    prior = known.agg(F.avg("toxic")).first()[0]
    by_hash = F.xxhash64("doc_id", F.lit(17))
    toxic = known.where("toxic = 1").orderBy(by_hash, "doc_id").limit(max_toxic).select("doc_id", F.lit(1).alias("p"))
    others = (texts.where("doc_id is not null").select("doc_id").distinct().orderBy(by_hash, "doc_id")
              .limit(max_unlabelled).select("doc_id", F.lit(0).alias("p")))

    def extract(batches):
        for batch in batches:
            cells = [c.astype(np.int32) for c in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(cells, pa.list_(pa.int32()))],
                                             ["p", "cells"])

    sample = (texts.join(F.broadcast(toxic.unionByName(others)), "doc_id").select("p", "text")
              .mapInArrow(extract, "p int, cells array<int>").toArrow())
    kind = sample.column("p").to_pylist()
    cells = [c.values.to_numpy() for c in sample.column("cells")]
    return fit_pu([c for c, p in zip(cells, kind, strict=True) if p],
                  [c for c, p in zip(cells, kind, strict=True) if not p], prior or 0.0)


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each text (``doc_id``, ``text``) is toxic; null is an empty text."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        wanted = model.weights != 0
        for batch in batches:
            sums = np.array([model.weights[cells].sum(dtype=np.float64)
                             for cells in text_features(batch.column("text"), wanted)], dtype=np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums + model.bias, -50, 50))))],
                ["doc_id", "score"])

    return texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double")
