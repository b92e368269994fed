"""Language-model scores from a probabilistic suffix tree over characters.

The model reads a text as the lower-cased UTF-8 bytes of its words, one space
after each word and one end sign. The tree keeps a context of up to ``depth``
preceding signs if it is frequent enough and its next-sign distribution
differs clearly from that of the context one sign shorter. Each sign is then
scored by the longest context kept. Contexts are held as a table; the most
common ones are sent to every task, the others joined where a text needs them.

Beside it stands a unigram model over whole words, as a base to compare with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.pins import pin
from starmart.llm.words import row_chunks, text_chunks

END = 10
END_WORD = 1
# Contexts of up to so many signs are few in any corpus: always kept and sent to every task.
SHORT = 2
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def text_signs(column: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signs of consecutive texts with ``depth`` signs of padding, and where each text ends.

    The arrays of a text's signs start right after the end sign before it;
    the padding is made of end signs.
    """
    for first, last in row_chunks(column):
        texts = column.slice(first, last - first).to_pylist()
        line = np.frombuffer("".join(f"{text or ''} \n" for text in texts).encode(), dtype=np.uint8)
        sizes = np.array([len((text or "").encode()) + 2 for text in texts])
        last_signs = np.cumsum(sizes) - 1
        signs = _FOLD[line]
        keep = signs != 32
        keep[1:] |= (signs[:-1] != 32)
        keep[0] &= signs[0] != 32
        heads = last_signs[:-1] + 1
        keep[heads] = signs[heads] != 32
        keep[last_signs] = True
        signs[last_signs] = END
        yield (np.concatenate([np.full(depth, END, np.uint8), signs[keep]]),
               (np.cumsum(keep) - 1)[last_signs] + depth)


def _older(signs: np.ndarray, ends: np.ndarray, depth: int, end: int = END) -> Iterator[np.ndarray]:
    """For 1 to ``depth``: the sign that many places before each, ``end`` before a text's start."""
    heads = np.concatenate([[depth], ends[:-1] + 1])
    for back in range(1, depth + 1):
        before = signs[depth - back:len(signs) - back].copy()
        for step in range(back - 1):
            at = heads + step - depth
            before[at[heads + step <= ends]] = end
        yield before


def count_contexts(texts: DataFrame, depth: int, together: int = 0) -> DataFrame:
    """How often each run of ``depth`` signs and the next one occurs (``code``, ``n``).

    A code holds the next sign in its lowest byte and older signs above it.
    Runs that end in the same ``together`` signs, if given, are in one partition.
    """

    def count(batches):
        waiting, size, counted = [], 0, []
        for batch in batches:
            for signs, ends in text_signs(batch.column(0), depth):
                code = signs[depth:].astype(np.int64)
                for back, before in enumerate(_older(signs, ends, depth), 1):
                    code |= before.astype(np.int64) << (8 * back)
                waiting.append(code)
                size += len(code)
                if size > 4_000_000:
                    counted.append(np.unique(np.concatenate(waiting), return_counts=True))
                    waiting, size = [], 0
                    if sum(len(codes) for codes, _ in counted) > 8_000_000:
                        yield _added(counted)
                        counted = []
        if waiting:
            counted.append(np.unique(np.concatenate(waiting), return_counts=True))
        if counted:
            yield _added(counted)

    counted = texts.mapInArrow(count, "code bigint, n bigint")
    if not together:
        return counted.groupBy("code").agg(F.sum("n").alias("n"))
    # Each code stays where its last signs sent it, so this shuffle is the only one.
    last = F.expr(f"shiftright(code, 8) & {(1 << 8 * together) - 1}")
    return (counted.withColumn("last", last).repartition("last").groupBy("last", "code")
            .agg(F.sum("n").alias("n")).select("code", "n"))


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The sum of several counts."""
    codes, counts = (np.concatenate(part) for part in zip(*parts, strict=True))
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    heads = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return pa.RecordBatch.from_arrays([pa.array(codes[heads]), pa.array(np.add.reduceat(counts, heads))], ["code", "n"])


def _counted(parts: list[np.ndarray]) -> pa.RecordBatch:
    codes, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])


@dataclass
class SuffixTree:
    """State 0 is a dead end, 1 the root; then come the contexts with longer ones, then all others.

    ``column`` gives each sign its column; signs never seen share one, as they
    are equally likely everywhere. ``longer`` leads from a state and the sign
    before its context to the next state, and has rows only for states that
    lead somewhere. Only next signs seen after a context have a log probability
    of their own (``values``): ``seen`` marks their columns, 64 to a number, and
    ``first`` is the place of the first one marked there. Others take that of
    the state one sign shorter (``up``), lowered by ``step``. ``rare`` has the
    contexts that are not in the tables; ``longer`` has the number of states
    where one of them begins.
    """

    depth: int
    weight: float
    column: np.ndarray
    longer: np.ndarray
    seen: np.ndarray
    first: np.ndarray
    values: np.ndarray
    up: np.ndarray
    step: np.ndarray
    rare: DataFrame | None = None

    @property
    def logs(self) -> np.ndarray:
        """Log probability of every column after every state, as one full table."""
        states, columns = np.indices((len(self.up), self.longer.shape[1]))
        return self._log10(states.ravel(), columns.ravel()).reshape(states.shape)

    def _log10(self, state: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Log probability of each column after the state beside it."""
        cell = state * self.seen.shape[1] + (column >> 6)
        mark = np.left_shift(np.uint64(1), (column & 63).astype(np.uint64))
        seen = self.seen.ravel()[cell]
        own = (seen & mark) != 0
        place = self.first.ravel()[cell] + np.bitwise_count(seen & (mark - np.uint64(1)))
        logs = self.values[np.where(own, place, 0)].astype(np.float64)
        other = np.flatnonzero(~own)
        if len(other):
            state = state[other]
            logs[other] = self.step[state] + self._log10(self.up[state], column[other])
        return logs

    def _walk(self, older: Iterable[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The longest context in the tables for each of ``n`` signs, and where a rare one is longer.

        ``older`` has the columns of the signs before them, latest first.
        """
        best = here = np.ones(n, dtype=np.int32)
        rare = np.zeros(n, dtype=bool)
        for before in older:
            here = self.longer[np.where(here < len(self.longer), here, 0), before]
            begins = here == len(self.up)
            rare |= begins
            best = np.where((here > 0) & ~begins, here, best)
        return best, rare

    def log10_probabilities(self, signs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Log probability of each text that ``text_signs`` gave, and its signs that rare contexts score.

        Those are left out of the sum and listed by their codes.
        """
        columns = self.column[signs]
        best, rare = self._walk(_older(columns, ends, self.depth, self.column[END]), len(signs) - self.depth)
        logs = self._log10(best, columns[self.depth:])
        at = np.flatnonzero(rare)
        code = signs[self.depth:][at].astype(np.int64)
        if len(at):
            for back, before in enumerate(_older(signs, ends, self.depth), 1):
                code |= before[at].astype(np.int64) << (8 * back)
        heads = np.concatenate([[0], ends[:-1] + 1 - self.depth])
        logs[at] = 0
        cuts = np.append(np.searchsorted(at, heads), len(at))
        return np.add.reduceat(logs, heads), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(code))

    def log10_of(self, code: np.ndarray) -> np.ndarray:
        """Log probability of each code's next sign after the longest of its contexts in the tables."""
        older = (self.column[code >> (8 * back) & 255] for back in range(1, self.depth + 1))
        return self._log10(self._walk(older, len(code))[0], self.column[code & 255])


@dataclass
class _Level:
    """Contexts of one length: their next signs by ``codes``, and where each context's begin (``heads``)."""

    codes: np.ndarray
    chances: np.ndarray
    heads: np.ndarray
    totals: np.ndarray
    gains: np.ndarray

    @property
    def contexts(self) -> np.ndarray:
        return self.codes[self.heads] >> 8

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.heads, len(self.codes)))


def _signs(code: np.ndarray, n: int) -> np.ndarray:
    """The latest ``n`` signs of each code."""
    return code & ((1 << 8 * n) - 1)


def _level(codes: np.ndarray, counts: np.ndarray, length: int, shorter: tuple[np.ndarray, np.ndarray] | None,
           weight: float) -> _Level:
    """Smoothed next-sign chances after all contexts of ``length`` signs, given those of the ``shorter`` ones."""
    own, at = np.unique(_signs(codes, length + 1), return_inverse=True)
    n = np.bincount(at, counts, len(own))
    heads = np.flatnonzero(np.diff(own >> 8, prepend=-1))
    totals = np.add.reduceat(n, heads)
    base = shorter[1][np.searchsorted(shorter[0], _signs(own, length))] if shorter else np.full(len(own), 1 / 256)
    chances = (n + weight * base) / (np.repeat(totals, np.diff(np.append(heads, len(own)))) + weight)
    return _Level(own, chances, heads, totals, np.add.reduceat(n * np.log(chances / base), heads))


def _long_contexts(texts: DataFrame, depth: int, last: _Level, min_count: int, min_gain: float,
                   weight: float) -> DataFrame:
    """Contexts kept of more than ``SHORT`` signs.

    One row each: length ``d``, ``context``, occurrences of it (``total``) and
    of the context one sign shorter (``above``), next signs and their log probabilities.
    """
    shared = texts.sparkSession.sparkContext.broadcast((last.codes, last.chances))

    def learn(batches):
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        codes, counts = (np.concatenate(part) for part in zip(*parts, strict=True))
        levels, shorter = [], shared.value
        for d in range(SHORT + 1, depth + 1):
            levels.append(_level(codes, counts, d, shorter, weight))
            shorter = levels[-1].codes, levels[-1].chances
        needed = np.zeros(0, dtype=np.int64)
        for d in range(depth, SHORT, -1):
            level = levels[d - SHORT - 1]
            price = min_gain + 0.5 * level.sizes() * np.log(level.totals)
            keep = (level.totals >= min_count) & (level.gains >= price) | np.isin(level.contexts, needed)
            contexts, sizes = level.contexts[keep], level.sizes()[keep]
            needed = _signs(contexts, d - 1)
            above = np.zeros(len(contexts))
            if d > SHORT + 1:
                up = levels[d - SHORT - 2]
                above = up.totals[np.searchsorted(up.contexts, needed)]
            inside = np.repeat(keep, level.sizes())
            cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(contexts), d, np.int32)), pa.array(contexts),
                 pa.array(level.totals[keep].astype(np.int64)), pa.array(above.astype(np.int64)),
                 pa.ListArray.from_arrays(cuts, pa.array(_signs(level.codes[inside], 1).astype(np.int16))),
                 pa.ListArray.from_arrays(cuts, pa.array(np.log10(level.chances[inside]).astype(np.float32)))],
                ["d", "context", "total", "above", "next", "logs"])
            for first in range(0, out.num_rows, 10_000):
                yield out.slice(first, 10_000)

    # Contexts that end in the same signs meet in one task, with all they need but the short ones.
    return count_contexts(texts, depth, SHORT + 1).mapInArrow(
        learn, "d int, context bigint, total bigint, above bigint, next array<smallint>, logs array<float>")


def learn_suffix_tree(texts: DataFrame, depth: int = 6, min_count: int = 30, min_gain: float = 10.0,
                      weight: float = 10.0, shared: int = 1_000_000) -> SuffixTree:
    """Learn the tree from all ``texts`` (one text column).

    A context is kept if it occurs at least ``min_count`` times, so the tree
    grows with the corpus, and if its next signs, coded by its own
    distribution rather than by that of the shorter context, save at least
    ``min_gain`` nats and the price of that distribution: for each next sign,
    half the logarithm of the context's occurrences. All shorter contexts that
    a kept one ends in are kept too. Each distribution is smoothed with the shorter context's, counted ``weight``
    times. At most ``shared`` contexts, the most common ones, and those of up
    to ``SHORT`` signs are sent to every task.
    """
    short = count_contexts(texts, min(SHORT, depth)).toArrow()
    codes, counts = (short.column(c).to_numpy() for c in ("code", "n"))
    met = np.union1d(codes & 255, [END])
    column = np.full(256, len(met), dtype=np.uint8 if len(met) < 256 else np.int16)
    column[met] = np.arange(len(met))
    if not len(codes):
        none = np.zeros(0, dtype=np.int64)
        return _tree(depth, weight, column, [(np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64), none, none)])

    parts, last = [], None
    for d in range(min(SHORT, depth) + 1):
        last = _level(codes, counts, d, last and (last.codes, last.chances), weight)
        parts.append((last.contexts, last.totals, last.sizes(), _signs(last.codes, 1), np.log10(last.chances)))
    rare, begins = None, None
    if depth > SHORT:
        kept = pin(_long_contexts(texts, depth, last, min_count, min_gain, weight), "kept")
        sizes = kept.groupBy("total").agg(F.count("*").alias("n")).orderBy(F.desc("total")).toArrow()
        totals, upto = sizes.column("total").to_numpy(), np.cumsum(sizes.column("n").to_numpy())
        least = int(totals[upto <= shared][-1]) if (upto <= shared).any() else np.iinfo(np.int64).max
        common = kept.where(F.col("total") >= least).toArrow()
        for d in range(SHORT + 1, depth + 1):
            rows = common.filter(pc.equal(common.column("d"), d)).sort_by("context").combine_chunks()
            parts.append((rows.column("context").to_numpy(), rows.column("total").to_numpy(),
                          pc.list_value_length(rows.column("next")).to_numpy(),
                          pc.list_flatten(rows.column("next")).to_numpy(),
                          pc.list_flatten(rows.column("logs")).to_numpy()))
        if (upto > shared).any():
            rare = kept.where(F.col("total") < least)
            first = rare.where((F.col("d") == SHORT + 1) | (F.col("above") >= least)).select("d", "context").toArrow()
            begins = first.column("d").to_numpy(), first.column("context").to_numpy()

    return _tree(depth, weight, column, parts, begins, rare)


def _tree(depth: int, weight: float, column: np.ndarray, parts: list[tuple[np.ndarray, ...]],
          begins: tuple[np.ndarray, np.ndarray] | None = None, rare: DataFrame | None = None) -> SuffixTree:
    """The tree's tables from its contexts of each length.

    ``parts`` has, by length, the sorted contexts, their occurrences, how many
    next signs each has, those signs and their log probabilities; ``begins``
    the lengths and contexts at which ``rare`` ones begin.
    """
    width = int(column.max()) + 1
    states = 1 + sum(len(part[0]) for part in parts)
    up, step = np.zeros(states, dtype=np.int32), np.zeros(states, dtype=np.float32)
    # The dead end has all signs, so that a search for a sign ends there at the latest.
    owners, columns, values = [np.zeros(width, np.int64)], [np.arange(width)], [np.full(width, np.log10(1 / 256))]
    links = []
    start, above = 1, 0
    for d, (contexts, totals, sizes, following, logs) in enumerate(parts):
        own = np.arange(start, start + len(contexts))
        step[own] = np.log10(weight / (totals + weight))
        owners.append(np.repeat(own, sizes))
        columns.append(column[following].astype(np.int64))
        values.append(logs)
        if d:
            children, to = contexts, own
            if begins is not None:
                new = begins[1][begins[0] == d]
                children, to = np.concatenate([contexts, new]), np.append(own, np.full(len(new), states))
            shorter = above + np.searchsorted(parts[d - 1][0], _signs(children, d - 1))
            up[own] = shorter[:len(own)]
            links.append((shorter, column[children >> 8 * (d - 1)], to))
        start, above = start + len(contexts), start

    words = (width + 63) // 64
    owner, place = np.concatenate(owners), np.concatenate(columns)
    cell = owner * words + (place >> 6)
    heads = np.flatnonzero(np.diff(cell, prepend=-1))
    seen, first = np.zeros(states * words, dtype=np.uint64), np.zeros(states * words, dtype=np.int32)
    seen[cell[heads]] = np.bitwise_or.reduceat(np.left_shift(np.uint64(1), (place & 63).astype(np.uint64)), heads)
    first[cell[heads]] = heads

    # States that lead to others come first, as only they have a row in ``longer``.
    leads = np.zeros(states, dtype=bool)
    leads[:2] = True
    for shorter, _, _ in links:
        leads[shorter] = True
    order = np.argsort(~leads, kind="stable")
    number = np.full(states + 1, states, dtype=np.int32)
    number[order] = np.arange(states)
    longer = np.zeros((int(leads.sum()), width), dtype=np.int32)
    for shorter, before, to in links:
        longer[number[shorter], before] = number[to]
    return SuffixTree(depth, weight, column, longer, seen.reshape(-1, words)[order], first.reshape(-1, words)[order],
                      np.concatenate(values).astype(np.float32), number[up[order]], step[order], rare)


def _rare_scores(scored: DataFrame, rare: DataFrame, shared: Broadcast) -> DataFrame:
    """Log probability (``rare_score``) of the signs of each ``row`` that ``rare`` contexts score."""
    depth, weight = shared.value[-1].depth, shared.value[-1].weight

    def begin(batches):
        for batch in batches:
            base = shared.value[-1].log10_of(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base)], ["code", "base"])

    signs = scored.select("row", F.explode("signs").alias("code"))
    levels = (signs.select("code").distinct().mapInArrow(begin, "code bigint, base double")
              .withColumn("d", F.explode(F.sequence(F.lit(SHORT + 1), F.lit(depth))))
              .withColumn("context", F.expr("shiftright(code, 8) & (shiftleft(1L, 8 * d) - 1)")))
    place = F.array_position("next", F.expr("cast(code & 255 as smallint)")).cast("int")
    met = levels.join(rare, ["d", "context"]).select(
        "code", "base", F.struct("d", "total", F.get("logs", place - 1).cast("double").alias("log")).alias("step"))
    score = F.aggregate(F.array_sort(F.collect_list("step")), F.min("base"), lambda score, step: F.coalesce(
        step.log, score + F.log10(weight / (step.total + weight))))
    # From a file, whose size tells Spark whether to send the scores to every task.
    scores = pin(met.groupBy("code").agg(score.alias("score")), "rare")
    return signs.join(scores, "code").groupBy("row").agg(F.sum("score").alias("rare_score"))


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word hash in ``texts``, and of the end of a text (``word``, ``n``)."""

    def count(batches):
        for batch in batches:
            words = [np.full(batch.num_rows, END_WORD, np.uint64)]
            words += [chunk.hashes() for chunk in text_chunks(batch.column(0))]
            yield _counted([np.concatenate(words).view(np.int64)]).rename_columns(["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(documents: DataFrame, training: DataFrame, tree: SuffixTree,
                common_share: float = 2e-6) -> DataFrame:
    """Score every row of ``documents`` (``doc_id``, ``text``) under both models.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    seen in ``training``), ``train_tokens``, ``base_score`` (unigram model
    with 0.1 added to each count) and ``score`` (the suffix tree). Null is an
    empty text; ids need not be unique. Words with at least ``common_share``
    of all tokens, at most ``1 / common_share`` of them, are sent to every
    task; the counts of rarer words are joined.
    """
    spark = documents.sparkSession
    counts = pin(count_words(training), "words")
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= max(1.0, common_share * tokens)).orderBy("word").toArrow()
    shared = spark.sparkContext.broadcast(
        (common.column("word").to_numpy(), common.column("n").to_numpy(), replace(tree, rare=None)))

    def score(batches):
        known, known_n, tree = shared.value
        for batch in batches:
            column = batch.column("text")
            logs = [tree.log10_probabilities(*part) for part in text_signs(column, tree.depth)]
            n_tokens, n_known, base, rest = [], [], [], []
            for chunk in text_chunks(column):
                hashes = chunk.hashes().view(np.int64)
                for lo, hi in zip(chunk.bounds[:-1], chunk.bounds[1:], strict=True):
                    own = np.append(hashes[lo:hi], END_WORD)
                    at = np.minimum(np.searchsorted(known, own), max(len(known) - 1, 0))
                    hit = known[at] == own if len(known) else np.zeros(len(own), bool)
                    n_tokens.append(len(own))
                    n_known.append(int(hit.sum()))
                    base.append(float(np.log10(known_n[at[hit]] + 0.1).sum()) if hit.any() else 0.0)
                    rest.append(own[~hit])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(n_tokens, pa.int64()),
                 pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(np.concatenate([part[0] for part in logs]) if logs else [], pa.float64()),
                 pa.array(rest, pa.list_(pa.int64())),
                 pa.concat_arrays([part[1] for part in logs]) if logs else pa.array([], pa.list_(pa.int64()))],
                ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rest", "signs"])

    scored = pin(documents.select(F.monotonically_increasing_id().alias("row"),
                                  F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                 .mapInArrow(score, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, "
                                    "base double, score double, rest array<bigint>, "
                                    "signs array<bigint>"), "scored")
    rare = (scored.select("row", F.explode("rest").alias("word"))
            .join(counts.where(F.col("n") < max(1.0, common_share * tokens)), "word")
            .groupBy("row").agg(F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 0.1)).alias("rare_base")))
    seen = F.col("n_known") + F.coalesce("rare", F.lit(0))
    score = F.col("score")
    scores = scored.join(rare, "row", "left")
    if tree.rare is not None:
        scores = scores.join(_rare_scores(scored, tree.rare, shared), "row", "left")
        score = score + F.coalesce("rare_score", F.lit(0.0))
    return scores.select(
        "doc_id", "n_tokens", seen.alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + (F.col("n_tokens") - seen) * F.log10(F.lit(0.1))
         - F.col("n_tokens") * F.log10(F.lit(tokens + 0.1 * (words + 1)))).alias("base_score"),
        score.alias("score"))
