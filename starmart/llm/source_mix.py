"""Mixing sources to target weights by Poisson replication.

A source's mean repetition rate is its target volume over its own volume.
Each document is repeated as often as a Poisson distribution with that mean
says for a uniform number hashed from the document and a seed, so a rerun
gives the same mix. All copies are then shuffled. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.pins import pin

# Up to so many sources, their rates are sent to every task; beyond it they are joined.
SENT_SOURCES = 100_000
# Rows of one source are dealt over so many groups for that join.
SALTS = 64


def source_rates(documents: DataFrame, source_col: str = "source", targets: dict[str | None, float] | None = None,
                 evenness: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Mean repetition rate (``rate``) of every source (``_source``).

    ``targets`` gives relative weights by source; a source it leaves out gets
    none. Without it, weights are volumes to the power ``1 - evenness``: 0
    keeps the present mix, 1 gives all sources the same volume. The mix has
    ``epochs`` times the volume of the input, counted in bytes of text.
    """
    sizes = pin(documents.groupBy(F.col(source_col).cast("string").alias("_source"))
                .agg(F.sum(F.greatest(F.octet_length("text"), F.lit(1))).cast("double").alias("volume")), "sources")
    if targets is None:
        weight = F.pow("volume", F.lit(1 - evenness))
    else:
        weight = F.lit(0.0)
        for source, share in targets.items():
            weight = F.when(F.col("_source").eqNullSafe(source), float(share)).otherwise(weight)
    weighed = sizes.withColumn("weight", weight)
    volume, share = weighed.agg(F.coalesce(F.sum("volume"), F.lit(0.0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    rate = epochs * volume / share * F.col("weight") / F.col("volume") if share > 0 else F.lit(0.0)
    return weighed.select("_source", rate.alias("rate"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The Poisson variable with mean ``rate`` whose cumulative probability first exceeds ``uniform``.

    Probabilities are added up from 0 on, in steps taken in logarithms, so
    that large means don't underflow.
    """
    steps = F.sequence(F.lit(0), F.ceil(rate + 9 * F.sqrt(rate) + 25).cast("int"))
    start = F.struct((-rate).alias("log"), F.lit(0.0).alias("total"), F.lit(0).alias("n"))

    def add(state: Column, k: Column) -> Column:
        total = state.total + F.exp(state.log)
        return F.struct((state.log + F.log(rate) - F.log(k + 1.0)).alias("log"), total.alias("total"),
                        (state.n + (total <= uniform).cast("int")).alias("n"))

    return F.when(rate > 0, F.aggregate(steps, start, add, lambda state: state.n)).otherwise(0)


def mix_sources(documents: DataFrame, source_col: str = "source", targets: dict[str | None, float] | None = None,
                evenness: float = 0.5, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """Repeat and shuffle ``documents`` so that sources reach their target weights.

    Returns the columns of ``documents`` with ``copy`` (from 1; it replaces a
    column of that name). Null is a source like any other; null and empty
    texts count as one byte. Rows equal in id and text are repeated alike.
    """
    def uniform(*parts: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(2.0**53)

    rates = pin(source_rates(documents, source_col, targets, evenness, epochs)
                .withColumnRenamed("rate", "_rate"), "rates")
    source = F.col(source_col).cast("string")
    known = documents.drop("copy")
    if rates.count() <= SENT_SOURCES:
        known = known.join(F.broadcast(rates), source.eqNullSafe(F.col("_source")))
    else:
        salted = rates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        known = known.withColumn("_own", F.pmod(F.xxhash64("doc_id", "text"), F.lit(SALTS))).join(
            salted, source.eqNullSafe(F.col("_source")) & (F.col("_own") == F.col("_salt")))
    copies = known.withColumn("_times", poisson_count(F.col("_rate"), uniform(F.lit(seed), "doc_id", "text")))
    repeated = (copies.where("_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
                .select(*[c for c in documents.columns if c != "copy"], "copy"))
    return repeated.orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", F.col("copy"), "text"))
