"""Type 2 history: runs of equal consecutive values become versions.

Per entity, events ordered by time carry an attribute tuple; each run of
equal consecutive tuples (nulls comparing equal) is one version, valid from
its first event until the next version starts.

A window partitioned by the entity would put all events of one entity into
one task. Instead, events are numbered globally in (entity, time, tiebreak)
order (:func:`starmart.operators.keys.with_row_number`, range-partitioned),
each event finds its predecessor by an equi-join on the number, and version
starts are numbered globally again; an entity's version number is its start's
global number minus the entity's first one. Every step is a join or a partial
aggregate, so a single very active entity is still spread across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_row_number


def versions(events: DataFrame, entity: str, time: str, tiebreak: str,
             attributes: list[str], absent: str | None = None) -> DataFrame:
    """One row per version: entity, version, attributes, valid_from, valid_to, is_current.

    An event without a time comes before all others, and a version that starts
    with it has no ``valid_from``. ``absent`` names a boolean column that marks
    events after which the entity has no attributes: they end a version and
    start none. Events without an entity are left out.
    """
    order = [entity, time, tiebreak]
    state = [entity, *attributes, *([absent] if absent else [])]
    events = events.filter(F.col(entity).isNotNull()).select(*dict.fromkeys([*order, *state]))
    numbered = with_row_number(events, order, "_seq")
    previous = numbered.select((F.col("_seq") + 1).alias("_seq"),
                               *[F.col(c).alias(f"_prev_{c}") for c in state])
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_prev_{c}")) for c in state])
    starts = numbered.join(previous, "_seq", "left").filter(~same).select(*events.columns)
    starts = with_row_number(starts, order, "_start")
    following = starts.select(entity, (F.col("_start") - 1).alias("_start"), F.col(time).alias("valid_to"))
    runs = starts.join(following, [entity, "_start"], "left")
    if absent:
        runs = with_row_number(runs.filter(~F.col(absent)).drop("_start"), order, "_start")
    first = runs.groupBy(entity).agg(F.min("_start").alias("_first"))
    return (runs.join(first, entity)
            .select(entity, (F.col("_start") - F.col("_first") + 1).cast("int").alias("version"),
                    *attributes, F.col(time).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
