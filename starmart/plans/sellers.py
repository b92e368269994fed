"""Sellers over time: their address history from a feed of changes.

The feed reports new addresses (``upsert``) and sellers that leave
(``delete``). Changes arrive late, more than once, and corrected within the
same second, so the history follows from the set of changes, not their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_timestamp
from starmart.functions.text import normalize_text
from starmart.operators.aggregates import dominant_value
from starmart.operators.asof import version_in_force
from starmart.operators.history import versions
from starmart.sources.schemas import MONEY
from starmart.sources.store import TableStore

ADDRESS = ("zip_prefix", "city", "state")
HISTORY, LOG, REJECTED = "seller_history", "seller_change_log", "seller_changes_rejected"


def _address() -> list[Column]:
    return [F.col("seller_zip_code_prefix").alias("zip_prefix"), normalize_text("seller_city").alias("city"),
            F.col("seller_state").alias("state")]


def rejection(changes: DataFrame) -> DataFrame:
    """``changes`` with ``reason``, why a change can't be applied (null if it can)."""
    return changes.withColumn(
        "reason", F.when(F.col("seller_id").isNull(), "no_seller")
        .when(parse_timestamp("changed_at").isNull(), "no_time")
        .when(~F.coalesce(F.col("change_type").isin("upsert", "delete"), F.lit(False)), "unknown_type"))


def seller_events(sellers: DataFrame, changes: DataFrame) -> DataFrame:
    """Addresses of sellers in time: those before all changes, without a time, and each valid change.

    Repeated changes count once. A seller with several addresses in
    ``sellers`` starts with the smallest.
    """
    opening = (sellers.filter(F.col("seller_id").isNotNull())
               .groupBy("seller_id").agg(F.min(F.struct(*_address())).alias("a"))
               .select("seller_id", F.lit(None).cast("long").alias("change_id"),
                       F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(False).alias("left"), "a.*"))
    valid = rejection(changes).filter(F.col("reason").isNull())
    left = F.col("change_type") == "delete"
    changed = valid.select("seller_id", "change_id", parse_timestamp("changed_at").alias("at"), left.alias("left"), *_address())
    changed = changed.select("seller_id", "change_id", "at", "left",
                             *[F.when(~F.col("left"), F.col(c)).alias(c) for c in ADDRESS])
    return opening.unionByName(changed.distinct())


def history_of(events: DataFrame) -> DataFrame:
    """The type 2 history of :func:`seller_events`; of changes at one time, the last logged counts."""
    last = (events.groupBy("seller_id", "at")
            .agg(F.max(F.struct("change_id", "left", *ADDRESS)).alias("c")).select("seller_id", "at", "c.*"))
    return versions(last, "seller_id", "at", "change_id", list(ADDRESS), absent="left")


def seller_history(sellers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every address a seller had: one row per unbroken run of equal addresses.

    ``valid_from`` is null for the address from before all changes,
    ``valid_to`` is when another address or a departure ended it.
    """
    return history_of(seller_events(sellers, changes))


def apply_seller_changes(spark: SparkSession, sellers: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Bring the stored history under ``root`` up to date with a batch of changes.

    The store keeps every applied change, so a batch may hold changes older
    than those applied before: the history of each seller in it is derived
    anew from all its changes, and other sellers' rows are copied. Changes that
    can't be applied go to ``seller_changes_rejected`` with the reason. A batch
    that holds nothing new publishes nothing. Returns the history as stored.
    """
    store = TableStore(spark, root)
    events = seller_events(sellers, changes)
    refused = rejection(changes).filter(F.col("reason").isNotNull()).distinct()
    if store.current_version() is None:
        store.publish({HISTORY: history_of(events), LOG: events, REJECTED: refused})
        return store.read(HISTORY)
    stored = store.read_all([HISTORY, LOG, REJECTED])
    known = stored[LOG].select(F.col("seller_id").alias("_seller"), F.col("change_id").alias("_change"))
    new = events.join(known, (events["seller_id"] == known["_seller"])
                      & events["change_id"].eqNullSafe(known["_change"]), "left_anti")
    refused_before = stored[REJECTED]
    new_refused = refused.exceptAll(refused_before)
    if new.isEmpty() and new_refused.isEmpty():
        return stored[HISTORY]
    log = stored[LOG].unionByName(new)
    touched = new.select("seller_id").distinct()
    store.publish({
        HISTORY: stored[HISTORY].join(touched, "seller_id", "left_anti").unionByName(
            history_of(log.join(touched, "seller_id", "left_semi"))),
        LOG: log,
        REJECTED: refused_before.unionByName(new_refused),
    })
    return store.read(HISTORY)


def fact_seller_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each sale with the seller's version and state in force at its purchase.

    ``fact`` has the seller's id and ``purchased_at``. A sale at the very moment
    of a change belongs to the new version; one made while the seller was away
    has none.
    """
    sales = fact.select("order_id", "order_item_id", "seller_id", F.col("total_amount").cast(MONEY).alias("total_amount"),
                        "purchased_at")
    versioned = version_in_force(sales, "seller_id", "purchased_at",
                                 history.withColumnRenamed("state", "seller_state"), ["version", "seller_state"])
    return versioned.select("order_id", "order_item_id", "seller_id", "version", "seller_state", "total_amount")


def _plain_state(state: str) -> Column:
    """A state in upper case without outer spaces; null if nothing is left."""
    plain = F.upper(F.trim(F.col(state)))
    return F.when(plain != "", plain)


def seller_state_mismatch(history: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Sellers whose current state differs from the one most observations of their zip prefix carry.

    Repeated observations count once; ties go to the smallest state.
    """
    seen = geolocation.distinct().select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
                                         _plain_state("geolocation_state").alias("located_state"), F.lit(1).alias("n"))
    located = dominant_value(seen.filter(F.col("located_state").isNotNull()), "zip_prefix", "located_state", "n")
    current = history.filter("is_current").select("seller_id", "zip_prefix", "city", _plain_state("state").alias("stored_state"))
    return (current.join(located, "zip_prefix").filter(F.col("stored_state") != F.col("located_state"))
            .select("seller_id", "zip_prefix", "city", "stored_state", "located_state"))
