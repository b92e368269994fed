"""Generic data-quality operators.

Profiling operators report counts and reject nothing. Constraint checks
(unique keys, foreign keys, column contracts) return one row per rule with
its number of violations, so a load can fail loudly before anything is
written. Every check is an aggregate with partial (map-side) reduction; none
collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import is_blank
from starmart.sources.schemas import ColumnRule


class ValidationError(RuntimeError):
    """Raised when a built warehouse breaks one of its declared constraints."""


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames with the same columns, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_counts(tables: dict[str, DataFrame], names: Iterable[str] | None = None,
               count_name: str = "rows") -> DataFrame:
    """One ``(table_name, rows)`` row per table; every row counts."""
    names = list(tables) if names is None else list(names)
    return union_all([tables[n].agg(F.count(F.lit(1)).alias(count_name))
                      .select(F.lit(n).alias("table_name"), count_name) for n in names])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values found on two or more rows, with ``occurrences``.

    Values compare exactly; nulls in a key column group together.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of distinct key values held by more than one row (one row, ``value``)."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias("value"))


def missing_count(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    """Rows whose ``column`` is null, empty or only spaces."""
    return df.agg(F.count_if(is_blank(column)).alias(name))


def orphan_count(child: DataFrame, parent: DataFrame, on: str,
                 name: str = "value") -> DataFrame:
    """Child rows whose key matches no parent row; a null child key counts."""
    parent_keys = parent.select(F.col(on).alias("_parent_key")).distinct()
    orphans = child.join(parent_keys, child[on] == parent_keys["_parent_key"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias(name))


def violation_count(df: DataFrame, predicate: Column, name: str = "value") -> DataFrame:
    """Rows for which ``predicate`` is true (a null predicate does not count)."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def _per_rule(counts: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """One ``(rule, violations)`` row for each aggregate over ``counts``, also over no rows."""
    totals = counts.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(f"_v{i}")
                          for i, v in enumerate(violations.values())])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"_v{i}").alias("violations"))
        for i, rule in enumerate(violations)])))


def unique_violations(df: DataFrame, rules: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Violations of each unique key of a table, as ``(rule, violations)``.

    ``rules`` maps a rule's name to the expressions of its key. A non-null
    key held by more than one row counts once; a row with a null in the key
    counts once per row. All keys are counted in one pass over the table.
    """
    names = {rule: [f"_k{r}_{i}" for i in range(len(key))] for r, (rule, key) in enumerate(rules.items())}
    every = [n for key in names.values() for n in key]
    counts = (df.select(*[c.alias(n) for rule, key in rules.items() for c, n in zip(key, names[rule], strict=True)])
              .groupingSets([[F.col(n) for n in key] for key in names.values()], *every)
              .agg(F.count(F.lit(1)).alias("_rows"), F.grouping_id(*every).alias("_absent")))
    violations = {}
    for rule, key in names.items():
        # grouping_id has one bit per column, set for the columns outside the key.
        absent = int("".join("0" if n in key else "1" for n in every), 2)
        has_null = reduce(lambda a, b: a | b, [F.col(n).isNull() for n in key])
        violations[rule] = F.sum(F.when(F.col("_absent") != absent, 0).when(has_null, F.col("_rows"))
                                 .otherwise((F.col("_rows") > 1).cast("long")))
    return _per_rule(counts, violations)


def foreign_key_violations(child: DataFrame, parents: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Child rows whose non-null key matches no parent row, as ``(rule, violations)``.

    ``parents`` maps each integer key column of ``child`` to its parent table
    and key there. One pass over ``child`` counts the rows of every key value,
    so only distinct values meet the parents.
    """
    links = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("long").alias("_key")) for c in parents])
    used = (child.select(F.inline(links)).filter(F.col("_key").isNotNull())
            .groupBy("_column", "_key").agg(F.count(F.lit(1)).alias("_rows")))
    known = union_all([parent.select(F.lit(c).alias("_column"), F.col(key).cast("long").alias("_key"))
                       for c, (parent, key) in parents.items()])
    missing = used.join(known, ["_column", "_key"], "left_anti")
    return _per_rule(missing, {c: F.sum(F.when(F.col("_column") == c, F.col("_rows"))) for c in parents})


def column_rule_checks(df: DataFrame, table: str,
                       rules: Sequence[ColumnRule]) -> DataFrame:
    """Violations of declared column rules, one row per (column, rule) that applies.

    Rules: ``not_null`` for columns declared not null; ``max_length`` for text
    with a declared length, counting characters; ``range`` for numbers whose
    value must fit the declared type (a ``try_cast`` that overflows). A null
    breaks only ``not_null``. Run on the columns as built, before any cast,
    so that an overflow is counted rather than hidden. One scan per table.
    """
    from pyspark.sql.types import NumericType, StringType

    checks: list[tuple[str, str, Column]] = []
    present = set(df.columns)
    for rule in rules:
        if rule.name not in present:
            continue
        c = F.col(rule.name)
        if rule.not_null:
            checks.append((rule.name, "not_null", c.isNull()))
        if isinstance(rule.dtype, StringType) and rule.max_length:
            checks.append((rule.name, "max_length", F.length(c) > rule.max_length))
        if isinstance(rule.dtype, NumericType):
            checks.append((rule.name, "range", c.isNotNull() & c.try_cast(rule.dtype).isNull()))
    counts = df.agg(*[F.count_if(pred).alias(f"_c{i}") for i, (_, _, pred) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                              F.lit(name).alias("rule"), F.col(f"_c{i}").alias("violations"))
                     for i, (col, name, _) in enumerate(checks)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def failed_rules(rules: dict[str, Column]) -> Column:
    """Names of the rules whose predicate is true, ascending, without repeats."""
    flagged = [F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))
