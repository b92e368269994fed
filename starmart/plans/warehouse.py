"""Building the star schema from cleaned staging.

:func:`build_warehouse` returns the seven tables as lazy DataFrames, in the
declared types. Dimensions come first; the fact looks their keys up. The
spelling-to-label maps for statuses and payment types are built once and
shared by the dimensions and the fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import ValidationError
from starmart.plans import dimensions as D
from starmart.plans.fact import ORDER_VALUES, fact_sales
from starmart.sources.schemas import WAREHOUSE_CONTRACTS, WAREHOUSE_TABLES


MEMBER_KEYS = ("customer_key", "product_key", "seller_key")


def conform(df: DataFrame, table: str, as_built: Collection[str] = ()) -> DataFrame:
    """Cast a built table to its declared column types, in declared order.

    A column missing from ``df`` takes its declared default; without one it is
    skipped (such as ``sales_key`` of an unnumbered fact). Nulls are kept, for
    the column checks to find. Columns in ``as_built`` are not cast.
    """
    present = set(df.columns)
    return df.select(*[F.col(c.name) if c.name in as_built else
                       (F.col(c.name) if c.name in present else F.lit(c.default)).cast(c.dtype).alias(c.name)
                       for c in WAREHOUSE_CONTRACTS[table] if c.name in present or c.default is not None])


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """``df`` as a complete ``table``: all declared columns, in their types and order.

    A column that ``df`` lacks takes its declared default, or null if it may be
    null; without either the load is refused. Nulls in a column that is there
    are kept, for the column checks to find.
    """
    rules = WAREHOUSE_CONTRACTS[table]
    missing = [c.name for c in rules if c.name not in df.columns and c.default is None and c.not_null]
    if missing:
        raise ValidationError(f"{table} can't be loaded without {', '.join(missing)}")
    return df.select(*[(F.col(c.name) if c.name in df.columns else F.lit(c.default)).cast(c.dtype).alias(c.name)
                       for c in rules])


class LazyTables(Mapping):
    """Tables built on first access and kept, in a fixed name order.

    Building a DataFrame costs driver-side analysis even when a job never
    reads it, so a report only pays for the tables it uses.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def build_warehouse_raw(stg: dict[str, DataFrame], *,
                        calendar: tuple[dt.date | str, dt.date | str] = D.DEFAULT_CALENDAR,
                        number_fact: bool = True, order_values: Collection[str] = ORDER_VALUES,
                        surrogate_keys: Collection[str] = MEMBER_KEYS) -> Mapping[str, DataFrame]:
    """The seven warehouse tables as built, before the casts to declared types."""
    spark = stg["purchases"].sparkSession
    labels = LazyTables({
        "status": lambda: D.status_labels(stg["purchases"]),
        "payment": lambda: D.payment_type_labels(stg["order_payments"]),
    })
    tables: LazyTables

    def fact() -> DataFrame:
        return fact_sales(stg, tables, status_labels=labels["status"] if "status_key" in order_values else None,
                          payment_labels=labels["payment"] if "payment_key" in order_values else None,
                          number_rows=number_fact, order_values=order_values)

    tables = LazyTables({
        "dim_date": lambda: D.dim_date(spark, *calendar),
        "dim_customer": lambda: D.dim_customer(stg["buyers"], "customer_key" in surrogate_keys),
        "dim_seller": lambda: D.dim_seller(stg["sellers"], "seller_key" in surrogate_keys),
        "dim_product": lambda: D.dim_product(stg["products"], stg["category_translation"],
                                             "product_key" in surrogate_keys),
        "dim_order_status": lambda: D.dim_order_status(stg["purchases"], labels["status"]),
        "dim_payment_type": lambda: D.dim_payment_type(stg["order_payments"], labels["payment"]),
        "fact_sales": fact,
    })
    return tables


def build_warehouse(stg: dict[str, DataFrame], *,
                    calendar: tuple[dt.date | str, dt.date | str] = D.DEFAULT_CALENDAR,
                    number_fact: bool = True, order_values: Collection[str] = ORDER_VALUES,
                    surrogate_keys: Collection[str] = MEMBER_KEYS) -> Mapping[str, DataFrame]:
    """The seven warehouse tables in their declared types (each built on first use).

    Of customers, products and sellers, those whose key isn't in
    ``surrogate_keys`` are keyed by their ids instead of numbers: for reports
    that don't return the key.
    """
    raw = build_warehouse_raw(stg, calendar=calendar, number_fact=number_fact, order_values=order_values,
                              surrogate_keys=surrogate_keys)
    as_built = set(MEMBER_KEYS) - set(surrogate_keys)
    return LazyTables({name: (lambda n=name: conform(raw[n], n, as_built)) for name in WAREHOUSE_TABLES})
