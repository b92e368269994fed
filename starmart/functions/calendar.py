"""Calendar attributes of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The date as the integer ``yyyymmdd``."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Key and attributes of a calendar day, in the declared types.

    ``day_of_week`` runs from Sunday (1) to Saturday (7); ``iso_week`` is the
    ISO-8601 week number stored beside the calendar year (2016-01-01 is in
    week 53); month and day names are the full English names.
    """
    dow = F.dayofweek(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("smallint"),
        "quarter": F.quarter(d).cast("tinyint"),
        "month": F.month(d).cast("tinyint"),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d).cast("tinyint"),
        "day_of_week": dow.cast("tinyint"),
        "day_name": F.date_format(d, "EEEE"),
        "iso_week": F.weekofyear(d).cast("tinyint"),
        "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0).cast("tinyint"),
    }
