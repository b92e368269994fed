"""Parsing of the text columns that the exports carry.

Both parsers are total: malformed input becomes null, no row fails. Under
ANSI mode a plain cast of ``''`` throws, so validation happens first and only
well-formed text reaches a (``try_``) cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space and HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# Optional sign, digits, optional fraction (after trimming spaces).
DECIMAL_PATTERN = r"^([+-]?)([0-9]+)(\.([0-9]+))?\z"

INT_MAX = 2147483647
INT_MIN = -2147483648


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text.

    The wall-clock time is kept as written (``timestamp_ntz``: no session
    time-zone shift). Slashes, day-first dates, ``T`` separators, padding and
    impossible dates (the 31st of a 30-day month) give null.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_rounded_int(c: str | Column) -> Column:
    """Integer from decimal text, rounded half away from zero.

    ``'1250.5'`` gives 1251 and ``'-2.5'`` gives -3. Rounding only needs the
    first fraction digit, so the result is exact for any number of digits.
    Null, empty or other text and values outside the int range give null.
    """
    s = F.trim(_col(c))
    ok = s.rlike(DECIMAL_PATTERN)
    sign = F.regexp_extract(s, DECIMAL_PATTERN, 1)
    digits = F.regexp_replace(F.regexp_extract(s, DECIMAL_PATTERN, 2), r"^0+(?=[0-9])", "")
    first_fraction = F.substring(F.regexp_extract(s, DECIMAL_PATTERN, 4), 1, 1)
    # More than 10 integer digits can never fit an int.
    magnitude = F.when(F.length(digits) <= 10, digits.try_cast("long"))
    rounded = magnitude + F.when(first_fraction >= F.lit("5"), 1).otherwise(0)
    value = F.when(sign == F.lit("-"), -rounded).otherwise(rounded)
    return F.when(ok & value.between(INT_MIN, INT_MAX), value.cast("int"))
