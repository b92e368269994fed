"""Exact decimal rounding of ratios.

Reports round means and percentages half away from zero from the exact
quotient. Spark's decimal division keeps a limited scale and a double keeps
53 bits, so either could round a value lying just below a half upwards.
These helpers divide unscaled integers instead and round once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _lit(value: int) -> Column:
    return F.lit(value).cast(_WIDE)


def _unscaled(c: Column, scale: int) -> Column:
    return (c * F.lit(10 ** scale)).cast(_WIDE) if scale else c.cast(_WIDE)


def floor_divide(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative integral decimals ``a`` and ``b > 0``.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division that
    follows has no fraction to round.
    """
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def exact_ratio(num: Column, den: Column, places: int, *, num_scale: int = 0,
                den_scale: int = 0, factor: int = 1, precision: int = 38) -> Column:
    """``round(factor * num / den, places)``, half away from zero, exactly.

    ``num`` and ``den`` are integers or decimals whose scale is given by
    ``num_scale`` / ``den_scale`` (2 for money). Returns
    ``decimal(precision, places)``; null when either side is null or ``den``
    is zero.
    """
    a = _unscaled(num, num_scale) * _lit(factor * 10 ** (den_scale + places))
    b = _unscaled(den, den_scale) * _lit(10 ** num_scale)
    magnitude = floor_divide((F.abs(a) * 2 + F.abs(b)).cast(_WIDE), (F.abs(b) * 2).cast(_WIDE))
    signed = F.when(F.signum(a) * F.signum(b) < 0, -magnitude).otherwise(magnitude)
    step = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(1).cast(_WIDE)
    return F.when(b != 0, (signed.cast(_WIDE) * step).cast(f"decimal({precision},{places})"))


def money_ratio_pct(part: Column, whole: Column, precision: int = 38) -> Column:
    """100 * part / whole for two money columns, to 2 places."""
    return exact_ratio(part, whole, 2, num_scale=2, den_scale=2, factor=100,
                       precision=precision)


def mean(total: Column, count: Column, places: int, *, scale: int = 0,
         precision: int = 38) -> Column:
    """Exact mean ``total / count`` to ``places`` decimals (null when count is 0)."""
    return exact_ratio(total, count, places, num_scale=scale, precision=precision)
