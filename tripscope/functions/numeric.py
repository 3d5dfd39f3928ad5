"""Exact rounding and safe ratios.

Money, rates and durations are carried as whole numbers of a small unit (cents,
ten-thousandths of a dollar, microseconds), so sums are exact longs and a mean can be
rounded from the exact fraction instead of from an already rounded quotient.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"
_SMALL = 10**16  # whole numbers below it can be multiplied by 200 as longs


def _nearest(n: Column, d: Column, floor_div: Callable[[Column, Column], Column]) -> Column:
    q = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def round_ratio(num: Column, den: Column, num_times: int = 1, den_times: int = 1) -> Column:
    """num * num_times / (den * den_times) rounded to the nearest whole number, halves away from zero.

    ``num`` and ``den`` are whole numbers, the factors at most 100; the result is a long, NULL when
    den is NULL or 0. Only large numbers need decimals, which are many times slower.
    """
    small = (num > -_SMALL) & (num < _SMALL) & (den < _SMALL)
    short = _nearest(num.cast("long") * num_times, den.cast("long") * den_times, lambda x, d: F.call_function("div", x, d))
    wide = _nearest(num.cast(_WIDE) * num_times, den.cast(_WIDE) * den_times, lambda x, d: ((x - x % d) / d).cast("long"))
    return F.when(den > 0, F.when(small, short).otherwise(wide))


def mean_2dp(total_units: Column, count: Column, unit_scale: int) -> Column:
    """Mean rounded to 2 dp, half away from zero, from an exact sum of units.

    ``total_units`` is a whole-number sum in units of 10**-unit_scale; ``count`` is the
    number of values. Returns a double, NULL when count is 0 or NULL.
    """
    cents = round_ratio(total_units, count, 10 ** max(2 - unit_scale, 0), 10 ** max(unit_scale - 2, 0))
    return cents / F.lit(100.0)


def units_to_double(total_units: Column, unit_scale: int) -> Column:
    """A whole-number sum of units of 10**-unit_scale as a double."""
    return total_units.cast("double") / F.lit(float(10**unit_scale))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0 or either side is NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def flag01(cond: Column) -> Column:
    """1 when cond is true, else 0 (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0)
