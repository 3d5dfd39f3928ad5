"""Customer attributes derived from the users table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes of the stored gender and country values; anything else is unknown (NULL).
GENDER_CODES = {"F": 0, "M": 1, "O": 2}
COUNTRY_CODES = {"usa": 0, "canada": 1}
# Age bands: label and inclusive bounds on the rounded age; the last band is open.
AGE_BANDS = (("18-25", 18, 25), ("26-30", 26, 30), ("31-40", 31, 40), ("41-50", 41, 50))
OLDEST_BAND = "50+"


def _code(col: Column, codes: dict[str, int]) -> Column:
    expr = None
    for value, code in codes.items():
        expr = F.when(col == value, code) if expr is None else expr.when(col == value, code)
    return expr.cast("int")


def gender_code(col: Column) -> Column:
    """0, 1, 2 for exactly 'F', 'M', 'O'; NULL for anything else. Case and blanks matter."""
    return _code(col, GENDER_CODES)


def country_code(col: Column) -> Column:
    """0 for exactly 'usa', 1 for exactly 'canada'; NULL otherwise."""
    return _code(col, COUNTRY_CODES)


def completed_months(birthdate: Column, as_of: dt.date) -> Column:
    """Whole months from birthdate to as_of; a month completes on the birth day of month."""
    return F.timestamp_diff("MONTH", birthdate.cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))


def age_float(birthdate: Column, as_of: dt.date) -> Column:
    """Completed years plus completed months / 12, rounded to 2 dp half away from zero.

    Years plus months over twelve equals completed months over twelve, which is computed
    as an exact decimal before rounding. Returned as decimal(10,2).
    """
    months = completed_months(birthdate, as_of).cast("decimal(12,0)")
    return F.round(months / F.lit(12), 2).cast("decimal(10,2)")


def nearest_age(age: Column) -> Column:
    """Age rounded to the nearest whole year, halves away from zero (25.50 gives 26)."""
    return F.round(age, 0).cast("int")


def age_band(age: Column) -> Column:
    """Band of a whole age; NULL below 18 or for NULL."""
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(age > AGE_BANDS[-1][2], OLDEST_BAND)


def tenure_periods(sign_up_date: Column, as_of: dt.date) -> Column:
    """Whole 30-day periods from sign-up to as_of, truncated toward zero."""
    days = F.datediff(F.lit(as_of), sign_up_date)
    return ((days - days % 30) / 30).cast("int")
