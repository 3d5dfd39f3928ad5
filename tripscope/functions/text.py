"""Text helpers for hotel names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between hotel group and city in a stored hotel name: space, hyphen, space.
HOTEL_NAME_SEPARATOR = " - "


def hotel_group(name: Column) -> Column:
    """Text before the first separator, or the whole name when there is none."""
    return F.split_part(name, F.lit(HOTEL_NAME_SEPARATOR), F.lit(1))


def hotel_city(name: Column) -> Column:
    """Text between the first and second separator (or to the end); '' without one."""
    return F.split_part(name, F.lit(HOTEL_NAME_SEPARATOR), F.lit(2))
