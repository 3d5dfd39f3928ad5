"""Customer attributes: codes, household flags, tenure, age and age band."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions import demographics as demo
from tripscope.functions.numeric import flag01


def encode_demographics(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        demo.gender_code(F.col("gender")).alias("gender"),
        demo.country_code(F.col("home_country")).alias("home_country"),
    )


def household_flags(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        flag01(F.col("has_children")).alias("has_children"),
        flag01(F.col("married")).alias("is_married"),
        flag01(F.col("has_children") & F.col("married")).alias("is_family"),
    )


def tenure_months(users: DataFrame, as_of: dt.date) -> DataFrame:
    return users.select("user_id", demo.tenure_periods(F.col("sign_up_date"), as_of).alias("months_since_sign_up"))


def customer_age(users: DataFrame, as_of: dt.date) -> DataFrame:
    af = demo.age_float(F.col("birthdate"), as_of)
    return users.select("user_id", af.cast("double").alias("age_float"), demo.nearest_age(af).alias("age"))


def age_bands(users: DataFrame, as_of: dt.date) -> DataFrame:
    age = demo.nearest_age(demo.age_float(F.col("birthdate"), as_of))
    return users.select("user_id", demo.age_band(age).alias("age_group"))


def adult_customers(users: DataFrame, as_of: dt.date, min_age: float = 18.0) -> DataFrame:
    af = demo.age_float(F.col("birthdate"), as_of)
    return users.select("user_id", af.alias("age_float")).where(F.col("age_float") >= F.lit(min_age)).select(
        "user_id", F.col("age_float").cast("double")
    )


def customer_profile(users: DataFrame, as_of: dt.date, min_age: float = 18.0) -> DataFrame:
    """Adult customers with every attribute the features need, one row per user.

    Keeps the home airport position and city, used per trip for distances and routes,
    and the encoded attributes that head the feature table.
    """
    af = demo.age_float(F.col("birthdate"), as_of)
    age = demo.nearest_age(af)
    return users.where(af >= F.lit(min_age)).select(
        "user_id",
        demo.gender_code(F.col("gender")).alias("gender"),
        demo.country_code(F.col("home_country")).alias("home_country"),
        "home_city",
        demo.tenure_periods(F.col("sign_up_date"), as_of).alias("months_since_sign_up"),
        flag01(F.col("has_children")).alias("has_children"),
        flag01(F.col("married")).alias("is_married"),
        flag01(F.col("has_children") & F.col("married")).alias("is_family"),
        age.alias("age"),
        demo.age_band(age).alias("age_group"),
        "home_airport_lat",
        "home_airport_lon",
    )
