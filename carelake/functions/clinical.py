"""Clinical rules: abnormal flag, age band, month key, nested-path access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first(array_col: Column) -> Column:
    """Element 0 of an array; NULL for a NULL or empty array (``arr[0]`` would raise)."""
    return F.get(array_col, 0)


def abnormal_flag(value: Column, low: Column, high: Column) -> Column:
    """True if value < low or value > high; a missing bound is not compared.

    Bounds are inclusive (a value on a bound is normal), units are ignored and the
    result is never NULL.
    """
    return F.coalesce(value < low, F.lit(False)) | F.coalesce(value > high, F.lit(False))


AGE_BANDS = ("Under 18", "18-35", "36-55", "Over 55")


def birth_year(birth_date: Column) -> Column:
    """Integer of the leading digits of the first 4 characters, 0 if there are none."""
    digits = F.regexp_extract(F.substring(birth_date, 1, 4), r"^\d+", 0)
    return F.coalesce(F.when(digits != "", digits.cast("int")), F.lit(0))


def age_group(birth_date: Column, as_of_year: int | Column) -> Column:
    """Age band from the birth year alone, as of ``as_of_year``; NULL date is 'Unknown'.

    A future year falls under 18, and a date without leading digits counts as
    year 0, so it falls over 55.
    """
    year = as_of_year if isinstance(as_of_year, Column) else F.lit(int(as_of_year))
    age = year - birth_year(birth_date)
    return (
        F.when(birth_date.isNull(), F.lit("Unknown"))
        .when(age < 18, F.lit("Under 18"))
        .when(age <= 35, F.lit("18-35"))
        .when(age <= 55, F.lit("36-55"))
        .otherwise(F.lit("Over 55"))
    )


def month_key(start: Column) -> Column:
    """First 7 characters of a start date; shorter text is its own key."""
    return F.substring(start, 1, 7)
