"""Clinical date rule and landing-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written as 4-digit year, 1-2 digit month and day, optionally followed by
# 'T' and a time with optional 'Z' or +-hh:mm zone. Group 1 is the date part.
# Year 0000 is excluded: it is not a calendar year.
ISO_DATE_TIME = (
    r"^((?!0000)\d{4}-\d{1,2}-\d{1,2})"
    r"(?:T(?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d(?:Z|[+-]\d\d:?[0-5]\d)?)?\z"
)


def normalize_date(c: Column) -> Column:
    """Clinical date text as stored.

    '' gives NULL. Every '.' followed by digits is deleted. A real calendar date
    in the form above becomes ``yyyy-MM-dd`` as written, with no zone shift;
    anything else is cut to its first 10 characters. Partial dates such as
    '1990-05' are kept as text rather than invented as full dates.
    """
    rest = F.regexp_replace(c, r"\.\d+", "")
    day = F.regexp_extract(rest, ISO_DATE_TIME, 1).try_cast("date")
    return F.when(c != "", F.coalesce(day.cast("string"), F.substring(rest, 1, 10)))


def full_date(c: Column) -> Column:
    """The calendar day of a text written exactly as ``yyyy-MM-dd``; NULL for any other text."""
    return F.try_to_date(F.when(c.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), c), "yyyy-MM-dd")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
