"""Dates of instants, whatever time zone the session uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(instant: str) -> Column:
    """The UTC date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(instant)) / MICROS_PER_DAY).cast("int"))
