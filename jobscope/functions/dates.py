"""Calendar parts of timestamps, always in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp.

    Computed from microseconds since the epoch, so it does not depend on
    spark.sql.session.timeZone and stays inside generated code.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_quarter(ts: Column | str) -> Column:
    return F.quarter(utc_date(ts))


def days_since_epoch(d: Column | str) -> Column:
    """Days from 1970-01-01 to a DATE."""
    d = F.col(d) if isinstance(d, str) else d
    return F.unix_date(d)
