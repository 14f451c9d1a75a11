"""UTC calendar buckets and date labels computed from epoch seconds.

Days are derived arithmetically (``floor(ts / 86400)`` days after 1970-01-01),
so the result does not depend on the session time zone and stays inside
whole-stage code generation.  Filters on time ranges should compare the raw
epoch column with :func:`epoch_of` bounds, which Catalyst can push down.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(utc_day(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """Epoch seconds rounded down to the UTC hour, as a timestamp."""
    c = _col(ts)
    return F.timestamp_seconds(c - F.pmod(c, F.lit(3600)))


def epoch_of(day: str | _dt.date) -> int:
    """Epoch seconds of 00:00 UTC on ``day`` (``YYYY-MM-DD``)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return (day - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def month_bounds(day: str | _dt.date) -> tuple[int, int]:
    """Epoch range ``[start, end)`` of the UTC month holding ``day``."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    first = day.replace(day=1)
    nxt = (first + _dt.timedelta(days=32)).replace(day=1)
    return epoch_of(first), epoch_of(nxt)


def month_name(day: Column | str) -> Column:
    """English month name with a capital initial, e.g. ``October``."""
    return F.date_format(_col(day), "MMMM")


def year_text(day: Column | str) -> Column:
    """Four-digit year as text."""
    return F.date_format(_col(day), "yyyy")


def day_label(day: Column | str) -> Column:
    """Day label ``dd.MM.yy``, e.g. ``16.10.17``."""
    return F.date_format(_col(day), "dd.MM.yy")


def month_label(day: Column | str) -> Column:
    """Month label ``yy.MM``, e.g. ``17.10``."""
    return F.date_format(_col(day), "yy.MM")


def us_date(day: Column | str) -> Column:
    """US date ``MM/dd/yy``, e.g. ``10/16/17``."""
    return F.date_format(_col(day), "MM/dd/yy")
