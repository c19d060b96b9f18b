"""Time helpers: CRM epoch seconds to business wall time, day fractions, labels.

All timestamps are ``TIMESTAMP_NTZ`` (wall time with no zone), so results never
depend on the session time zone.  The CRM stores epoch seconds in UTC; the
business reads them at a fixed offset (UTC-6 by default).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
SERIAL_EPOCH = "TIMESTAMP_NTZ'1899-12-30 00:00:00'"


def ntz(value: _dt.datetime | _dt.date | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def date_lit(value: _dt.date | str) -> Column:
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return F.expr(f"DATE'{text}'")


def wall_time(epoch: Column, offset_hours: int = -6) -> Column:
    """Epoch seconds to wall time at a fixed offset; 0 and null give null."""
    shifted = F.timestamp_add("SECOND", epoch + F.lit(offset_hours * 3600), F.expr(NTZ_EPOCH))
    return F.when(epoch.isNull() | (epoch == 0), F.lit(None)).otherwise(shifted)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round as ``rint(x * 10**d) / 10**d`` (ties to even on the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def days_between(start: Column, end: Column) -> Column:
    """Fractional days from ``start`` to ``end``, rounded half-even to 2 decimals."""
    seconds = F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)
    return round_half_even(seconds / F.lit(86400.0), 2)


def elapsed_text(days: Column) -> Column:
    """``12.4`` -> ``'12 d 10 h'`` from already rounded days; null -> empty text."""
    hours = F.rint(days * F.lit(24.0)).cast("long")
    return F.when(days.isNull(), F.lit("")).otherwise(
        F.format_string("%d d %d h", F.floor(hours / F.lit(24)).cast("long"), F.pmod(hours, F.lit(24)))
    )


def minute_label(ts: Column) -> Column:
    """``dd/MM/yyyy HH:mm`` as used in routes and pipeline changes."""
    return F.date_format(ts, "dd/MM/yyyy HH:mm")


def end_of_day(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, 23, 59, 59)
