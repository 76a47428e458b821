"""Time arithmetic on wall-clock (``timestamp_ntz``) columns.

Differences are taken in whole microseconds so that 300.5 seconds never
truncates to 300, and nothing depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


EPOCH = "1970-01-01 00:00:00"


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (bigint); NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def days_between(start, end) -> Column:
    return micros_between(start, end) / float(MICROS_PER_DAY)


def epoch_micros(ts) -> Column:
    return micros_between(ntz(EPOCH), ts)


def week_start(ts) -> Column:
    """The Monday (a date) of the week holding the date of ``ts``."""
    d = F.to_date(_col(ts))
    # dayofweek: Sunday=1 .. Saturday=7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def retention_cutoff(as_of: dt.date, days: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days``."""
    return dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
