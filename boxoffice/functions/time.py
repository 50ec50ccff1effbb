"""Time predicates and buckets.

Load windows are given as two dates. The warehouse tests a timestamp with
``BETWEEN begin AND end`` on the dates, so the window ends at 00:00:00 of the
last day: most of that day is outside it. That inclusive rule is the default;
``half_open=True`` gives a gap-free ``[begin, end + 1 day)`` window instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    # text to timestamp_ntz does not depend on any time zone
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_date_window(ts, begin, end, half_open: bool = False) -> Column:
    """True when ``ts`` lies in the window; null ``ts`` is never inside."""
    t = _col(ts)
    if half_open:
        stop = _ts(end) + F.expr("INTERVAL 1 DAY")
        return t.isNotNull() & (t >= _ts(begin)) & (t < stop)
    return t.isNotNull() & t.between(_ts(begin), _ts(end))


def since(ts, begin) -> Column:
    """True when ``ts`` is at or after ``begin``; null is never."""
    t = _col(ts)
    return t.isNotNull() & (t >= _ts(begin))


def month_start(ts="saletime") -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def epoch_seconds(ts) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a timestamp without time zone, as a double.

    Built from the wall-clock fields, so it never passes through the
    session's time zone (whose daylight-saving gaps would shift it).
    """
    t = _col(ts)
    whole = F.unix_date(F.to_date(t)).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return whole.cast("double") + F.extract(F.lit("SECOND"), t).cast("double")


def hour_start(ts) -> Column:
    """A timestamp without time zone truncated to its hour, independent of the session time zone."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
