"""Date and time expressions.

Epoch seconds are turned into wall-clock values of an explicit time zone without going
through the session time zone, so results do not depend on how the session is set up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Largest instant that a timestamp can hold, some 290,000 years away.
MAX_EPOCH_SECONDS = 9_223_372_036_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birth_key(birthday) -> Column:
    """First ten characters of a birthday text with every '-' removed: '1987-03-05 ...' -> '19870305'."""
    return F.regexp_replace(F.substring(_col(birthday), 1, 10), "-", "")


def epoch_local_timestamp(seconds, tz: str = "UTC") -> Column:
    """Wall-clock time (timestamp_ntz) in ``tz`` of an instant given in epoch seconds.

    Null for instants that no timestamp can hold (|seconds| above ``MAX_EPOCH_SECONDS``).
    """
    secs = _col(seconds)
    in_range = F.abs(secs) <= F.lit(MAX_EPOCH_SECONDS)
    utc = F.timestamp_add("SECOND", F.when(in_range, secs), F.expr(_EPOCH_NTZ))
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_local_date(seconds, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of an instant given in epoch seconds."""
    return F.to_date(epoch_local_timestamp(seconds, tz))


def epoch_local_text(seconds, tz: str = "UTC", fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds rendered as local date-time text in ``tz``."""
    return F.date_format(epoch_local_timestamp(seconds, tz), fmt)


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """The run date as a column: a fixed date when given, else today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(as_of))


def days_since(as_of: str | _dt.date | None, date) -> Column:
    """Whole calendar days from ``date`` to the run date; negative for future dates."""
    return F.datediff(as_of_date(as_of), _col(date))


def local_midnight_epoch(as_of: str | _dt.date, tz: str = "UTC") -> Column:
    """Epoch seconds of 00:00 on the run date in ``tz``."""
    midnight = F.to_timestamp_ntz(as_of_date(as_of))
    if tz != "UTC":
        midnight = F.convert_timezone(F.lit(tz), F.lit("UTC"), midnight)
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), midnight)
