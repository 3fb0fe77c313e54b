"""Reading instants: ISO-8601 text to UTC instants, dates and look-back bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by Z or a +hh:mm / -hh:mm offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_instant(c: Column | str) -> Column:
    """UTC instant of an ISO-8601 text; null when null, mis-shaped or impossible."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(INSTANT_PATTERN),
                  F.try_to_timestamp(text, F.lit(INSTANT_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def day_text(ts: Column | str) -> Column:
    """The UTC date of an instant as yyyy-MM-dd."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd")


def as_instant(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(as_instant(value)).cast("timestamp")


def days_before(as_of: str | dt.datetime, days: int) -> Column:
    """``as_of`` minus a number of days, as a timestamp literal."""
    return instant_lit(as_instant(as_of) - dt.timedelta(days=days))
