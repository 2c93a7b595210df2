"""Event times: the sources send UTC text such as ``2025-03-04T05:06:07Z``.

A text is a time only when it has exactly that shape and names a real UTC
instant (no 30 February, no hour 24, no leap second). Anything else, ``''``,
``unknown`` or null, is no time and parses to null. Parsing uses the explicit
``Z`` offset, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """TIMESTAMP for a well-formed UTC time text, else null."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_SHAPE),
                  F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)))


def is_valid_event_time(c: Column | str) -> Column:
    """True when the text parses as an event time; false for null or bad text."""
    return F.coalesce(parse_event_time(c).isNotNull(), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
