"""Local wall-clock time helpers.

All observation times are ``timestamp_ntz``. Only casts to string and date,
``hour`` and ``make_timestamp_ntz`` are used: they never consult the session
time zone, so a 02:00 hour on a daylight-saving day keeps its key whatever
zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A forecast hour as the service writes it: YYYY-MM-DDTHH:MM.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def parse_local_time(text: Column) -> Column:
    """Read ``YYYY-MM-DDTHH:MM`` as a zone-less timestamp with seconds 0.

    Returns NULL for text of another shape or an impossible date or hour.
    """

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(LOCAL_TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)),
    )


def timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a timestamp_ntz, fractions dropped."""
    return F.substring(ts.cast("string"), 1, 19)


def local_date(ts: Column) -> Column:
    return ts.cast("date")


def local_hour(ts: Column) -> Column:
    return F.hour(ts)


def hour_number(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of the hour that holds ``ts``."""
    return F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)


def hour_start(number: Column) -> Column:
    """The start of an hour given by its number."""
    return F.timestamp_add("HOUR", number, F.lit("1970-01-01").cast("timestamp_ntz"))
