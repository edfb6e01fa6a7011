"""Time buckets cut from the logged timestamp text.

Timestamps are ``YYYY-MM-DD HH:MM:SS`` text with no zone.  The jobs slice the
text rather than parse it, so a late row falls on its own day and no time-zone
setting can shift it.  A part that the text is too short to fill is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_slice(text: Column, start: int, length: int) -> Column:
    """Characters ``start``..``start+length-1`` (1-based), or null if the text is shorter."""
    return F.when(F.length(text) >= start + length - 1, F.substring(text, start, length))


def day_of(ts: Column) -> Column:
    return text_slice(ts, 1, 10)


def hour_of(ts: Column) -> Column:
    return text_slice(ts, 1, 13)


GRAINS = {"day": 10, "hour": 13}


def bucket_of(ts: Column, grain: str = "day") -> Column:
    """The day (first 10 characters) or hour (first 13) of a timestamp text."""
    return text_slice(ts, 1, GRAINS[grain])


def year_month_day(ts: Column) -> dict[str, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` strings of the early rollup jobs."""
    return {"year": text_slice(ts, 1, 4), "month": text_slice(ts, 6, 2),
            "day": text_slice(ts, 9, 2)}


EVENT_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def event_time(ts: Column) -> Column:
    """The timestamp text read as a UTC instant; null unless it has the logged shape."""
    return F.when(ts.rlike(EVENT_TIME_SHAPE),
                  F.try_to_timestamp(F.concat(ts, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
