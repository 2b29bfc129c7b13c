"""Event-time parsing.

Producers stamp events with whole UTC seconds written as ``yyyy-MM-ddTHH:mm:ssZ``.
Anything else (fractions, zone offsets, epoch digits, impossible dates, padding)
is unreadable and yields null, so the row falls out of every event-time window
instead of stopping a stream.  ``try_to_timestamp`` never raises under ANSI mode.
The session time zone must be UTC, since the trailing Z is a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_event_time(text: Column | str = "timestamp") -> Column:
    """Timestamp of an event's text, or null when it is not in the producer format."""
    col = F.col(text) if isinstance(text, str) else text
    upper = (F.substring(col, 11, 1) == "T") & (F.substring(col, 20, 1) == "Z")  # the pattern's literals match any case
    return F.try_to_timestamp(F.when(upper, col), F.lit(EVENT_TIME_PATTERN))


def calendar_parts(time_col: str, prefix: str = "event_") -> dict[str, Column]:
    """INT year, month, day and hour of a timestamp column (null when it is null)."""
    t = F.col(time_col)
    return {
        f"{prefix}year": F.year(t),
        f"{prefix}month": F.month(t),
        f"{prefix}day": F.dayofmonth(t),
        f"{prefix}hour": F.hour(t),
    }


def with_event_time(events: DataFrame, name: str = "event_time", calendar: bool = False) -> DataFrame:
    """Adds the parsed event time (and optionally its calendar parts) to an event frame."""
    out = events.withColumn(name, parse_event_time("timestamp"))
    if calendar:
        out = out.withColumns(calendar_parts(name))
    return out


def use_utc(spark) -> None:
    """Pins the session time zone to UTC, which event-time parsing and day/hour bucketing assume."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
