"""Small relational helpers shared by detections and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.operators.sequence import day_bucket, previous_value


def instant(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal from an ISO string (``Z`` or offset allowed) or a datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def minutes_before(t: Column, minutes: int) -> Column:
    return t - F.make_dt_interval(mins=F.lit(int(minutes)))


def start_of_day(t: Column, days_back: int = 0) -> Column:
    """Midnight (session zone) of ``t``'s day, ``days_back`` days earlier."""
    return F.date_trunc("day", t) - F.make_dt_interval(days=F.lit(int(days_back)))


def scope_windows(summary: DataFrame, as_of: str | dt.datetime | Column | None = None,
                  lookback_minutes: int | None = None, on: str = "window_end",
                  customer_id: str | None = None, since: Column | None = None,
                  duration_minutes: int | None = None) -> DataFrame:
    """The filter most reports share.

    Keeps closed windows (``window_end <= as_of``), optionally one customer
    (exact match), windows of one stored size, and a trailing range on ``on``:
    ``on >= as_of - lookback`` or ``on >= since`` (lower bounds inclusive).
    """
    cond = F.lit(True)
    if duration_minutes is not None:
        cond = cond & (F.col("window_duration_minutes") == F.lit(int(duration_minutes)))
    if customer_id is not None:
        cond = cond & (F.col("customer_id") == F.lit(customer_id))
    if as_of is not None:
        t = instant(as_of)
        cond = cond & (F.col("window_end") <= t)
        if lookback_minutes is not None:
            cond = cond & (F.col(on) >= minutes_before(t, lookback_minutes))
    if since is not None:
        cond = cond & (F.col(on) >= since)
    return summary.where(cond)


def top_windows(summary: DataFrame, order: list[Column], k: int | None = None) -> DataFrame:
    """Global sort on mixed-direction keys, keeping the first ``k`` rows when given."""
    out = summary.orderBy(*order)
    return out.limit(k) if k is not None else out


def stack_summaries(frames: dict[str, DataFrame], label_col: str = "summary_type") -> DataFrame:
    """Concatenates frames by column name, tagging each row with its frame's label.

    Columns missing from a frame are null.  A label may also be a Column
    computed per row.
    """
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(label_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def with_previous_window(summary: DataFrame, metric: str = "threat_count", by: list[str] | None = None,
                         order: list[Column] | None = None) -> DataFrame:
    """Adds ``prev_<metric>`` and ``<metric>_change`` from the group's previous stored row.

    "Previous" is the previous existing row in ``window_end`` order (ties by
    threat_count, total_events), which may be much older than one slide.
    Computed in bounded blocks, so one busy device never lands in one task.
    """
    by = by or ["device_id"]
    order = order or [F.col("window_end"), F.col("threat_count"), F.col("total_events")]
    out = previous_value(summary, by, order, metric, f"prev_{metric}", day_bucket("window_end"))
    return out.withColumn(f"{metric}_change", F.col(metric) - F.col(f"prev_{metric}"))
