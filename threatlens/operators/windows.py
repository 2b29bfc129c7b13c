"""Windowed per-device threat summaries.

Every summary groups events by ``customer_id`` and ``device_id`` (a null value is
a group of its own) and a time window, and computes the metrics of
:mod:`threatlens.functions.metrics`.  Windows are half-open ``[start, end)`` and
aligned to the epoch; a window without events has no row.  The time column is a
parameter: ``event_time`` (parsed from the event's own text) by default, or an
arrival column such as ``kafka_timestamp`` to window on when records reached the
broker.

All functions accept batch or streaming input.  In batch, coarse windows are
merged from finer partial states so that a backfill reads and shuffles the raw
events once; on a stream each summary aggregates the events directly, since the
watermark must evict each window's own state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.event_time import parse_event_time
from threatlens.functions.metrics import (
    DEFAULT_LABELS,
    IndicatorLabels,
    burst_flags,
    finalize_metrics,
    merge_metrics,
    partial_metrics,
)
from threatlens.functions.schema import GROUP_KEYS, tumbling_table_name

MICROS = 1_000_000


def timed_events(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Events that carry a usable time in ``time_col``; parses ``event_time`` when it is absent."""
    if time_col not in events.columns:
        if time_col != "event_time":
            raise ValueError(f"time column {time_col!r} is not in the input")
        events = events.withColumn("event_time", parse_event_time("timestamp"))
    return events.where(F.col(time_col).isNotNull())


def _minutes(n: int) -> str:
    return f"{int(n)} minutes"


def floor_time(t: Column, seconds: int) -> Column:
    """Epoch-aligned floor of a timestamp to a multiple of ``seconds``."""
    step = seconds * MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(step)).cast("long") * F.lit(step))


def _window_state(events: DataFrame, window: Column, labels: IndicatorLabels) -> DataFrame:
    """Partial metric state per group and window column ``w``."""
    return (events.groupBy(*GROUP_KEYS, window.alias("w"))
            .agg(*partial_metrics(labels))
            .withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end"))
            .drop("w"))


def tumbling_state(events: DataFrame, minutes: int, time_col: str = "event_time",
                   labels: IndicatorLabels = DEFAULT_LABELS) -> DataFrame:
    """Mergeable partial state of fixed ``minutes``-minute windows."""
    ev = timed_events(events, time_col)
    return _window_state(ev, F.window(time_col, _minutes(minutes)), labels)


def rollup_state(state: DataFrame, minutes: int) -> DataFrame:
    """Merges the partial states of finer aligned windows into ``minutes``-minute windows."""
    return (state.groupBy(*GROUP_KEYS, F.window("window_start", _minutes(minutes)).alias("w"))
            .agg(*merge_metrics())
            .withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end"))
            .drop("w"))


def tumbling_summary(events: DataFrame, minutes: int = 5, time_col: str = "event_time",
                     labels: IndicatorLabels = DEFAULT_LABELS) -> DataFrame:
    """The 14 metrics per group and fixed window, plus ``window_duration_minutes``."""
    state = tumbling_state(events, minutes, time_col, labels)
    return finalize_metrics(state, [F.lit(int(minutes)).cast("int").alias("window_duration_minutes")])


def tumbling_summaries(events: DataFrame, sizes: Iterable[int] = (5, 15, 30, 60),
                       time_col: str = "event_time",
                       labels: IndicatorLabels = DEFAULT_LABELS) -> dict[str, DataFrame]:
    """One fixed-window summary per size, keyed by its table name.

    In batch the events are aggregated once at the finest size and every coarser
    size is merged from that state (sizes must then be multiples of the finest).
    """
    sizes = sorted({int(n) for n in sizes})
    if events.isStreaming:
        return {tumbling_table_name(n): tumbling_summary(events, n, time_col, labels) for n in sizes}
    base = sizes[0]
    if any(n % base for n in sizes):
        raise ValueError(f"window sizes {sizes} must be multiples of the smallest")
    base_state = tumbling_state(events, base, time_col, labels)
    out = {}
    for n in sizes:
        state = base_state if n == base else rollup_state(base_state, n)
        out[tumbling_table_name(n)] = finalize_metrics(
            state, [F.lit(n).cast("int").alias("window_duration_minutes")])
    return out


def stacked_tumbling_summaries(events: DataFrame, sizes: Iterable[int] = (5, 15, 30, 60),
                               time_col: str = "event_time",
                               labels: IndicatorLabels = DEFAULT_LABELS) -> DataFrame:
    """All fixed-window sizes in one frame, told apart by ``window_duration_minutes``.

    One scan and one aggregation at the finest size; each partial state is then
    tagged with its window at every size and merged in a single second
    aggregation, so the events are read once whatever the number of sizes.
    """
    sizes = sorted({int(n) for n in sizes})
    if events.isStreaming:
        return union_summaries(tumbling_summaries(events, sizes, time_col, labels))
    base = sizes[0]
    if any(n % base for n in sizes):
        raise ValueError(f"window sizes {sizes} must be multiples of the smallest")
    state = tumbling_state(events, base, time_col, labels)
    starts = F.array(*[F.struct(F.lit(n).alias("n"), floor_time(F.col("window_start"), n * 60).alias("s"))
                       for n in sizes])
    tagged = state.withColumn("_w", F.explode(starts)).drop("window_start", "window_end")
    merged = (tagged.groupBy(*GROUP_KEYS, F.col("_w.n").alias("window_duration_minutes"),
                             F.col("_w.s").alias("window_start"))
              .agg(*merge_metrics())
              .withColumn("window_end", F.col("window_start")
                          + F.make_dt_interval(mins=F.col("window_duration_minutes"))))
    return finalize_metrics(merged, [F.col("window_duration_minutes").cast("int").alias("window_duration_minutes")])


def union_summaries(summaries: dict[str, DataFrame]) -> DataFrame:
    """All summaries of one schema stacked into a single frame."""
    frames = list(summaries.values())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sliding_summary(events: DataFrame, size: int = 5, slide: int = 1, time_col: str = "event_time",
                    labels: IndicatorLabels = DEFAULT_LABELS) -> DataFrame:
    """Metrics per overlapping window of ``size`` minutes starting every ``slide`` minutes.

    An event lies in ``size / slide`` windows.  In batch, events are first
    reduced to one partial state per group and slide-long bucket, and each
    state is then merged into the windows that contain its bucket; the raw
    events are neither copied nor shuffled per window.  On a stream each event
    is assigned to its windows directly, so the watermark can close them.
    """
    ev = timed_events(events, time_col)
    extra = [F.lit(int(size)).cast("int").alias("window_duration_minutes"),
             F.lit(int(slide)).cast("int").alias("slide_interval_minutes")]
    if events.isStreaming or size % slide:
        state = _window_state(ev, F.window(time_col, _minutes(size), _minutes(slide)), labels)
        return finalize_metrics(state, extra)
    buckets = _window_state(ev, F.window(time_col, _minutes(slide)), labels)
    return finalize_metrics(sliding_state(buckets, size, slide), extra)


def sliding_state(state: DataFrame, size: int = 5, slide: int = 1) -> DataFrame:
    """Merges aligned partial states of ``slide``-minute (or finer, dividing) buckets into sliding windows."""
    back = F.explode(F.sequence(F.lit(0), F.lit(size // slide - 1)))
    spread = (state.withColumn("_bucket", floor_time(F.col("window_start"), slide * 60))
              .withColumn("_back", back)
              .withColumn("_start", F.col("_bucket") - F.make_dt_interval(mins=F.col("_back") * F.lit(slide)))
              .drop("window_start", "window_end", "_back", "_bucket"))
    return (spread.groupBy(*GROUP_KEYS, F.col("_start").alias("window_start"))
            .agg(*merge_metrics())
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(int(size)))))


def cumulative_state(state: DataFrame, step: int = 5, steps: int = 12) -> DataFrame:
    """Merges aligned partial states of step-long (or finer, dividing) buckets into period-to-date steps."""
    period_s = step * steps * 60
    p = floor_time(F.col("window_start"), period_s)
    first_k = (F.floor((F.unix_micros("window_start") - F.unix_micros(p)) / F.lit(step * 60 * MICROS))
               .cast("int") + F.lit(1))
    expanded = (state.withColumn("period_start", p)
                .withColumn("k", F.explode(F.sequence(first_k, F.lit(steps))))
                .drop("window_start", "window_end"))
    return (expanded.groupBy(*GROUP_KEYS, "period_start", "k")
            .agg(*merge_metrics())
            .withColumn("window_start", F.col("period_start"))
            .withColumn("window_end", F.col("period_start") + F.make_dt_interval(mins=F.col("k") * F.lit(step))))


def sliding_from_state(state: DataFrame, size: int = 5, slide: int = 1) -> DataFrame:
    """The sliding summary table from fine partial states (see :func:`tumbling_state`)."""
    return finalize_metrics(sliding_state(state, size, slide), [
        F.lit(int(size)).cast("int").alias("window_duration_minutes"),
        F.lit(int(slide)).cast("int").alias("slide_interval_minutes")])


def cumulative_from_state(state: DataFrame, step: int = 5, steps: int = 12, min_threats: int = 3) -> DataFrame:
    """The hour-to-date summary table from fine partial states (see :func:`tumbling_state`)."""
    return burst_flags(finalize_metrics(cumulative_state(state, step, steps)), min_threats)


def tumbling_from_state(state: DataFrame, minutes: int) -> DataFrame:
    """A fixed-window summary table from finer aligned partial states."""
    return finalize_metrics(rollup_state(state, minutes),
                            [F.lit(int(minutes)).cast("int").alias("window_duration_minutes")])


def cumulative_summary(events: DataFrame, step: int = 5, steps: int = 12, time_col: str = "event_time",
                       labels: IndicatorLabels = DEFAULT_LABELS, min_threats: int = 3) -> DataFrame:
    """Period-to-date metrics growing one step at a time.

    The period is ``step * steps`` minutes (an hour by default).  For each group
    and period ``p`` with events, and each k in 1..steps such that some event
    falls in ``[p, p + k*step)``, one row covers that range.  So a device keeps
    getting rows until its period ends.  Adds ``session_duration_seconds``
    (end - start) and ``event_burst_detected``.
    """
    period_s = step * steps * 60
    ev = timed_events(events, time_col)
    if events.isStreaming:
        # One real window column per row keeps append-mode eviction: windows of
        # the period's length sliding by one step, kept while they end inside
        # the period the event starts in, then re-labelled with the period start.
        p = floor_time(F.col(time_col), period_s)
        ev = ev.withColumn("period_start", p)
        w = F.window(time_col, _minutes(step * steps), _minutes(step))
        state = (ev.groupBy(*GROUP_KEYS, "period_start", w.alias("w"))
                 .agg(*partial_metrics(labels))
                 .where(F.col("w.end") <= F.col("period_start") + F.make_dt_interval(secs=F.lit(period_s)))
                 .withColumn("window_start", F.col("period_start"))
                 .withColumn("window_end", F.col("w.end"))
                 .drop("w", "period_start"))
    else:
        # Batch: one state per step, expanded to the steps that contain it.
        step_state = _window_state(ev, F.window(time_col, _minutes(step)), labels)
        state = cumulative_state(step_state, step, steps)
    return burst_flags(finalize_metrics(state), min_threats)


# ---------------------------------------------------------------- gap sessions

def time_slot(time_col: str, seconds: int) -> Column:
    """Start of the epoch-aligned slot of ``seconds`` that holds a time, in microseconds."""
    micros = F.unix_micros(time_col)
    return micros - F.pmod(micros, F.lit(seconds * MICROS))


def session_slots(events: DataFrame, gap_seconds: int = 300, time_col: str = "event_time",
                  labels: IndicatorLabels = DEFAULT_LABELS) -> DataFrame:
    """Partial metric state per group and gap-long ``slot``, with the ``window_start`` of the slot's session.

    Two events in one slot are less than the gap apart, so they are always in the
    same session, and a session is a chain of slots.  However busy a group is, it
    has at most a day / gap slots a day to put in order.  ``first_t`` and
    ``last_t`` are the slot's first and last event.
    """
    ev = timed_events(events, time_col)
    slots = (ev.groupBy(*GROUP_KEYS, time_slot(time_col, gap_seconds).alias("slot"))
             .agg(F.min(time_col).alias("first_t"), F.max(time_col).alias("last_t"), *partial_metrics(labels)))
    in_order = Window.partitionBy(*GROUP_KEYS).orderBy("slot")
    silence = F.unix_micros("first_t") - F.unix_micros(F.lag("last_t").over(in_order))
    opens = F.coalesce(silence > F.lit(gap_seconds * MICROS), F.lit(True))
    return (slots.withColumn("opened", F.when(opens, F.col("first_t")))
            .withColumn("window_start", F.last("opened", ignorenulls=True).over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("opened"))


def session_summary(events: DataFrame, gap_seconds: int = 300, time_col: str = "event_time",
                    labels: IndicatorLabels = DEFAULT_LABELS, min_threats: int = 3) -> DataFrame:
    """Real inactivity-gap sessions per group, with the hour-to-date table's schema.

    A new session starts when an event is more than ``gap_seconds`` after the
    previous one (exactly one gap apart joins).  ``window_start`` is the first
    event, ``window_end`` the last event plus the gap, and
    ``session_duration_seconds`` the time from first to last event.
    """
    if events.isStreaming:
        ev = timed_events(events, time_col)
        state = (ev.groupBy(*GROUP_KEYS, F.session_window(time_col, f"{gap_seconds} seconds").alias("w"))
                 .agg(*partial_metrics(labels), F.min(time_col).alias("first_t"), F.max(time_col).alias("last_t"))
                 .withColumn("window_start", F.col("w.start"))
                 .withColumn("window_end", F.col("w.end")))
    else:
        state = (session_slots(events, gap_seconds, time_col, labels).groupBy(*GROUP_KEYS, "window_start")
                 .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), *merge_metrics())
                 .withColumn("window_end", F.col("last_t") + F.make_dt_interval(secs=F.lit(gap_seconds))))
    duration = F.floor((F.unix_micros("last_t") - F.unix_micros("first_t")) / F.lit(MICROS))
    return burst_flags(finalize_metrics(state, [duration.cast("long").alias("_duration")]),
                       min_threats, F.col("_duration")).drop("_duration")
