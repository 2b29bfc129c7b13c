"""Live ingest and summary streams.

The deployed shape is one stream of wire records fanned out to the raw table
and six windowed summaries.  Each Spark streaming query reads its source and
commits on its own, so the JSON is decoded once: the raw table is landed from
the topic, one query aggregates its events into the windows of all six tables,
and each table takes its own closed windows.  Every query has its own checkpoint; reusing the checkpoints resumes from the committed offsets and
window state, and a fresh start takes new checkpoints *and* new table folders
(a new checkpoint on an old file-sink folder would silently skip batches).

Windows are on event time with a bounded-lateness watermark; an event older
than the watermark when it arrives is dropped (visible as
``numRowsDroppedByWatermark`` in the query progress).  Append mode emits each
window once, after the watermark passes its end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threatlens.functions.event_time import parse_event_time
from threatlens.functions.metrics import DEFAULT_LABELS, IndicatorLabels, burst_flags
from threatlens.functions.schema import (
    EVENT_SCHEMA,
    inactivity_table_name,
    sliding_table_name,
    session_table_name,
    tumbling_table_name,
)
from threatlens.operators import ingest
from threatlens.operators import windows as W
from threatlens.plans.detections import brute_force_alerts
from threatlens.sources.tables import append_stream, write_raw_events, write_summary
from threatlens.streaming.open_windows import live_windows

PLAIN_RAW_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField("event_time", T.TimestampType(), True),
       T.StructField("processing_time", T.TimestampType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in ("event_year", "event_month", "event_day", "event_hour")]
)
LINEAGE_RAW_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField("kafka_timestamp", T.TimestampType(), True),
       T.StructField("kafka_partition", T.IntegerType(), True),
       T.StructField("kafka_offset", T.LongType(), True),
       T.StructField("processing_timestamp", T.TimestampType(), True),
       T.StructField("event_timestamp", T.TimestampType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in ("event_year", "event_month", "event_day", "event_hour")]
)
ARRIVAL_RAW_SCHEMA = T.StructType([*PLAIN_RAW_SCHEMA.fields, T.StructField("kafka_timestamp", T.TimestampType(), True)])
RAW_SCHEMAS = {"lineage": LINEAGE_RAW_SCHEMA, "plain": PLAIN_RAW_SCHEMA, "arrival": ARRIVAL_RAW_SCHEMA}


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keeps window state in RocksDB unless the session already chose a state store.

    RocksDB holds open windows on executor disk instead of the JVM heap and
    checkpoints them as changelogs, so a large fleet's open windows neither
    press on garbage collection nor rewrite a full snapshot every batch.  A
    resumed query keeps the store recorded in its checkpoint.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def with_lateness(events: DataFrame, delay: str = "5 seconds", time_col: str = "event_time") -> DataFrame:
    """Declares a bounded-lateness watermark on the event time (parsed when absent)."""
    if time_col not in events.columns and time_col == "event_time":
        events = events.withColumn("event_time", parse_event_time("timestamp"))
    return events.withWatermark(time_col, delay)


def land_raw_events(envelopes: DataFrame, target: str, checkpoint: str, layout: str = "lineage",
                    trigger: str | None = "30 seconds", format: str = "parquet") -> StreamingQuery:
    """Streams wire records into the raw table, partitioned by event date.

    ``lineage`` keeps every record (undecodable ones as null rows) with broker
    lineage; ``plain`` skips records that are not JSON objects, and ``arrival``
    is the same with the broker time as ``kafka_timestamp``.
    """
    if layout == "lineage":
        raw = ingest.raw_events_with_lineage(envelopes)
    elif layout in ("plain", "arrival"):
        raw = ingest.raw_events_plain(envelopes, arrival=layout == "arrival")
    else:
        raise ValueError(f"unknown raw layout {layout!r}")
    return write_raw_events(raw, target, checkpoint, trigger, format)


def land_quarantine(envelopes: DataFrame, target: str, checkpoint: str,
                    trigger: str | None = "30 seconds", format: str = "parquet") -> StreamingQuery:
    """Streams the records the plain ingest skips, with the reason, into their own table."""
    return append_stream(ingest.quarantined_envelopes(envelopes), target, checkpoint, ["reason"], trigger, format)


@dataclass(frozen=True)
class SummaryFamilies:
    """Which summaries a pipeline maintains; ``sessions`` are inactivity sessions with a gap in minutes."""

    tumbling: tuple[int, ...] = (5, 15, 30, 60)
    sliding: tuple[int, int] | None = (5, 1)
    cumulative: tuple[int, int] | None = (5, 12)
    sessions: int | None = None


def summary_table_names(families: SummaryFamilies) -> list[str]:
    names = [tumbling_table_name(n) for n in families.tumbling]
    if families.sliding:
        names.append(sliding_table_name(families.sliding[0]))
    if families.cumulative:
        names.append(session_table_name(families.cumulative[0]))
    if families.sessions:
        names.append(inactivity_table_name(families.sessions))
    return names


def window_places(families: SummaryFamilies, minute: Any, remainder: Callable) -> list[tuple[str, Any, Any]]:
    """The fixed, sliding and hour-to-date windows that may hold a minute: (table_name, first minute, end) of each.

    ``minute`` counts from the epoch and may be a column or an array, with a ``remainder`` function to match.  A window
    that ends before the minute does not hold it.
    """
    places = [(tumbling_table_name(n), minute - remainder(minute, n), n) for n in families.tumbling]
    if families.sliding:
        size, slide = families.sliding
        last = minute - remainder(minute, slide)
        places += [(sliding_table_name(size), last - back, size) for back in range(0, size, slide)]
    if families.cumulative:
        step, steps = families.cumulative
        places += [(session_table_name(step), minute - remainder(minute, step * steps), step * k) for k in range(1, steps + 1)]
    return [(table, start, start + length) for table, start, length in places]


def closed_windows(events: DataFrame, families: SummaryFamilies = SummaryFamilies(), time_col: str = "event_time",
                   labels: IndicatorLabels = DEFAULT_LABELS) -> DataFrame:
    """The windows of all summary tables but inactivity sessions of an event stream, told apart by ``table_name``.

    ``events`` carries a watermark on ``time_col``; a window comes once, when the watermark has passed its end.
    """
    return live_windows(W.timed_events(events, time_col), time_col, partial(window_places, families), labels)


def summary_tables(windows: DataFrame, families: SummaryFamilies = SummaryFamilies()) -> dict[str, DataFrame]:
    """The rows of :func:`closed_windows` as one summary for each table, keyed by its name."""
    def of(name: str, **minutes: int) -> DataFrame:
        own = windows.where(F.col("table_name") == name).drop("table_name")
        return own.withColumns({column: F.lit(value).cast("int") for column, value in minutes.items()}) if minutes else own

    out = {tumbling_table_name(n): of(tumbling_table_name(n), window_duration_minutes=n) for n in families.tumbling}
    if families.sliding:
        size, slide = families.sliding
        out[sliding_table_name(size)] = of(sliding_table_name(size), window_duration_minutes=size, slide_interval_minutes=slide)
    if families.cumulative:
        out[session_table_name(families.cumulative[0])] = burst_flags(of(session_table_name(families.cumulative[0])))
    return out


@dataclass(frozen=True)
class PipelineLayout:
    """Where one pipeline run keeps its tables and checkpoints.

    Tables are folders under ``root``, or tables of the catalog database ``database`` (``db`` or ``catalog.db``) when
    it is given; they are created when absent.  Checkpoints are always under ``root``.
    """

    root: str
    database: str | None = None

    def table(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def resume_layout(root: str, fresh: bool = False, run_id: str | None = None, database: str | None = None) -> PipelineLayout:
    """The layout to resume (``root/current``), or a new one for a fresh start.

    A fresh start needs both new checkpoints and new tables, so it gets its own
    sub-folder, and its own database beside ``database``; nothing of the earlier
    run is touched.
    """
    if fresh:
        run = run_id or uuid.uuid4().hex[:12]
        return PipelineLayout(f"{root.rstrip('/')}/fresh-{run}", database and f"{database}_{run}")
    return PipelineLayout(f"{root.rstrip('/')}/current", database)


def run_summaries(raw: DataFrame, layout: PipelineLayout, families: SummaryFamilies = SummaryFamilies(),
                  delay: str = "5 seconds", trigger: str | None = "30 seconds",
                  labels: IndicatorLabels = DEFAULT_LABELS, time_col: str = "event_time",
                  format: str = "parquet") -> list[StreamingQuery]:
    """Starts the queries that keep the summary tables.

    One query reads the events and keeps the open windows of all tables; it appends closed ones to one folder.  From
    there a small query without state fills each table.  Every step commits on its own, so a failure repeats nothing.
    Inactivity sessions have a query of their own.  With an available-now trigger a step waits for the one before.
    """
    spark = raw.sparkSession
    prefer_rocksdb_state(spark)
    events = with_lateness(raw, delay, time_col)
    queries = []
    if families.sessions:
        name = inactivity_table_name(families.sessions)
        sessions = W.session_summary(events, families.sessions * 60, time_col, labels)
        queries.append(write_summary(sessions, layout.table(name), layout.checkpoint(name), trigger, format))
    if families.tumbling or families.sliding or families.cumulative:
        windows = closed_windows(events, families, time_col, labels)
        folder = f"{layout.root}/closed_windows"
        queries.append(append_stream(windows, folder, layout.checkpoint("closed_windows"), ["table_name"], trigger))
        if trigger in (None, "available_now"):
            await_all(queries[-1:])
        stored = spark.readStream.schema(windows.schema).parquet(folder)
        queries += [write_summary(summary, layout.table(name), layout.checkpoint(name), trigger, format, spread=None)
                    for name, summary in summary_tables(stored, families).items()]
    return queries


def run_pipeline(spark: SparkSession, envelopes: DataFrame, layout: PipelineLayout, raw: bool = True,
                 families: SummaryFamilies = SummaryFamilies(), delay: str = "5 seconds",
                 trigger: str | None = "30 seconds", raw_table: str = "raw_events",
                 wait_for_raw: bool = False, time_col: str = "event_time", raw_layout: str = "plain",
                 format: str = "parquet") -> list[StreamingQuery]:
    """Fans one envelope stream out to the raw table and the summary tables.

    The raw query decodes the JSON once; the summary queries stream from the
    raw table.  With ``wait_for_raw`` (useful with an available-now trigger) the
    raw query finishes before the summaries start.

    ``time_col`` is the time that windows are on.  To window on arrival at the
    broker, take ``kafka_timestamp`` with ``raw_layout="arrival"``, or with
    ``"lineage"``, which counts records that are not events too.
    """
    queries = []
    raw_target = layout.table(raw_table)
    if raw:
        q = land_raw_events(envelopes, raw_target, layout.checkpoint(raw_table), raw_layout, trigger, format)
        queries.append(q)
        if wait_for_raw:
            q.awaitTermination()
    if summary_table_names(families):
        if layout.database:
            raw_stream = spark.readStream.table(raw_target)
        else:
            raw_stream = spark.readStream.schema(RAW_SCHEMAS[raw_layout]).format(format).load(raw_target)
        queries += run_summaries(raw_stream, layout, families, delay, trigger, time_col=time_col, format=format)
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query to finish (available-now runs) and re-raises a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_alerts(alerts: DataFrame, target: str, checkpoint: str, trigger: str | None = "30 seconds",
                  partition_cols: list[str] | None = None) -> StreamingQuery:
    """Appends an alert stream to an alert table."""
    return append_stream(alerts, target, checkpoint, partition_cols or [], trigger)


def run_tumbling_stream(events: DataFrame, target: str, checkpoint: str, minutes: int = 5,
                        delay: str = "5 seconds", time_col: str = "event_time",
                        trigger: str | None = "30 seconds",
                        labels: IndicatorLabels = DEFAULT_LABELS) -> StreamingQuery:
    """Fixed-window summaries of an event stream under a bounded-lateness watermark.

    Each window is appended once, when the watermark passes its end; events
    older than the watermark on arrival are dropped.
    """
    prefer_rocksdb_state(events.sparkSession)
    summary = W.tumbling_summary(with_lateness(events, delay, time_col), minutes, time_col, labels)
    return write_summary(summary, target, checkpoint, trigger)


def run_envelope_summary(envelopes: DataFrame, target: str, checkpoint: str, minutes: int = 5,
                         delay: str = "4 days", trigger: str | None = "30 seconds") -> StreamingQuery:
    """The live path in one query: wire records -> decoded events -> fixed-window summaries.

    Records that are not JSON objects are skipped; a payload repeated at another
    offset counts again.  The lateness allowance must cover how late events
    reach the topic, or late events are dropped instead of counted.
    """
    return run_tumbling_stream(ingest.raw_events_plain(envelopes), target, checkpoint, minutes, delay,
                               trigger=trigger)


def run_brute_force_stream(events: DataFrame, target: str, checkpoint: str, min_failed: int = 10,
                           delay: str = "5 seconds", trigger: str | None = "30 seconds") -> StreamingQuery:
    """Live brute-force alerts: sliding 5-minute windows with more than ``min_failed`` failed logins.

    Each alert is appended once, when its window closes.
    """
    prefer_rocksdb_state(events.sparkSession)
    sliding = W.sliding_summary(with_lateness(events, delay), 5, 1)
    return stream_alerts(brute_force_alerts(sliding, min_failed=min_failed), target, checkpoint, trigger)
