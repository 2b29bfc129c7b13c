"""Streaming behaviour: lateness, restarts from checkpoints, fresh starts (events made up for the tests)."""

import datetime as dt
import json
import random
import uuid

from pyspark.sql import functions as F

from tests.support import make_events, spark_rows
from threatlens.functions.event_time import calendar_parts, parse_event_time
from threatlens.functions.schema import ENVELOPE_SCHEMA
from threatlens.operators import windows as W
from threatlens.plans import detections
from threatlens.sources import tables
from threatlens.streaming import live_detections
from threatlens.streaming import pipeline as P
from threatlens.streaming.live_detections import TREND_SCHEMA, run_incident_evidence, run_threat_trends


def at(seconds):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def feed(spark, landing, seconds, base):
    make_events(spark, [{"customer_id": "c", "device_id": "d", "timestamp": at(s), "kafka_offset": base + i}
                        for i, s in enumerate(seconds)]).write.mode("append").parquet(landing)


def test_late_events_are_dropped_once_their_window_closes(spark, tmp_path):
    # Each file is a separate run, so the watermark (max time - 5 s) has moved
    # past 300 before 30 and 40 arrive: both are late.  610 is kept because its
    # window [600, 900) is still open; 2000's window is never closed.
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = make_events(spark, [{}]).schema
    for i, batch in enumerate([[10, 700], [30], [40, 610], [2000]]):
        feed(spark, landing, batch, 10 * i)
        stream = spark.readStream.schema(schema).parquet(landing)
        P.await_all([P.run_tumbling_stream(stream, out, ck, 5, "5 seconds", trigger="available_now")])
    rows = sorted((r.window_start.timestamp(), r.total_events) for r in spark.read.parquet(out).collect())
    assert rows == [(0.0, 1), (600.0, 2)]


def test_restart_loses_and_repeats_nothing(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = make_events(spark, [{}]).schema
    times = [[0, 60, 299], [300, 301, 900], [1200, 1500], [1800, 100000]]
    for i, batch in enumerate(times):
        feed(spark, landing, batch, 10 * i)
        stream = spark.readStream.schema(schema).parquet(landing)
        P.await_all([P.run_tumbling_stream(stream, out, ck, 5, "5 seconds", trigger="available_now")])
    everything = spark.read.schema(schema).parquet(landing).where(F.col("timestamp") != at(100000))
    want = W.tumbling_summary(everything, 5)
    assert spark_rows(tables.read_summary(spark, out, want.schema))[1] == spark_rows(want)[1]


def test_open_windows_share_their_state_and_close_once(spark, tmp_path):
    # The watermark has passed 300 but not an hour when 30 and 650 arrive, so 30 counts in its hour only.
    landing, layout = str(tmp_path / "in"), P.resume_layout(str(tmp_path / "pipe"))
    schema = make_events(spark, [{}]).schema
    families = P.SummaryFamilies(tumbling=(5, 60), sliding=None, cumulative=None)
    for i, batch in enumerate([[10, 20, 700], [30, 650], [100000]]):
        feed(spark, landing, batch, 10 * i)
        queries = P.run_summaries(spark.readStream.schema(schema).parquet(landing), layout, families, trigger="available_now")
        P.await_all(queries)
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in queries[0].recentProgress) <= 2  # not one for each open window
    want = W.tumbling_summary(make_events(spark, [{}]), 5).schema
    found = {n: sorted((r.window_start.timestamp(), r.total_events) for r in tables.read_summary(
        spark, layout.table(f"threat_summary_tumbling_{n}min"), want).collect()) for n in (5, 60)}
    assert found == {5: [(0.0, 2), (600.0, 2)], 60: [(0.0, 5)]}


def test_fresh_start_uses_new_folders(tmp_path):
    root = str(tmp_path)
    current = P.resume_layout(root)
    assert current == P.resume_layout(root)
    fresh = P.resume_layout(root, fresh=True)
    assert fresh.table("x") != current.table("x") and fresh.checkpoint("x") != current.checkpoint("x")


def topic(spark, path, seconds):
    """A folder of wire records: two devices' events, one of an empty and one of a numeric customer, and a broken record."""
    rows = []
    for i, s in enumerate(seconds):
        event = {"customer_id": ("", "00012", None)[i % 3], "device_id": f"d{i % 2}", "timestamp": at(s), "threat_detected": True}
        rows.append((b"t", json.dumps(event).encode(), "endpoint_logs", 0, i, dt.datetime(2024, 1, 1), 0))
    rows.append((None, b"{bad", "endpoint_logs", 0, 99, dt.datetime(2024, 1, 1), 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(path)
    return spark.readStream.schema(ENVELOPE_SCHEMA).parquet(path)


def test_pipeline_fills_all_tables_like_a_batch(spark, tmp_path):
    families = P.SummaryFamilies(sessions=5)
    last = 10_000_000  # closes every earlier window; its own stay open
    envelopes = topic(spark, str(tmp_path / "topic"), [0, 30, 400, 401, 650, 4000, 4100, 7300, last])
    layout = P.resume_layout(str(tmp_path / "pipe"))
    P.await_all(P.run_pipeline(spark, envelopes, layout, families=families, trigger="available_now", wait_for_raw=True))
    raw = tables.read_table(spark, layout.table("raw_events"), P.PLAIN_RAW_SCHEMA)
    assert raw.count() == 9
    closed = raw.where(F.col("timestamp") != at(last))
    want = {f"threat_summary_tumbling_{n}min": W.tumbling_summary(closed, n) for n in (5, 15, 30, 60)}
    want |= {"threat_summary_sliding_5min": W.sliding_summary(closed), "threat_sessions_5min_gap": W.cumulative_summary(closed),
             "threat_inactivity_sessions_5min": W.session_summary(closed)}
    assert sorted(want) == sorted(P.summary_table_names(families))
    for name, rows in want.items():
        assert spark_rows(tables.read_summary(spark, layout.table(name), rows.schema)) == spark_rows(rows), name


def test_pipeline_writes_catalog_tables_by_arrival_time(spark, tmp_path):
    envelopes = topic(spark, str(tmp_path / "topic"), [0, 30, 400])
    database = f"live_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/warehouse'")
    layout = P.resume_layout(str(tmp_path / "pipe"), database=database)
    families = P.SummaryFamilies(tumbling=(5,), sliding=None, cumulative=None)
    for more in (None, dt.datetime(2024, 1, 2)):
        if more:
            late = (b"t", b'{"customer_id": "c"}', "endpoint_logs", 0, 100, more, 0)
            spark.createDataFrame([late], ENVELOPE_SCHEMA).write.mode("append").parquet(str(tmp_path / "topic"))
        P.await_all(P.run_pipeline(spark, envelopes, layout, families=families, trigger="available_now", wait_for_raw=True,
                                   time_col="kafka_timestamp", raw_layout="lineage"))
    assert spark.table(f"{database}.raw_events").count() == 5
    schema = W.tumbling_summary(make_events(spark, [{}]), 5).schema
    rows = tables.read_summary(spark, f"{database}.threat_summary_tumbling_5min", schema).collect()
    assert {(r.customer_id, r.device_id, r.window_start, r.total_events) for r in rows} == {
        (c, d, dt.datetime(2024, 1, 1), 1) for c, d in (("", "d0"), ("00012", "d1"), (None, "d0"), (None, None))}


def test_live_detections_go_on_after_a_stop(spark, tmp_path):
    rng = random.Random(4)
    times = sorted(rng.choice([60, 70, 300, 4000, 9000]) * rng.randint(1, 90) for _ in range(300))
    events = make_events(spark, [{"customer_id": (None, "", "c")[t % 3], "device_id": f"d{i % 2}", "threat_detected": rng.random() < 0.6,
                                  "timestamp": at(t), "event_id": str(i)} for i, t in enumerate(times)])
    raw = events.withColumn("event_timestamp", parse_event_time("timestamp"))
    raw = raw.withColumns(calendar_parts("event_timestamp")).select(P.LINEAGE_RAW_SCHEMA.names)
    tables.write_partitioned(raw, str(tmp_path / "raw"), ["event_year", "event_month", "event_day"])
    cut = F.lit(dt.datetime(1970, 1, 2))
    for name, summary in (("sliding", W.sliding_summary(events)), ("sessions", W.session_summary(events))):
        for part in (F.col("window_end") <= cut, F.col("window_end") > cut):
            tables.write_summary(summary.where(part), str(tmp_path / name))
            stream = tables.read_summary(spark, str(tmp_path / name), summary.schema, stream=True)
            out, checkpoint = str(tmp_path / f"{name}_out"), str(tmp_path / f"{name}_checkpoint")
            P.await_all([run_threat_trends(stream, out, checkpoint, "available_now") if name == "sliding" else
                         run_incident_evidence(spark, stream, str(tmp_path / "raw"), P.LINEAGE_RAW_SCHEMA, out, checkpoint, trigger="available_now")])
    trends = spark.read.schema(TREND_SCHEMA).parquet(str(tmp_path / "sliding_out"))
    assert spark_rows(trends) == spark_rows(detections.window_trends(W.sliding_summary(events)))
    assert {r.spike for r in trends.collect()} == {True, False}
    incidents = W.session_summary(events).where("threat_count >= 3")
    want = detections.incident_evidence(incidents, events)
    found = spark.read.schema(want.schema).parquet(str(tmp_path / "sessions_out")).select(want.columns)
    assert spark_rows(found) == spark_rows(want)
    assert found.count() == incidents.agg(F.sum("total_events")).first()[0] > 0


def test_trends_of_many_devices_take_few_calls(spark, tmp_path, monkeypatch):
    # Made-up events: 40 devices whose ids are partly null or empty, in three groups.
    monkeypatch.setattr(live_detections, "DEVICE_GROUPS", 3)
    events = make_events(spark, [{"customer_id": (None, "", "c", "e")[i % 4], "device_id": (None, *map(str, range(9)))[i % 10],
                                  "threat_detected": i % 7 < 3, "timestamp": at(60 * (i * i % 997))} for i in range(400)])
    summary, out, checkpoint = W.sliding_summary(events), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    groups = 0
    for part in ("window_end <= '1970-01-01 08:00:00'", "window_end > '1970-01-01 08:00:00'"):
        tables.write_summary(summary.where(part), str(tmp_path / "sliding"))
        query = run_threat_trends(tables.read_summary(spark, str(tmp_path / "sliding"), summary.schema, stream=True), out, checkpoint, "available_now")
        P.await_all([query])
        groups = max(groups, *[p.stateOperators[0].numRowsTotal for p in query.recentProgress])
    assert groups == 3
    assert spark_rows(spark.read.schema(TREND_SCHEMA).parquet(out)) == spark_rows(detections.window_trends(summary))
