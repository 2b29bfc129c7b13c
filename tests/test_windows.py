"""Window summaries: edge cases, laws, and equality of batch, stream and brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import make_events, spark_rows
from threatlens.operators import windows as W

# One device on one morning: (time, threat_detected, threat_type).
EDGE_ROWS = [
    ("10:00:00", True, "malware"),
    ("10:01:30", True, "data_exfiltration"),
    ("10:04:59", False, None),
    ("10:05:00", True, "malware"),
    ("10:10:00", None, None),
    ("10:59:59", True, "malware_execution"),
    ("11:00:00", False, None),
]


@pytest.fixture(scope="module")
def edge_events(spark):
    return make_events(spark, [
        {"customer_id": "c1", "device_id": "d1", "device_name": "HOST-1",
         "timestamp": f"2024-01-16T{t}Z", "threat_detected": td, "threat_type": tt}
        for t, td, tt in EDGE_ROWS])


def triples(df, start="window_start"):
    return [(r[start].strftime("%H:%M:%S"), r.total_events, r.threat_count, r.unique_threat_types)
            for r in df.orderBy(start, "window_end").collect()]


def test_tumbling_edges(edge_events):
    got = triples(W.tumbling_summary(edge_events, 5))
    assert got == [("10:00:00", 3, 2, 2), ("10:05:00", 1, 1, 1), ("10:10:00", 1, 0, 0),
                   ("10:55:00", 1, 1, 1), ("11:00:00", 1, 0, 0)]


def test_sliding_edges(edge_events):
    df = W.sliding_summary(edge_events, 5, 1)
    rows = df.orderBy("window_start").collect()
    assert len(rows) == 21
    assert sum(r.total_events for r in rows) == 35
    first = rows[0]
    assert (first.window_start.strftime("%H:%M"), first.window_end.strftime("%H:%M")) == ("09:56", "10:01")
    assert (first.total_events, first.threat_count, first.unique_threat_types) == (1, 1, 1)


def test_cumulative_edges(edge_events):
    df = W.cumulative_summary(edge_events, 5, 12)
    rows = df.orderBy("window_start", "window_end").collect()
    assert len(rows) == 24
    by_end = {(r.window_start.strftime("%H:%M"), r.window_end.strftime("%H:%M")):
              (r.total_events, r.threat_count, r.unique_threat_types, r.event_burst_detected) for r in rows}
    assert by_end[("10:00", "10:05")] == (3, 2, 2, False)
    assert by_end[("10:00", "10:10")] == (4, 3, 2, True)
    assert by_end[("10:00", "10:55")] == (5, 3, 2, True)
    assert by_end[("10:00", "11:00")] == (6, 4, 3, True)
    assert all(v[:3] == (1, 0, 0) for k, v in by_end.items() if k[0] == "11:00")
    assert {r.session_duration_seconds for r in rows} == {300 * k for k in range(1, 13)}


def test_gap_session_edges(edge_events):
    rows = W.session_summary(edge_events, 300).orderBy("window_start").collect()
    assert [(r.window_start.strftime("%H:%M:%S"), r.window_end.strftime("%H:%M:%S"), r.total_events,
             r.threat_count, r.unique_threat_types, r.session_duration_seconds) for r in rows] == [
        ("10:00:00", "10:15:00", 5, 3, 2, 600), ("10:59:59", "11:05:00", 2, 1, 1, 1)]


def test_unreadable_times_fall_out(spark):
    df = make_events(spark, [
        {"customer_id": "c", "device_id": "d", "timestamp": t}
        for t in ["2024-01-16T10:30:00Z", "2024-01-16T10:30:00.123Z", "2024-01-16T10:30:00+02:00",
                  "2024-02-30T10:30:00Z", "1705401000", None, " 2024-01-16T10:30:00Z"]])
    rows = W.tumbling_summary(df, 5).collect()
    assert [(r.total_events) for r in rows] == [1]


def test_null_groups_and_exact_matches(spark):
    df = make_events(spark, [
        {"customer_id": None, "device_id": None, "timestamp": "2024-01-16T10:00:00Z", "severity": "HIGH",
         "threat_detected": True, "result": "blocked"},
        {"customer_id": None, "device_id": None, "timestamp": "2024-01-16T10:01:00Z", "severity": "high",
         "threat_detected": True, "result": "Blocked", "device_name": "b"},
        {"customer_id": None, "device_id": None, "timestamp": "2024-01-16T10:02:00Z", "severity": "HIGH ",
         "event_type": "failed_login", "threat_type": "malware", "device_name": "a"},
    ])
    (r,) = W.tumbling_summary(df, 5).collect()
    assert r.customer_id is None and r.device_id is None
    assert (r.total_events, r.threat_count, r.high_severity_count, r.blocked_count) == (3, 2, 1, 1)
    assert (r.failed_login_count, r.malware_count, r.unique_threat_types, r.device_name) == (1, 1, 1, "b")
    assert r.threat_percentage == pytest.approx(2 / 3 * 100)


@pytest.fixture(scope="module")
def sample(spark):
    from tests.support import data_dir

    return spark.read.parquet(f"{data_dir('sf0.001')}/endpoint_events.parquet").cache()


def test_tumbling_totals_and_rollup_law(sample):
    from threatlens.functions.event_time import parse_event_time

    timed = sample.where(parse_event_time("timestamp").isNotNull()).count()
    sizes = W.tumbling_summaries(sample, (5, 15, 30, 60))
    for name, df in sizes.items():
        assert df.agg(F.sum("total_events")).first()[0] == timed, name
    # Rolled-up sizes equal direct aggregation at that size.
    for n in (15, 30, 60):
        _, rolled = spark_rows(sizes[f"threat_summary_tumbling_{n}min"])
        _, direct = spark_rows(W.tumbling_summary(sample, n))
        assert rolled == direct


def test_sliding_law(sample):
    from threatlens.functions.event_time import parse_event_time

    timed = sample.where(parse_event_time("timestamp").isNotNull()).count()
    assert W.sliding_summary(sample).agg(F.sum("total_events")).first()[0] == 5 * timed


def test_last_cumulative_step_equals_hour(sample):
    last = (W.cumulative_summary(sample).where(F.col("session_duration_seconds") == 3600)
            .drop("session_duration_seconds", "event_burst_detected"))
    hour = W.tumbling_summary(sample, 60).drop("window_duration_minutes")
    assert spark_rows(last)[1] == spark_rows(hour.select(*last.columns))[1]


def brute_force_sessions(rows, gap):
    """Sessions by a plain scan of sorted times: list of (start, last, count)."""
    out = []
    for t in sorted(rows):
        if out and (t - out[-1][1]).total_seconds() <= gap:
            out[-1] = (out[-1][0], t, out[-1][2] + 1)
        else:
            out.append((t, t, 1))
    return out


def test_sessions_across_slots_match_brute_force(spark):
    base = dt.datetime(2024, 1, 16, 0, 0, 0)
    offsets = [0, 200, 400, 700, 1000, 1300, 1600, 1601, 1601, 2500, 2790, 3090, 3390, 7200, 7499, 7500, 7801]
    times = [base + dt.timedelta(seconds=s) for s in offsets]
    df = make_events(spark, [{"customer_id": "c", "device_id": "d",
                              "timestamp": t.strftime("%Y-%m-%dT%H:%M:%SZ")} for t in times])
    rows = W.session_summary(df, 300).orderBy("window_start").collect()
    expected = brute_force_sessions(times, 300)
    assert [(r.window_start, r.window_end - dt.timedelta(seconds=300), r.total_events) for r in rows] == expected


def _stream(spark, df, tmp_path, name):
    path = str(tmp_path / name)
    df.write.parquet(path)
    return spark.readStream.schema(df.schema).parquet(path)


@pytest.mark.parametrize("kind", ["tumbling", "sliding", "cumulative", "session"])
def test_stream_equals_batch(spark, edge_events, tmp_path, kind):
    from threatlens.streaming.pipeline import with_lateness
    from tests.support import make_events as mk

    closing = mk(spark, [{"customer_id": "z", "device_id": "z", "timestamp": "2030-01-01T00:00:00Z"}])
    both = edge_events.unionByName(closing)
    fn = {"tumbling": lambda e: W.tumbling_summary(e, 5), "sliding": lambda e: W.sliding_summary(e),
          "cumulative": lambda e: W.cumulative_summary(e), "session": lambda e: W.session_summary(e, 300)}[kind]
    stream = with_lateness(_stream(spark, both, tmp_path, "in"), "1 minute")
    out = str(tmp_path / "out")
    q = (fn(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
         .outputMode("append").trigger(availableNow=True).start(out))
    q.awaitTermination()
    streamed = spark.read.parquet(out)
    assert spark_rows(streamed)[1] == spark_rows(fn(edge_events).select(*streamed.columns))[1]


def test_arrival_time_sessions_split_at_exact_microseconds(spark):
    # Made-up arrivals: gaps of exactly 300 s join, one microsecond more splits.
    base = dt.datetime(2024, 1, 16, 9, 0, 0, 250_000)
    steps_us = [0, 300_000_000, 300_000_001, 1_999_999, 1, 299_999_999, 600_000_000, 0]
    times, t = [], base
    for s in steps_us:
        t = t + dt.timedelta(microseconds=s)
        times.append(t)
    rows = []
    for device in ("d1", None):
        for i, arrival in enumerate(times):
            # The event's own text is unreadable on purpose: arrival sessions must not need it.
            rows.append({"customer_id": "c", "device_id": device, "timestamp": "not a time" if i % 2 else None,
                         "threat_detected": True, "kafka_timestamp": arrival})
    out = W.session_summary(make_events(spark, rows), 300, time_col="kafka_timestamp")
    got = sorted((r.device_id or "", r.window_start, r.window_end, r.total_events, r.session_duration_seconds)
                 for r in out.collect())
    expected = []
    for device in ("d1", ""):
        for start, last, n in brute_force_sessions(times, 300):
            whole_seconds = (last - start) // dt.timedelta(seconds=1)
            expected.append((device, start, last + dt.timedelta(seconds=300), n, whole_seconds))
    assert got == sorted(expected)
    assert len(expected) == 2 * 3
