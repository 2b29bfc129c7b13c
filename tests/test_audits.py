"""Audits of landed and stored rows against plain Python. All rows are made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import make_events, spark_rows
from threatlens.functions.metrics import is_outlier
from threatlens.functions.schema import ENVELOPE_SCHEMA
from threatlens.operators.ordered import numbered, over_all_before
from threatlens.operators.windows import stacked_tumbling_summaries
from threatlens.plans import audits, detections

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)


def test_totals_over_all_rows_before(spark):
    rng = random.Random(1)
    rows = [(k, rng.randint(-5, 5) if k % 3 else None) for k in rng.sample(range(10_000), 3000)]
    found = over_all_before(spark.createDataFrame(rows, "k long, v int"), [F.col("k")], {"s": F.col("v")}, {"m": F.col("v")}).collect()
    total, most, expected = 0, None, {}
    for k, v in sorted(rows):
        expected[k] = total, most
        total, most = total + (v or 0), most if v is None else v if most is None else max(most, v)
    assert {r.k: (r.s, r.m) for r in found} == expected
    names = spark.createDataFrame([("b",), (None,), ("é",), ("a",)], "n string")
    assert {r.n: r.position for r in numbered(names, [F.col("n").asc_nulls_last()]).collect()} == {"a": 0, "b": 1, "é": 2, None: 3}


def test_offset_runs(spark):
    offsets = {0: [5, 6, 6, 7, 7, 7, 9, 5_000_000_000, 5_000_000_001, 5_000_000_001], 1: [3], 2: [1, 1], 3: [0, 2, 4, 4, 5, 5, 7, 7]}
    raw = make_events(spark, [{"kafka_partition": p, "kafka_offset": o} for p, own in offsets.items() for o in own])
    found = {tuple(r) for r in audits.offset_findings(raw).collect()}
    assert found == {(0, "repeated", 6, 7, 3), (0, "missing", 8, 8, 0), (0, "missing", 10, 4_999_999_999, 0),
                     (0, "repeated", 5_000_000_001, 5_000_000_001, 1), (2, "repeated", 1, 1, 1), (3, "missing", 1, 1, 0),
                     (3, "missing", 3, 3, 0), (3, "repeated", 4, 5, 2), (3, "missing", 6, 6, 0), (3, "repeated", 7, 7, 1)}
    assert audits.offset_findings(raw.limit(0)).count() == 0


def test_windows_losing_events_match_a_replay(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        arrival = START + dt.timedelta(seconds=rng.randint(0, 3600))
        late = rng.choice([0, 0, 1, 4, 5, 6, 200, 299, 300, 305, 900])
        event = {"customer_id": rng.choice(["c", None]), "device_id": rng.choice(["d", "e", None]), "threat_detected": rng.choice([True, False, None]),
                 "timestamp": (arrival - dt.timedelta(seconds=late)).strftime("%Y-%m-%dT%H:%M:%SZ") if i % 20 else "never"}
        rows.append((None, json.dumps(event).encode(), "t", 0, i, arrival, 0))
    rows.append((None, b"broken", "t", 0, 400, START, 0))
    events = [(r[5], json.loads(r[1])) for r in rows[:-1] if b"never" not in r[1]]
    events = [(a, dt.datetime.strptime(e["timestamp"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC), e) for a, e in events]
    windows = defaultdict(list)
    for arrival, time, e in events:
        start = time - dt.timedelta(seconds=(time - START).total_seconds() % 300)
        newest = max((t for a, t, _ in events if a < arrival), default=None)
        behind = (newest - start).total_seconds() - 300 if newest else float("-inf")
        windows[e["customer_id"], e["device_id"], start].append((behind, bool(e["threat_detected"])))
    expected = set()
    for (c, d, start), own in windows.items():
        lost = [threat for behind, threat in own if behind >= 5]
        if lost:
            needed = next(n for n in range(10_000) if all(behind < n for behind, _ in own))
            expected.add((c, d, start.replace(tzinfo=None), len(own), len(lost), sum(lost), needed))
    found = audits.windows_losing_events(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    assert {(r.customer_id, r.device_id, r.window_start, r.total_events, r.lost_events, r.lost_threats, r.needed_delay_seconds)
            for r in found.collect()} == expected and len(expected) > 5


def test_each_summary_finding(spark):
    at = "2026-03-01T00:0{}:00Z"
    events = make_events(spark, [{"customer_id": c, "device_id": "d", "timestamp": at.format(i), "threat_detected": True}
                                 for c in ("right", "missing", "wrong", None) for i in (1, 2)])
    expected = stacked_tumbling_summaries(events, (5,))
    stored = expected.where("customer_id is null or customer_id <> 'missing'")
    stored = stored.withColumn("low_severity_count", F.when(F.col("customer_id") == "wrong", 9).otherwise(F.col("low_severity_count")))
    again = stored.where("customer_id is null").withColumn("device_name", F.lit("renamed"))
    unfounded = stored.where("customer_id = 'right'").withColumn("customer_id", F.lit("unfounded"))
    found = audits.summary_findings(stored.unionByName(again).unionByName(unfounded), expected).collect()
    assert {(r.customer_id, r.finding, r.stored_rows, r.expected_events, r.expected_threats) for r in found} == {
        ("missing", "missing", 0, 2, 2), ("wrong", "wrong", 1, 2, 2), (None, "repeated", 2, 2, 2), ("unfounded", "unfounded", 1, 0, 0)}


@pytest.mark.parametrize("before, value, found", [
    ([1, 3, 1, 3, 1, 3, 1, 3, 2], 5, False), ([1, 3, 1, 3, 1, 3, 1, 3, 2], 6, True),  # mean 2, deviation 1
    ([0, 0, 3], 6, False), ([0, 0, 3], 7, True),  # mean 1, deviation sqrt(3): limit 6.2
    ([1, 2, 3], 5, False), ([1, 2, 3], 6, True),  # mean 2, deviation 1: exactly 5
    ([4, 4], 4, False), ([4, 4], 5, True), ([4], 99, False), ([], 9, False),
    ([10**6, 10**6 + 1, 10**6 + 2], 10**6 + 4, False), ([10**6, 10**6 + 1, 10**6 + 2], 10**6 + 5, True)])
def test_outliers_are_exact(spark, before, value, found):
    row = spark.createDataFrame([(value, len(before), sum(before), sum(b * b for b in before))], "v long, n long, s long, q long")
    assert row.select(is_outlier(F.col("v"), F.col("n"), F.col("s"), F.col("q"))).first()[0] is found


def test_evidence_lists_every_threat_of_an_anomalous_window(spark):
    counts = [1, 2, 3, 5, 1, 2, 1, 2, 30]  # 5 lies exactly at the limit of 1, 2, 3
    rows = [{"customer_id": None, "device_id": "d", "event_id": f"{w}-{k}", "threat_detected": k < n,
             "timestamp": f"2026-03-01T0{w}:00:{k:02d}Z"} for w, n in enumerate(counts) for k in range(n + 2)]
    events = make_events(spark, rows)
    found = detections.threat_hunt_evidence(events, stacked_tumbling_summaries(events, (5,)))
    _, got = spark_rows(found.select("event_id", "threat_count", "trailing_mean"))
    assert got == {(f"8-{k}", 30, 17 / 8): 1 for k in range(30)}
