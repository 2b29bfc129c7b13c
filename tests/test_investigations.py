"""Analysts' questions against plain Python on events made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tests.support import make_events
from threatlens.functions.schema import EVENT_FIELDS
from threatlens.plans import investigations as I

START = dt.datetime(2026, 3, 1)


def at(seconds: int) -> str:
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%SZ")


def groups(n: int, linked) -> list[int]:
    name = list(range(n))
    while True:
        new = [min([name[i], *(name[j] for j in range(n) if linked(i, j) or linked(j, i))]) for i in range(n)]
        if new == name:
            return name
        name = new


@pytest.fixture(scope="module")
def rows():
    rng, found = random.Random(8), []
    for i in range(2000):
        t = rng.randint(0, 12) * 60_000 + rng.choice([0, 1, 60, 299, 300, 301, 599, 900]) + rng.randint(0, 3)
        kind = rng.choice(["failed_login"] * 7 + ["authentication", "scan"])
        found.append({
            "customer_id": rng.choice([None, "c", "c", ""]), "device_id": rng.choice([None, "d", "e", "f"]), "event_id": str(i % 50), "event_type": kind,
            "result": rng.choice(["allowed", "blocked"]), "threat_detected": rng.choice([True, False, None]), "timestamp": at(t) if i % 40 else "soon",
            "threat_type": rng.choice([None, "data_exfiltration", "malware"]), "ip_address": rng.choice([None, *(f"10.0.0.{k}" for k in range(60))]),
            "user": rng.choice([None, "a@x", "b@x"]), "os": rng.choice([None, "linux"]), "os_version": rng.choice([None, "1", "2"]),
            "kafka_timestamp": START + dt.timedelta(seconds=t + rng.randint(0, 9)), "kafka_partition": i % 3, "kafka_offset": i,
            "processing_timestamp": START + dt.timedelta(seconds=t + rng.choice([1, 400_000])), "severity": rng.choice(["CRITICAL", "LOW"])})
    return found


def timed(rows) -> list[dict]:
    return [{**r, "t": round((dt.datetime.strptime(r["timestamp"], "%Y-%m-%dT%H:%M:%SZ") - START).total_seconds())} for r in rows if r["timestamp"] != "soon"]


def sessions(rows) -> list[list[dict]]:
    by_device = defaultdict(list)
    for r in timed(rows):
        by_device[r["customer_id"], r["device_id"]].append(r)
    found = []
    for own in by_device.values():
        own.sort(key=lambda r: r["t"])
        for k, r in enumerate(own):
            if not k or r["t"] - own[k - 1]["t"] > 300:
                found.append([])
            found[-1].append(r)
    return found


def test_each_event_once(spark):
    one = {"event_id": "1", "user": "a", "kafka_timestamp": START}
    rows = [{**one, "kafka_offset": 1}, {**one, "kafka_offset": 1}, {**one, "kafka_offset": 7, "kafka_timestamp": START + dt.timedelta(1)},
            {**one, "user": "a "}, {**one, "user": None, "threat_detected": False}, {"kafka_offset": 5}]
    found = I.distinct_events(make_events(spark, rows)).collect()
    assert {(r.user, r.deliveries, r.landed_rows, (r.last_arrival - r.first_arrival).days) for r in found} == {
        ("a", 2, 3, 1), ("a ", 1, 1, 0), (None, 1, 1, 0)}
    assert I.distinct_events(make_events(spark, rows)).columns[:23] == EVENT_FIELDS


def test_inventory(spark, rows):
    found = {(r.customer_id, r.device_id): r for r in I.device_inventory(make_events(spark, rows)).collect()}
    own = defaultdict(list)
    for r in timed(rows):
        if r["device_id"] is not None:
            own[r["customer_id"], r["device_id"]].append(r)
    assert found.keys() == own.keys()
    for key, events in own.items():
        events.sort(key=lambda r: (r["t"], r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"]))
        times = [r["t"] for r in events]
        system = [(r["os"], r["os_version"]) for r in events if r["os"] and r["os_version"]][-1]
        r = found[key]
        assert (r.os, r.os_version, r.last_user) == (*system, [e["user"] for e in events if e["user"]][-1])
        assert r.longest_silence_seconds == max(b - a for a, b in zip(times, times[1:])) and r.total_events == len(events)
        assert (r.last_seen - r.first_seen).total_seconds() == times[-1] - times[0]


def test_restated_hours(spark, rows):
    as_of = START + dt.timedelta(seconds=500_000)
    expected = defaultdict(lambda: [Counter(), Counter(), set(), set()])
    for r in timed(rows):
        start = r["t"] // 3600 * 3600
        if start + 3600 <= 500_000:
            early = r["processing_timestamp"] <= as_of
            for k in (0, 1) if early else (1,):
                expected[r["customer_id"], start][k].update(events=1, threats=r["threat_detected"] is True, critical=r["severity"] == "CRITICAL")
                expected[r["customer_id"], start][2 + k].update({r["device_id"]} - {None})
    want = {key: (a["events"], b["events"], a["threats"], b["threats"], a["critical"], b["critical"], len(x), len(y))
            for key, (a, b, x, y) in expected.items() if b["events"] > a["events"]}
    found = {(r.customer_id, round((r.report_hour - START).total_seconds())): (
        r.reported_events, r.current_events, r.reported_threats, r.current_threats, r.reported_critical, r.current_critical, r.reported_devices,
        r.current_devices) for r in I.restated_hours(make_events(spark, rows), as_of).collect()}
    assert found == want and len(want) > 5


def test_logins_after_brute_force(spark, rows):
    want = Counter()
    for own in sessions(rows):
        same = [r for r in timed(rows) if (r["customer_id"], r["device_id"]) == (own[0]["customer_id"], own[0]["device_id"])]
        for r in own:
            failed = sum(x["event_type"] == "failed_login" and 0 < r["t"] - x["t"] <= 300 for x in same)
            if (r["event_type"], r["result"]) == ("authentication", "allowed") and failed > 3:
                later = [x for x in own if x["t"] > r["t"]]
                want[r["kafka_offset"], failed, sum(x["threat_detected"] is True for x in later),
                     sum(x["threat_type"] == "data_exfiltration" for x in later), own[-1]["t"]] += 1
    found = Counter((r.kafka_offset, r.failed_logins, r.threats_after, r.exfiltrations_after, round((r.session_end - START).total_seconds()))
                    for r in I.logins_after_brute_force(make_events(spark, rows), least_failures=4).collect())
    assert found == want and len(want) > 5


def test_campaigns(spark, rows):
    incidents = [s for s in sessions(rows) if sum(r["threat_detected"] is True for r in s) >= 3]
    addresses = [{r["ip_address"] for r in s if r["threat_detected"]} - {None} for s in incidents]

    def linked(i, j):
        a, b = incidents[i], incidents[j]
        return (i != j and a[0]["customer_id"] == b[0]["customer_id"] and bool(addresses[i] & addresses[j]) and a[0]["t"] <= b[0]["t"] <= a[-1]["t"] + 86_400)

    want = defaultdict(set)
    for i, name in enumerate(groups(len(incidents), linked)):
        want[name].add((incidents[i][0]["customer_id"], incidents[i][0]["device_id"], incidents[i][0]["t"]))
    want = {frozenset(m): len(m) for m in want.values() if len({d for _, d, _ in m}) > 1}
    found, sizes = defaultdict(set), {}
    for r in I.coordinated_campaigns(make_events(spark, rows)).collect():
        found[r.campaign_id].add((r.customer_id, r.device_id, round((r.incident_start - START).total_seconds())))
        sizes[r.campaign_id] = r.campaign_incidents
    assert {frozenset(m): sizes[c] for c, m in found.items()} == want and len(want) > 2
