"""Detections on summary rows built on both sides of every threshold (rows made up for the tests)."""

import datetime as dt

import pytest

from threatlens.functions.schema import SESSION_COLUMNS, SLIDING_COLUMNS, TUMBLING_COLUMNS
from threatlens.plans import detections as D
from threatlens.plans import jobs
from threatlens.plans import reports as R
from tests.support import make_events

AS_OF = "2024-01-16T12:00:00Z"
T0 = dt.datetime(2024, 1, 16, 12, 0)


def summary(spark, columns, rows):
    defaults = {c: 0 for c in columns}
    defaults.update(customer_id="c1", device_id="d1", device_name="HOST-1", threat_percentage=0.0,
                    window_start=T0 - dt.timedelta(minutes=5), window_end=T0, total_events=10,
                    window_duration_minutes=5, slide_interval_minutes=1, session_duration_seconds=300,
                    event_burst_detected=False)
    data = [tuple({**defaults, **r}[c] for c in columns) for r in rows]
    types = {"customer_id": "string", "device_id": "string", "device_name": "string", "window_start": "timestamp",
             "window_end": "timestamp", "threat_percentage": "double", "window_duration_minutes": "int",
             "slide_interval_minutes": "int", "event_burst_detected": "boolean"}
    return spark.createDataFrame(data, ", ".join(f"{c} {types.get(c, 'bigint')}" for c in columns))


def test_burst_and_campaign_bounds(spark):
    ss = summary(spark, SESSION_COLUMNS, [
        dict(device_id="a", threat_count=3, session_duration_seconds=300, event_burst_detected=True),
        dict(device_id="b", threat_count=3, session_duration_seconds=301, event_burst_detected=True),
        dict(device_id="c", threat_count=2, session_duration_seconds=100, event_burst_detected=False),
        dict(device_id="d", threat_count=11, session_duration_seconds=900, event_burst_detected=True),
        dict(device_id="e", threat_count=10, session_duration_seconds=900, event_burst_detected=True)])
    assert {r.device_id for r in D.attack_campaigns(ss).collect()} == {"a"}
    assert [r.threat_count for r in D.campaign_investigation(ss).collect()] == [11]


def test_insider_ratio_bounds(spark):
    ss = summary(spark, SESSION_COLUMNS, [
        dict(device_id="a", data_exfiltration_count=1, session_duration_seconds=179, threat_count=3, total_events=5),
        dict(device_id="b", data_exfiltration_count=1, session_duration_seconds=180, threat_count=3, total_events=5),
        dict(device_id="c", data_exfiltration_count=1, session_duration_seconds=10, threat_count=1, total_events=2),
        dict(device_id="d", data_exfiltration_count=0, session_duration_seconds=10, threat_count=2, total_events=2),
        dict(device_id="e", data_exfiltration_count=2, session_duration_seconds=0, threat_count=2, total_events=3)])
    got = {r.device_id: r.threat_ratio for r in D.insider_threats(ss).collect()}
    assert got == {"a": 60.0, "e": 66.67}


def test_incident_grades(spark):
    ss = summary(spark, SESSION_COLUMNS, [
        dict(device_id=str(n), threat_count=n, window_start=T0 - dt.timedelta(hours=1)) for n in range(0, 7)]
        + [dict(device_id="old", threat_count=9, window_start=T0 - dt.timedelta(hours=25)),
           dict(device_id="open", threat_count=9, window_start=T0, window_end=T0 + dt.timedelta(minutes=5))])
    got = {r.device_id: r.incident_severity for r in D.incident_reports(ss, AS_OF).collect()}
    assert got == {"1": "MEDIUM", "2": "MEDIUM", "3": "HIGH", "4": "HIGH", "5": "CRITICAL", "6": "CRITICAL"}


def test_sla_and_brute_force_bounds(spark):
    t = summary(spark, TUMBLING_COLUMNS, [
        dict(device_id="a", threat_count=100, window_duration_minutes=60),
        dict(device_id="b", threat_count=101, window_duration_minutes=60),
        dict(device_id="c", threat_count=500, window_duration_minutes=5),
        dict(device_id="d", threat_count=500, window_duration_minutes=60, customer_id="cust_other")])
    assert [(r.device_id, r.sla_status) for r in D.sla_violations(t, "c1").collect()] == [("b", "SLA VIOLATED")]
    sl = summary(spark, SLIDING_COLUMNS, [
        dict(device_id="a", failed_login_count=10), dict(device_id="b", failed_login_count=11),
        dict(device_id="c", failed_login_count=11, window_end=T0 - dt.timedelta(minutes=3)),
        dict(device_id="d", failed_login_count=11, window_end=T0 + dt.timedelta(minutes=1))])
    assert [r.device_id for r in D.brute_force_alerts(sl, AS_OF).collect()] == ["b"]


def test_escalation_cases(spark):
    def w(minute):
        return T0 - dt.timedelta(minutes=minute)
    sl = summary(spark, SLIDING_COLUMNS, [
        dict(device_id="a", threat_count=5, window_end=w(20)),          # first row never fires
        dict(device_id="b", threat_count=0, window_end=w(20)), dict(device_id="b", threat_count=1, window_end=w(10)),
        dict(device_id="c", threat_count=2, window_end=w(20)), dict(device_id="c", threat_count=3, window_end=w(10)),
        dict(device_id="d", threat_count=2, window_end=w(20)), dict(device_id="d", threat_count=4, window_end=w(10)),
        dict(device_id=None, threat_count=2, window_end=w(20)), dict(device_id=None, threat_count=4, window_end=w(10)),
        dict(device_id="e", threat_count=1, window_end=w(40)), dict(device_id="e", threat_count=9, window_end=w(10)),
    ])
    got = {(r.device_id, r.prev_threat_count, r.threat_increase) for r in D.escalating_threats(sl, "c1", AS_OF).collect()}
    assert got == {("b", 0, 1), ("d", 2, 2), (None, 2, 2)}


def test_device_risk_bound(spark):
    t = summary(spark, TUMBLING_COLUMNS, [
        dict(device_name="exact", threat_percentage=5.0, window_duration_minutes=15),
        dict(device_name="over", threat_percentage=5.5, window_duration_minutes=15),
        dict(device_name="over", threat_percentage=4.6, window_duration_minutes=15),
        dict(device_name=None, threat_percentage=50.0, window_duration_minutes=15)])
    got = {r.device_name: r.window_count for r in R.device_risk(t, AS_OF).collect()}
    assert got == {"over": 2, None: 1}


def test_compare_sizes_always_two_rows(spark):
    t = summary(spark, TUMBLING_COLUMNS, [dict(threat_count=4, window_duration_minutes=5),
                                          dict(threat_count=2, window_duration_minutes=5)])
    rows = {r.window_type: (r.avg_threats, r.max_threats) for r in R.compare_window_sizes(t, "c1", AS_OF).collect()}
    assert rows == {"5-min": (3.0, 4), "60-min": (None, None)}


def test_multi_window_alert_totals(spark):
    sl = summary(spark, SLIDING_COLUMNS, [dict(device_id="a", threat_count=11), dict(device_id="a", threat_count=11),
                                          dict(device_id="a", threat_count=10)])
    ss = summary(spark, SESSION_COLUMNS, [dict(device_id="a", threat_count=4, event_burst_detected=True),
                                          dict(device_id="a", threat_count=2, event_burst_detected=False)])
    got = {(r.device_id, r.alert_type): r.total_threats for r in D.multi_window_alerts(sl, ss, AS_OF).collect()}
    assert got == {("a", "IMMEDIATE"): 22, ("a", "CAMPAIGN"): 4}


@pytest.mark.parametrize("pct,alerts", [(10.0, False), (10.01, True)])
def test_percentage_alert_bound(spark, pct, alerts):
    sl = summary(spark, SLIDING_COLUMNS, [dict(threat_percentage=pct)])
    assert (D.threat_percentage_alerts(sl).count() == 1) == alerts


def test_panels_of_more_rows_than_they_show(spark):
    # 30 windows; shares and ends tie in threes, so customers, devices and ends settle the order.
    rows = [dict(device_id=f"d{i:02}", device_name=f"d{i:02}", threat_percentage=float(i // 3), threat_count=i % 4,
                 window_end=T0 - dt.timedelta(minutes=i // 6)) for i in range(30)]
    sl = summary(spark, SLIDING_COLUMNS, rows)
    levels = [r.device_name for r in D.current_threat_levels(sl, AS_OF).collect()]
    assert levels == [r["device_id"] for r in sorted(rows, key=lambda r: (-r["threat_percentage"], r["device_id"]))][:20]
    panel = [r.device_id for r in D.soc_dashboard(sl, "c1", AS_OF).collect()]
    assert panel == [r["device_id"] for r in sorted(rows, key=lambda r: (T0 - r["window_end"], -r["threat_count"], r["device_id"]))][:20]


def attack(spark, folder, n):
    """An events table made up for the test: ``n`` threats on one device within the last closed minutes."""
    make_events(spark, [{"customer_id": "c1", "device_id": "d1", "threat_detected": True, "timestamp": "2024-01-16T11:58:30Z"}] * n
                ).write.parquet(f"{folder}/endpoint_events.parquet")
    return str(folder)


def test_alerts_from_events_fire(spark, tmp_path):
    folder = attack(spark, tmp_path, 101)
    found = jobs.sla_violations_from_events(spark, folder, "c1").collect()
    assert [(r.device_id, r.threat_count, r.sla_status) for r in found] == [("d1", 101, "SLA VIOLATED")]
    alerts = {r.alert_type: r.total_threats for r in jobs.multi_window_alerts_from_events(spark, folder, AS_OF).collect()}
    assert alerts == {"IMMEDIATE": 202, "CAMPAIGN": 101}  # two of the sliding windows with the burst closed by noon


def test_estimated_devices_stay_within_the_error(spark):
    events = spark.range(60_000).selectExpr("timestamp'2024-01-16 10:00:00' AS event_time", "concat('d', id % 20000) AS device_id")
    row = R.approx_hourly_devices_monitored(events).first()
    assert row.events == 60_000 and abs(row.devices_estimate - 20_000) < 3 * 0.02 * 20_000
