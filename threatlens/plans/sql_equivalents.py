"""The analyst queries restated in portable SQL (DuckDB dialect).

They read the same tables, registered as views under their table names, and
state each result declaratively; the test-suite runs them next to the
DataFrame plans.  Times are handled as UTC wall-clock timestamps.  Each
constant is named for what it computes.
"""

from __future__ import annotations

# Event time: whole UTC seconds written yyyy-MM-ddTHH:mm:ssZ; anything else is null.
_EVENT_TIME = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
    "THEN try_strptime(\"timestamp\", '%Y-%m-%dT%H:%M:%SZ') END"
)
_EVENTS = f"ev AS (SELECT *, {_EVENT_TIME} AS event_time FROM endpoint_events)"
_ARRIVALS = "ev AS (SELECT *, timezone('UTC', kafka_timestamp) AS event_time FROM endpoint_events)"

# The 14 metrics after device_name, in table order.
_METRICS = """
  count(*)::BIGINT AS total_events,
  (count(*) FILTER (WHERE threat_detected))::BIGINT AS threat_count,
  (count(*) FILTER (WHERE threat_detected))::DOUBLE / count(*)::DOUBLE * 100.0 AS threat_percentage,
  (count(*) FILTER (WHERE severity = 'HIGH'))::BIGINT AS high_severity_count,
  (count(*) FILTER (WHERE severity = 'CRITICAL'))::BIGINT AS critical_severity_count,
  (count(*) FILTER (WHERE severity = 'MEDIUM'))::BIGINT AS medium_severity_count,
  (count(*) FILTER (WHERE severity = 'LOW'))::BIGINT AS low_severity_count,
  count(DISTINCT threat_type)::BIGINT AS unique_threat_types,
  (count(*) FILTER (WHERE result = 'blocked'))::BIGINT AS blocked_count,
  (count(*) FILTER (WHERE result = 'allowed'))::BIGINT AS allowed_count,
  (count(*) FILTER (WHERE event_type = 'failed_login'))::BIGINT AS failed_login_count,
  (count(*) FILTER (WHERE threat_type = 'malware'))::BIGINT AS malware_count,
  (count(*) FILTER (WHERE threat_type = 'data_exfiltration'))::BIGINT AS data_exfiltration_count"""


def _floor_us(expr: str, seconds: int) -> str:
    return f"make_timestamp(CAST(floor(epoch_us({expr}) / {seconds * 1_000_000}) AS BIGINT) * {seconds * 1_000_000})"


def _tumbling(minutes: int, source: str = _EVENTS) -> str:
    return f"""WITH {source},
w AS (SELECT *, {_floor_us('event_time', minutes * 60)} AS window_start FROM ev WHERE event_time IS NOT NULL)
SELECT customer_id, device_id, max(device_name) AS device_name, window_start,
       window_start + INTERVAL {minutes} MINUTE AS window_end, {_METRICS},
       {minutes}::INTEGER AS window_duration_minutes
FROM w GROUP BY customer_id, device_id, window_start"""


def _sliding(source: str = _EVENTS) -> str:
    return f"""WITH {source},
w AS (SELECT *, {_floor_us('event_time', 60)} - to_minutes(CAST(r.i AS BIGINT)) AS window_start
      FROM ev CROSS JOIN range(5) r(i) WHERE event_time IS NOT NULL)
SELECT customer_id, device_id, max(device_name) AS device_name, window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, {_METRICS},
       5::INTEGER AS window_duration_minutes, 1::INTEGER AS slide_interval_minutes
FROM w GROUP BY customer_id, device_id, window_start"""


def _cumulative(source: str = _EVENTS) -> str:
    return f"""WITH {source},
w AS (SELECT *, {_floor_us('event_time', 3600)} AS window_start,
             {_floor_us('event_time', 3600)} + to_minutes(CAST(5 * r.k AS BIGINT)) AS window_end
      FROM ev CROSS JOIN range(1, 13) r(k) WHERE event_time IS NOT NULL)
SELECT customer_id, device_id, max(device_name) AS device_name, window_start, window_end, {_METRICS},
       CAST(epoch(window_end) - epoch(window_start) AS BIGINT) AS session_duration_seconds,
       (count(*) FILTER (WHERE threat_detected)) >= 3 AS event_burst_detected
FROM w WHERE event_time < window_end GROUP BY customer_id, device_id, window_start, window_end"""


TUMBLING_SUMMARY_5MIN = _tumbling(5)
TUMBLING_SUMMARIES_ALL_SIZES = "\nUNION ALL\n".join(f"SELECT * FROM ({_tumbling(n)})" for n in (5, 15, 30, 60))
SLIDING_SUMMARY_5MIN = _sliding()
CUMULATIVE_HOURLY_SUMMARY = _cumulative()
ARRIVAL_TIME_TUMBLING_SUMMARY = _tumbling(5, _ARRIVALS)
ARRIVAL_TIME_SLIDING_SUMMARY = _sliding(_ARRIVALS)
ARRIVAL_TIME_CUMULATIVE_SUMMARY = _cumulative(_ARRIVALS)

# Inactivity sessions: a new session where the gap to the previous event exceeds 300 s
# (compared in microseconds, so sub-second arrival times split exactly).
def _sessions(source: str = _EVENTS) -> str:
    return f"""{source},
f AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY customer_id, device_id ORDER BY event_time) IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY customer_id, device_id
                                                                                  ORDER BY event_time)) > 300000000
                     THEN 1 ELSE 0 END AS is_new
      FROM ev WHERE event_time IS NOT NULL),
g AS (SELECT *, sum(is_new) OVER (PARTITION BY customer_id, device_id ORDER BY event_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
sessions AS (
  SELECT customer_id, device_id, max(device_name) AS device_name, min(event_time) AS window_start,
         max(event_time) + INTERVAL 300 SECOND AS window_end, {_METRICS},
         CAST(floor((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000) AS BIGINT)
           AS session_duration_seconds,
         (count(*) FILTER (WHERE threat_detected)) >= 3 AS event_burst_detected
  FROM g GROUP BY customer_id, device_id, sid)"""


_SESSIONS = _sessions()

GAP_SESSION_SUMMARY = f"WITH {_SESSIONS} SELECT * FROM sessions"
ARRIVAL_TIME_GAP_SESSION_SUMMARY = f"WITH {_sessions(_ARRIVALS)} SELECT * FROM sessions"

_RATIO = "floor((threat_count * 20000 + total_events) / (2 * total_events)) / 100.0"

INSIDER_THREATS_FROM_SESSIONS = f"""WITH {_SESSIONS}
SELECT customer_id, device_id, device_name, window_start AS session_start, window_end AS session_end,
       session_duration_seconds, total_events, threat_count, data_exfiltration_count,
       {_RATIO}::DOUBLE AS threat_ratio
FROM sessions
WHERE data_exfiltration_count > 0 AND session_duration_seconds < 180 AND {_RATIO} > 50"""

ATTACK_CAMPAIGNS_FROM_SESSIONS = f"""WITH {_SESSIONS}
SELECT customer_id, device_id, device_name, window_start AS campaign_start, window_end AS campaign_end,
       session_duration_seconds, threat_count, unique_threat_types, malware_count, data_exfiltration_count,
       event_burst_detected
FROM sessions WHERE threat_count >= 3 AND session_duration_seconds <= 300"""

INCIDENT_REPORTS_FROM_SESSIONS = f"""WITH {_SESSIONS}
SELECT customer_id, device_id, device_name, window_start AS incident_start, window_end AS incident_end,
       session_duration_seconds AS incident_duration, threat_count AS threats_in_incident,
       critical_severity_count, high_severity_count, unique_threat_types,
       CASE WHEN threat_count >= 5 THEN 'CRITICAL' WHEN threat_count >= 3 THEN 'HIGH' ELSE 'MEDIUM' END
         AS incident_severity
FROM sessions
WHERE threat_count > 0 AND window_start >= TIMESTAMP '2026-03-27 12:00:00'
  AND window_end <= TIMESTAMP '2026-03-28 12:00:00'"""

CAMPAIGN_INVESTIGATION_FROM_SESSIONS = f"""WITH {_SESSIONS}
SELECT customer_id, device_id, device_name, window_start, window_end, session_duration_seconds,
       total_events, threat_count, event_burst_detected, unique_threat_types
FROM sessions WHERE threat_count > 10"""

INCIDENT_TIMELINE = f"""WITH {_SESSIONS},
burst AS (SELECT customer_id, device_id, window_start, window_end FROM sessions WHERE threat_count >= 3)
SELECT b.customer_id, b.device_id, b.window_start AS session_start, b.window_end AS session_end,
       CAST(row_number() OVER (PARTITION BY b.customer_id, b.device_id, b.window_start
                               ORDER BY e.event_time, e.event_id NULLS LAST, e.kafka_partition NULLS LAST,
                                        e.kafka_offset NULLS LAST) AS INTEGER) AS seq,
       e.event_id, e.event_time, e.event_type, e.severity, e.threat_detected, e.threat_type, e.result,
       e.kafka_partition, e.kafka_offset
FROM burst b JOIN ev e
  ON e.customer_id IS NOT DISTINCT FROM b.customer_id AND e.device_id IS NOT DISTINCT FROM b.device_id
 AND e.event_time >= b.window_start AND e.event_time < b.window_end"""

# Stored summaries, with their instants as UTC wall-clock timestamps.
_T = ("t AS (SELECT * REPLACE (timezone('UTC', window_start) AS window_start, "
      "timezone('UTC', window_end) AS window_end) FROM tumbling_summaries)")
_SL = ("sl AS (SELECT * REPLACE (timezone('UTC', window_start) AS window_start, "
       "timezone('UTC', window_end) AS window_end) FROM sliding_summaries)")
_SS = ("ss AS (SELECT * REPLACE (timezone('UTC', window_start) AS window_start, "
       "timezone('UTC', window_end) AS window_end) FROM session_summaries)")
_AS_OF = "TIMESTAMP '2026-03-28 12:00:00'"


def _device_risk(source: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT device_name, count(*)::BIGINT AS window_count, avg(threat_percentage) AS avg_threat_rate,
       max(threat_count)::BIGINT AS max_threats_in_window,
       sum(critical_severity_count)::BIGINT AS total_critical_threats,
       sum(data_exfiltration_count)::BIGINT AS data_exfil_attempts
FROM {source}
WHERE window_duration_minutes = 15 AND window_end <= {_AS_OF}
  AND window_start >= {_AS_OF} - INTERVAL 24 HOUR
GROUP BY device_name HAVING avg(threat_percentage) > 5.0"""


def _hourly_compliance(source: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT date_trunc('hour', window_start) AS report_hour, count(DISTINCT device_id)::BIGINT AS devices_monitored,
       sum(total_events)::BIGINT AS total_events, sum(threat_count)::BIGINT AS total_threats,
       avg(threat_percentage) AS avg_threat_percentage, sum(critical_severity_count)::BIGINT AS critical_threats,
       sum(blocked_count)::BIGINT AS threats_blocked
FROM {source}
WHERE window_duration_minutes = 60 AND window_end <= {_AS_OF}
  AND window_start >= TIMESTAMP '2026-03-21 00:00:00'
GROUP BY 1"""


def _daily_trend(source: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT date_trunc('day', window_start)::TIMESTAMP AS day, count(*)::BIGINT AS windows,
       avg(threat_percentage) AS avg_threat_rate, sum(malware_count)::BIGINT AS malware_detections,
       sum(data_exfiltration_count)::BIGINT AS data_exfil_attempts,
       sum(failed_login_count)::BIGINT AS failed_logins
FROM {source}
WHERE window_duration_minutes = 60 AND window_end <= {_AS_OF}
  AND window_start >= TIMESTAMP '2026-02-26 00:00:00'
GROUP BY 1"""


def _weekly_profile(source: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT CAST(window_start AS DATE) AS date, hour(window_start)::INTEGER AS hour,
       avg(threat_count::DOUBLE) AS avg_threats_per_5min, max(threat_count)::BIGINT AS peak_threats_per_5min
FROM {source}
WHERE window_duration_minutes = 5 AND customer_id = 'cust_00001' AND window_end <= {_AS_OF}
  AND window_start >= TIMESTAMP '2026-03-21 00:00:00'
GROUP BY 1, 2"""


def _compare_sizes(source: str, cte: str) -> str:
    parts = []
    for n in (5, 60):
        parts.append(f"""SELECT '{n}-min' AS window_type, avg(threat_count::DOUBLE) AS avg_threats,
       max(threat_count)::BIGINT AS max_threats
FROM {source}
WHERE window_duration_minutes = {n} AND customer_id = 'cust_00001' AND window_end <= {_AS_OF}
  AND window_start >= {_AS_OF} - INTERVAL 24 HOUR""")
    return f"WITH {cte}\n" + "\nUNION ALL\n".join(parts)


def _sla(source: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT device_id, device_name, window_start, threat_count, 'SLA VIOLATED' AS sla_status
FROM {source} WHERE window_duration_minutes = 60 AND customer_id = 'cust_00001' AND threat_count > 100"""


def _current_levels(source: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT device_name, threat_count, threat_percentage, critical_severity_count, high_severity_count,
       window_start, window_end
FROM {source}
WHERE window_end <= {_AS_OF} AND window_end >= {_AS_OF} - INTERVAL 10 MINUTE
ORDER BY threat_percentage DESC, customer_id NULLS LAST, device_id NULLS LAST, window_end
LIMIT 20"""


def _multi_alerts(sliding: str, sessions: str, cte: str) -> str:
    return f"""WITH {cte}
SELECT device_id, alert_type, sum(threat_count)::BIGINT AS total_threats FROM (
  SELECT device_id, 'IMMEDIATE' AS alert_type, threat_count FROM {sliding}
  WHERE threat_count > 10 AND window_end <= {_AS_OF} AND window_end >= {_AS_OF} - INTERVAL 2 MINUTE
  UNION ALL
  SELECT device_id, 'CAMPAIGN' AS alert_type, threat_count FROM {sessions}
  WHERE event_burst_detected AND window_end <= {_AS_OF} AND window_end >= {_AS_OF} - INTERVAL 10 MINUTE)
GROUP BY device_id, alert_type"""


DEVICE_RISK = _device_risk("t", _T)
HOURLY_COMPLIANCE = _hourly_compliance("t", _T)
DAILY_THREAT_TREND = _daily_trend("t", _T)
WEEKLY_THREAT_PROFILE = _weekly_profile("t", _T)
COMPARE_WINDOW_SIZES = _compare_sizes("t", _T)
SLA_VIOLATIONS = _sla("t", _T)
CURRENT_THREAT_LEVELS = _current_levels("sl", _SL)
MULTI_WINDOW_ALERTS = _multi_alerts("sl", "ss", f"{_SL}, {_SS}")

_T15 = f"t AS (SELECT * FROM ({_tumbling(15)}))"
_T60 = f"t AS (SELECT * FROM ({_tumbling(60)}))"
_T5 = f"t AS (SELECT * FROM ({_tumbling(5)}))"
_T5_60 = f"t AS (SELECT * FROM ({_tumbling(5)}) UNION ALL SELECT * FROM ({_tumbling(60)}))"
DEVICE_RISK_FROM_EVENTS = _device_risk("t", _T15)
HOURLY_COMPLIANCE_FROM_EVENTS = _hourly_compliance("t", _T60)
DAILY_THREAT_TREND_FROM_EVENTS = _daily_trend("t", _T60)
WEEKLY_THREAT_PROFILE_FROM_EVENTS = _weekly_profile("t", _T5)
COMPARE_WINDOW_SIZES_FROM_EVENTS = _compare_sizes("t", _T5_60)
SLA_VIOLATIONS_FROM_EVENTS = _sla("t", _T60)
CURRENT_THREAT_LEVELS_FROM_EVENTS = _current_levels("sl", f"sl AS (SELECT * FROM ({_sliding()}))")
MULTI_WINDOW_ALERTS_FROM_EVENTS = _multi_alerts(
    "sl", "ss", f"sl AS (SELECT * FROM ({_sliding()})), ss AS (SELECT * FROM ({_cumulative()}))")

CUSTOMER_HOURLY_REPORT = f"""WITH {_T}
SELECT customer_id, device_id, window_start, threat_count, critical_severity_count, blocked_count
FROM t WHERE window_duration_minutes = 60 AND customer_id = 'cust_00001' AND window_end <= {_AS_OF}
  AND window_start >= TIMESTAMP '2026-03-28 00:00:00'"""

BRUTE_FORCE_ALERTS = f"""WITH {_SL}
SELECT customer_id, device_id, device_name, window_start, window_end, failed_login_count, threat_percentage
FROM sl WHERE failed_login_count > 10 AND window_end <= {_AS_OF} AND window_end >= {_AS_OF} - INTERVAL 2 MINUTE"""

SOC_DASHBOARD = f"""WITH {_SL}
SELECT device_id, device_name, window_end, threat_count, critical_severity_count, malware_count,
       data_exfiltration_count
FROM sl WHERE customer_id = 'cust_00001' AND window_end <= {_AS_OF} AND window_end >= {_AS_OF} - INTERVAL 10 MINUTE
ORDER BY window_end DESC, threat_count DESC, device_id NULLS LAST LIMIT 20"""

CAMPAIGN_INVESTIGATION = f"""WITH {_SS}
SELECT device_name, window_start, window_end, session_duration_seconds, total_events, threat_count,
       event_burst_detected, unique_threat_types
FROM ss WHERE threat_count > 10 AND event_burst_detected"""

ATTACK_CAMPAIGNS = f"""WITH {_SS}
SELECT customer_id, device_id, device_name, window_start AS campaign_start, window_end AS campaign_end,
       session_duration_seconds, threat_count, unique_threat_types, malware_count, data_exfiltration_count,
       event_burst_detected
FROM ss WHERE threat_count >= 3 AND session_duration_seconds <= 300 AND event_burst_detected"""

INSIDER_THREATS = f"""WITH {_SS}
SELECT customer_id, device_id, device_name, window_start AS session_start, window_end AS session_end,
       session_duration_seconds, total_events, threat_count, data_exfiltration_count,
       {_RATIO}::DOUBLE AS threat_ratio
FROM ss WHERE data_exfiltration_count > 0 AND session_duration_seconds < 180 AND total_events > 0
  AND {_RATIO} > 50"""

INCIDENT_REPORTS = f"""WITH {_SS}
SELECT customer_id, device_id, device_name, window_start AS incident_start, window_end AS incident_end,
       session_duration_seconds AS incident_duration, threat_count AS threats_in_incident,
       critical_severity_count, high_severity_count, unique_threat_types,
       CASE WHEN threat_count >= 5 THEN 'CRITICAL' WHEN threat_count >= 3 THEN 'HIGH' ELSE 'MEDIUM' END
         AS incident_severity
FROM ss WHERE threat_count > 0 AND window_end <= {_AS_OF} AND window_start >= {_AS_OF} - INTERVAL 24 HOUR"""

_PREV_ORDER = "ORDER BY window_end, threat_count, total_events"

ESCALATING_THREATS = f"""WITH {_SL},
k AS (SELECT *, lag(threat_count) OVER (PARTITION BY device_id {_PREV_ORDER}) AS prev_threat_count
      FROM sl WHERE customer_id = 'cust_00001' AND window_end <= {_AS_OF}
        AND window_end >= {_AS_OF} - INTERVAL 30 MINUTE)
SELECT device_id, window_end, threat_count, prev_threat_count, threat_count - prev_threat_count AS threat_increase
FROM k WHERE prev_threat_count IS NOT NULL AND threat_count > 1.5 * prev_threat_count"""

ESCALATING_THREATS_FROM_EVENTS = f"""WITH sl AS (SELECT * FROM ({_sliding()}) WHERE customer_id = 'cust_00001'),
k AS (SELECT *, lag(threat_count) OVER (PARTITION BY device_id {_PREV_ORDER}) AS prev_threat_count FROM sl)
SELECT device_id, window_end, threat_count, prev_threat_count, threat_count - prev_threat_count AS threat_increase
FROM k WHERE prev_threat_count IS NOT NULL AND threat_count > 1.5 * prev_threat_count"""

THREAT_COUNT_CHANGE = f"""WITH {_SL},
k AS (SELECT *, lag(threat_count) OVER (PARTITION BY device_id
                                        ORDER BY window_end, threat_count, total_events, customer_id NULLS FIRST)
                  AS prev_threat_count FROM sl)
SELECT customer_id, device_id, window_end, threat_count, prev_threat_count,
       threat_count - prev_threat_count AS threat_increase FROM k"""

THREAT_RATE_TREND = f"""WITH {_SL},
k AS (SELECT *, threat_count::DOUBLE / window_duration_minutes AS threats_per_minute FROM sl),
p AS (SELECT *, lag(threats_per_minute) OVER (PARTITION BY customer_id, device_id {_PREV_ORDER})
                  AS prev_threats_per_minute FROM k)
SELECT customer_id, device_id, window_end, threats_per_minute, prev_threats_per_minute,
       CASE WHEN prev_threats_per_minute IS NULL THEN NULL
            WHEN threats_per_minute > prev_threats_per_minute THEN 'rising'
            WHEN threats_per_minute < prev_threats_per_minute THEN 'falling' ELSE 'steady' END AS trend
FROM p"""

def _spikes(source: str, cte: str) -> str:
    return f"""WITH {cte},
k AS (SELECT *,
        avg(threat_count::DOUBLE) OVER (PARTITION BY customer_id, device_id {_PREV_ORDER}
                                        ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS trailing_mean,
        stddev_samp(threat_count::DOUBLE) OVER (PARTITION BY customer_id, device_id {_PREV_ORDER}
                                                ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS trailing_stddev
      FROM {source} WHERE window_duration_minutes = 5)
SELECT customer_id, device_id, window_start, window_end, threat_count, trailing_mean, trailing_stddev
FROM k WHERE trailing_stddev IS NOT NULL AND threat_count > trailing_mean + 3 * trailing_stddev"""


THREAT_SPIKES = _spikes("t", _T)
THREAT_SPIKES_FROM_EVENTS = _spikes("t", _T5)

THREAT_PERCENTAGE_ALERTS = f"""WITH {_SL}
SELECT customer_id, device_id, device_name, window_start, window_end, threat_count, threat_percentage
FROM sl WHERE threat_percentage > 10.0"""

CUSTOMER_PERIOD_ROLLUP = f"""WITH {_T},
p AS (SELECT t.*, x.period, CAST(date_trunc(x.period, window_start) AS DATE) AS period_start
      FROM t CROSS JOIN (VALUES ('day'), ('week'), ('month')) x(period) WHERE window_duration_minutes = 60)
SELECT customer_id, period, period_start, count(*)::BIGINT AS windows, count(DISTINCT device_id)::BIGINT AS devices,
       sum(total_events)::BIGINT AS total_events, sum(threat_count)::BIGINT AS threat_count,
       sum(critical_severity_count)::BIGINT AS critical_severity_count, sum(blocked_count)::BIGINT AS blocked_count,
       sum(threat_count)::DOUBLE / sum(total_events)::DOUBLE * 100.0 AS threat_percentage
FROM p GROUP BY customer_id, period, period_start"""

CUSTOMER_PERIOD_ROLLUP_FROM_EVENTS = f"""WITH {_EVENTS},
p AS (SELECT ev.*, x.period, CAST(date_trunc(x.period, event_time) AS DATE) AS period_start
      FROM ev CROSS JOIN (VALUES ('day'), ('week'), ('month')) x(period) WHERE event_time IS NOT NULL)
SELECT customer_id, period, period_start, count(DISTINCT device_id)::BIGINT AS devices,
       count(*)::BIGINT AS total_events, (count(*) FILTER (WHERE threat_detected))::BIGINT AS threat_count,
       (count(*) FILTER (WHERE threat_detected))::DOUBLE / count(*)::DOUBLE * 100.0 AS threat_percentage,
       (count(*) FILTER (WHERE severity = 'CRITICAL'))::BIGINT AS critical_severity_count,
       (count(*) FILTER (WHERE result = 'blocked'))::BIGINT AS blocked_count,
       count(DISTINCT threat_type)::BIGINT AS unique_threat_types
FROM p GROUP BY customer_id, period, period_start"""

ATTACK_INDICATORS_BY_LABELS = f"""WITH {_EVENTS},
w AS (SELECT *, {_floor_us('event_time', 3600)} AS window_start FROM ev WHERE event_time IS NOT NULL)
SELECT customer_id, device_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
       (count(*) FILTER (WHERE event_type IN ('failed_login')))::BIGINT AS failed_login_count,
       (count(*) FILTER (WHERE threat_type IN ('malware', 'malware_execution')))::BIGINT AS malware_count,
       (count(*) FILTER (WHERE threat_type IN ('data_exfiltration')))::BIGINT AS data_exfiltration_count
FROM w GROUP BY customer_id, device_id, window_start"""

_ALL_SUMMARY_TAIL = ("customer_id, device_id, device_name, window_start, window_end, total_events, threat_count, "
                     "threat_percentage, high_severity_count, critical_severity_count, medium_severity_count, "
                     "low_severity_count, unique_threat_types, blocked_count, allowed_count, failed_login_count, "
                     "malware_count, data_exfiltration_count")
ALL_SUMMARIES_VIEW = f"""WITH {_T}, {_SL}, {_SS}
SELECT 'tumbling_' || window_duration_minutes || 'min' AS summary_type, {_ALL_SUMMARY_TAIL},
       window_duration_minutes, NULL::INTEGER AS slide_interval_minutes, NULL::BIGINT AS session_duration_seconds,
       NULL::BOOLEAN AS event_burst_detected FROM t
UNION ALL
SELECT 'sliding_5min', {_ALL_SUMMARY_TAIL}, window_duration_minutes, slide_interval_minutes, NULL, NULL FROM sl
UNION ALL
SELECT 'session_5min_gap', {_ALL_SUMMARY_TAIL}, NULL, NULL, session_duration_seconds, event_burst_detected FROM ss"""

RAW_EVENTS_AS_OF = """SELECT * FROM endpoint_events WHERE processing_timestamp <= TIMESTAMPTZ '2026-03-15 00:00:00+00'"""

RAW_EVENTS_FOR_CUSTOMER_DAYS = f"""WITH {_EVENTS}
SELECT * EXCLUDE (event_time) FROM ev
WHERE customer_id = 'cust_00001' AND event_time >= TIMESTAMP '2026-03-10 00:00:00'
  AND event_time < TIMESTAMP '2026-03-13 00:00:00'"""

UNPARSEABLE_EVENT_TIMES = f"""WITH {_EVENTS}
SELECT kafka_partition, kafka_offset, customer_id, device_id, "timestamp",
       CASE WHEN "timestamp" IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM ev WHERE event_time IS NULL"""

BACKFILL_RAW_EVENTS_PLAIN = f"""WITH {_EVENTS}
SELECT * EXCLUDE (kafka_timestamp, kafka_partition, kafka_offset, processing_timestamp, event_time),
       event_time, timezone('UTC', processing_timestamp) AS processing_time,
       year(event_time)::INTEGER AS event_year, month(event_time)::INTEGER AS event_month,
       day(event_time)::INTEGER AS event_day, hour(event_time)::INTEGER AS event_hour
FROM ev"""

# Wire records decoded into event fields: JSON objects only, strings as text,
# numbers as their text, threat_detected only when a JSON boolean.
_STRING_FIELDS = ["event_id", "customer_id", "tenant_id", "device_id", "device_name", "device_type", "event_type",
                  "event_category", "severity", "timestamp", "user", "process_name", "file_path", "action",
                  "result", "ip_address", "os", "os_version"]
_TAIL_FIELDS = ["threat_type", "ingestion_timestamp", "source", "version"]


def _decoded(columns: str) -> str:
    strings = ",\n       ".join(f"j->>'$.{f}' AS \"{f}\"" for f in _STRING_FIELDS)
    tail = ",\n       ".join(f"j->>'$.{f}' AS \"{f}\"" for f in _TAIL_FIELDS)
    return f"""e AS (SELECT *, decode(value) AS txt FROM event_envelopes),
o AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                     THEN txt::JSON END AS j FROM e),
d AS (SELECT {strings},
       CASE WHEN json_type(j, '$.threat_detected') = 'BOOLEAN' THEN (j->>'$.threat_detected')::BOOLEAN END
         AS threat_detected,
       {tail}, {columns} FROM o)"""


_LINEAGE = 'timezone(\'UTC\', "timestamp") AS kafka_timestamp, "partition" AS kafka_partition, "offset" AS kafka_offset'

LAND_RAW_EVENTS_WITH_LINEAGE = f"""WITH {_decoded(_LINEAGE)},
t AS (SELECT *, {_EVENT_TIME} AS event_timestamp FROM d)
SELECT * EXCLUDE (event_timestamp), event_timestamp,
       year(event_timestamp)::INTEGER AS event_year, month(event_timestamp)::INTEGER AS event_month,
       day(event_timestamp)::INTEGER AS event_day, hour(event_timestamp)::INTEGER AS event_hour
FROM t"""

LAND_RAW_EVENTS_PLAIN = f"""WITH {_decoded("j IS NOT NULL AS is_object")},
t AS (SELECT *, {_EVENT_TIME} AS event_time FROM d WHERE is_object)
SELECT * EXCLUDE (is_object, event_time), event_time,
       year(event_time)::INTEGER AS event_year, month(event_time)::INTEGER AS event_month,
       day(event_time)::INTEGER AS event_day, hour(event_time)::INTEGER AS event_hour
FROM t"""

QUARANTINE_UNPARSEABLE_PAYLOADS = """WITH e AS (SELECT *, decode(value) AS txt FROM event_envelopes)
SELECT topic, "partition", "offset", "timestamp", "key", value,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN txt = '' OR NOT json_valid(txt) THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM e WHERE value IS NULL OR txt = '' OR NOT json_valid(txt) OR json_type(txt::JSON) <> 'OBJECT'"""

# Neighbouring landed offsets show the gaps; repeated offsets form runs where offset less row number stays the same.
LOST_AND_REPEATED_OFFSETS = """WITH landed AS (
  SELECT kafka_partition, kafka_offset, count(*) AS n FROM endpoint_events GROUP BY 1, 2),
near AS (SELECT *, lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS previous FROM landed),
again AS (SELECT *, kafka_offset - row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS run
          FROM landed WHERE n > 1)
SELECT kafka_partition, 'missing' AS finding, previous + 1 AS first_offset, kafka_offset - 1 AS last_offset, 0::BIGINT AS extra_rows
FROM near WHERE kafka_offset > previous + 1
UNION ALL
SELECT kafka_partition, 'repeated', min(kafka_offset), max(kafka_offset), sum(n - 1)::BIGINT FROM again GROUP BY kafka_partition, run"""

_COUNT_COLUMNS = ["total_events", "threat_count", "high_severity_count", "critical_severity_count", "medium_severity_count",
                  "low_severity_count", "unique_threat_types", "blocked_count", "allowed_count", "failed_login_count",
                  "malware_count", "data_exfiltration_count"]
_WINDOW_KEYS = ["customer_id", "device_id", "window_start", "window_end", "window_duration_minutes"]

STORED_SUMMARIES_AGAINST_EVENTS = f"""WITH expected AS ({TUMBLING_SUMMARIES_ALL_SIZES}),
stored AS (SELECT * REPLACE (timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end) FROM tumbling_summaries),
both_sides AS (
  SELECT {", ".join(f"coalesce(s.{k}, e.{k}) AS {k}" for k in _WINDOW_KEYS)},
         s.total_events IS NOT NULL AS is_stored, e.total_events IS NOT NULL AS is_expected,
         {" OR ".join(f"s.{c} IS DISTINCT FROM e.{c}" for c in _COUNT_COLUMNS)} AS differs,
         coalesce(e.total_events, 0) AS expected_events, coalesce(e.threat_count, 0) AS expected_threats
  FROM stored s FULL JOIN expected e ON {" AND ".join(f"s.{k} IS NOT DISTINCT FROM e.{k}" for k in _WINDOW_KEYS)})
SELECT * FROM (
  SELECT {", ".join(_WINDOW_KEYS)},
         CASE WHEN NOT bool_or(is_stored) THEN 'missing' WHEN NOT bool_or(is_expected) THEN 'unfounded'
              WHEN bool_or(differs) THEN 'wrong' WHEN count(*) > 1 THEN 'repeated' END AS finding,
         count(*) FILTER (WHERE is_stored) AS stored_rows, max(expected_events) AS expected_events, max(expected_threats) AS expected_threats
  FROM both_sides GROUP BY ALL) WHERE finding IS NOT NULL"""

# A count x stands out from n earlier ones with sum s and sum of squares q if (n x - s)^2 (n - 1) > 9 n (n q - s^2) and n x > s.
THREAT_HUNT_EVIDENCE = f"""WITH windows AS ({TUMBLING_SUMMARY_5MIN}),
compared AS (
  SELECT *, count(*) OVER t AS n, sum(threat_count) OVER t AS s, sum(threat_count * threat_count) OVER t AS q FROM windows
  WINDOW t AS (PARTITION BY customer_id, device_id ORDER BY window_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
found AS (SELECT * FROM compared WHERE n >= 2 AND n * threat_count > s
          AND (n * threat_count - s) * (n * threat_count - s) * (n - 1) > 9 * n * (n * q - s * s)),
{_EVENTS}
SELECT f.customer_id, f.device_id, f.window_start, f.window_end, f.threat_count, f.s::DOUBLE / f.n AS trailing_mean,
       e.event_id, e.event_time, e.event_type, e.severity, e.threat_type, e."user", e.process_name, e.file_path, e.action, e.result,
       e.ip_address, e.kafka_partition, e.kafka_offset
FROM found f JOIN ev e ON f.customer_id IS NOT DISTINCT FROM e.customer_id AND f.device_id IS NOT DISTINCT FROM e.device_id
 AND e.event_time >= f.window_start AND e.event_time < f.window_end
WHERE e.threat_detected"""

TRAILING_FLEET_COVERAGE = f"""WITH {_EVENTS},
seen AS (SELECT customer_id, device_id, event_time::DATE AS d FROM ev WHERE event_time IS NOT NULL),
days AS (SELECT customer_id, d, count(*) AS total_events FROM seen GROUP BY ALL)
SELECT days.customer_id, days.d AS report_date, max(total_events) AS total_events,
       (count(DISTINCT device_id) FILTER (WHERE seen.d = days.d))::DOUBLE AS devices_1d,
       (count(DISTINCT device_id) FILTER (WHERE seen.d > days.d - 7))::DOUBLE AS devices_7d,
       count(DISTINCT device_id)::DOUBLE AS devices_28d
FROM days JOIN seen ON seen.customer_id IS NOT DISTINCT FROM days.customer_id AND seen.d BETWEEN days.d - 27 AND days.d
GROUP BY days.customer_id, days.d"""

_FIELDS = """event_id, customer_id, tenant_id, device_id, device_name, device_type, event_type, event_category, severity, "timestamp", "user",
process_name, file_path, action, result, ip_address, os, os_version, threat_detected, threat_type, ingestion_timestamp, source, version"""

EVENTS_WITHOUT_RESENDS = f"""SELECT {_FIELDS}, min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival,
       count(DISTINCT (kafka_partition, kafka_offset)) AS deliveries, count(*) AS landed_rows
FROM endpoint_events WHERE coalesce({_FIELDS.replace("threat_detected", "threat_detected::VARCHAR")}) IS NOT NULL GROUP BY {_FIELDS}"""

_HOURLY = {"devices": "count(DISTINCT device_id)", "events": "count(*)", "threats": "count(*)", "critical": "count(*)", "blocked": "count(*)"}
_HOURLY_ONLY = {"threats": "threat_detected", "critical": "severity = 'CRITICAL'", "blocked": "result = 'blocked'"}

RESTATED_COMPLIANCE_HOURS = f"""WITH {_EVENTS},
hours AS (SELECT *, date_trunc('hour', event_time) AS report_hour, timezone('UTC', processing_timestamp) <= TIMESTAMP '2026-03-15' AS reported
          FROM ev WHERE event_time < TIMESTAMP '2026-03-15')
SELECT customer_id, report_hour, {", ".join(
    f"{count} FILTER (WHERE {only} AND {state}) AS {name}_{figure}" for figure, count in _HOURLY.items()
    for only in [_HOURLY_ONLY.get(figure, "true")] for name, state in (("reported", "reported"), ("current", "true")))}
FROM hours GROUP BY customer_id, report_hour HAVING NOT bool_and(reported)"""

DEVICE_INVENTORY = f"""WITH {_EVENTS},
seen AS (SELECT *, (event_time, kafka_timestamp, kafka_partition, kafka_offset) AS place,
                epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY customer_id, device_id ORDER BY event_time)) AS silence
         FROM ev WHERE event_time IS NOT NULL AND device_id IS NOT NULL)
SELECT customer_id, device_id, max_by(device_name, place) FILTER (WHERE device_name IS NOT NULL) AS device_name,
       max_by(device_type, place) FILTER (WHERE device_type IS NOT NULL) AS device_type,
       max_by(os, place) FILTER (WHERE os IS NOT NULL AND os_version IS NOT NULL) AS os,
       max_by(os_version, place) FILTER (WHERE os IS NOT NULL AND os_version IS NOT NULL) AS os_version,
       max_by("user", place) FILTER (WHERE "user" IS NOT NULL) AS last_user, min(event_time) AS first_seen, max(event_time) AS last_seen,
       coalesce(max(silence), 0)::BIGINT AS longest_silence_seconds, count(*) AS total_events,
       count(*) FILTER (WHERE threat_detected) AS threat_count
FROM seen GROUP BY customer_id, device_id"""
