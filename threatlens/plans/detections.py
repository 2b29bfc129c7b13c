"""Detections over stored or freshly computed summaries.

Each function takes summary frames (as the summary jobs write them) and returns
the alert rows.  Time-bounded detections take ``as_of`` and only consider closed
windows (``window_end <= as_of``), so history can be replayed.  Stored rows are
taken as they are: repeated rows count each time and text matches are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.metrics import is_outlier
from threatlens.functions.schema import GROUP_KEYS
from threatlens.operators.relational import scope_windows, top_windows
from threatlens.operators.sequence import day_bucket, null_safe_join, over_preceding, previous_value
from threatlens.operators.windows import MICROS, session_slots, time_slot, timed_events


# After the column that a report sorts by, so that many equal values spread over sort ranges and the order is fixed.
TIES = ("customer_id", "device_id", "window_end")


def current_threat_levels(sliding: DataFrame, as_of, lookback_minutes: int = 10, k: int = 20) -> DataFrame:
    """The ``k`` windows with the highest threat share among those closed in the last minutes."""
    recent = scope_windows(sliding, as_of, lookback_minutes)
    top = top_windows(recent, [F.col("threat_percentage").desc_nulls_last(),
                               F.col("customer_id").asc_nulls_last(), F.col("device_id").asc_nulls_last(),
                               F.col("window_end").asc_nulls_last()], k)
    return top.select("device_name", "threat_count", "threat_percentage", "critical_severity_count",
                      "high_severity_count", "window_start", "window_end")


def campaign_investigation(sessions: DataFrame, min_threats: int = 10, with_keys: bool = False) -> DataFrame:
    """Burst windows with more than ``min_threats`` threats, longest first."""
    rows = sessions.where((F.col("threat_count") > F.lit(min_threats)) & F.col("event_burst_detected"))
    cols = (GROUP_KEYS if with_keys else []) + [
        "device_name", "window_start", "window_end", "session_duration_seconds", "total_events",
        "threat_count", "event_burst_detected", "unique_threat_types"]
    return rows.orderBy(F.col("session_duration_seconds").desc(), *TIES).select(*cols)


def sla_violations(hourly: DataFrame, customer_id: str, max_threats: int = 100) -> DataFrame:
    """Hourly windows of one customer with more than ``max_threats`` threats."""
    rows = scope_windows(hourly, customer_id=customer_id, duration_minutes=60)
    rows = rows.where(F.col("threat_count") > F.lit(max_threats))
    status = F.when(F.col("threat_count") > F.lit(max_threats), F.lit("SLA VIOLATED")).otherwise(F.lit("OK"))
    return rows.orderBy(F.col("threat_count").desc(), *TIES).select(
        "device_id", "device_name", "window_start", "threat_count", status.alias("sla_status"))


def brute_force_alerts(sliding: DataFrame, as_of=None, min_failed: int = 10,
                       lookback_minutes: int | None = 2) -> DataFrame:
    """Sliding windows with more than ``min_failed`` failed logins (recent ones when ``as_of`` is set)."""
    rows = scope_windows(sliding, as_of, lookback_minutes) if as_of is not None else sliding
    rows = rows.where(F.col("failed_login_count") > F.lit(min_failed))
    return rows.select("customer_id", "device_id", "device_name", "window_start", "window_end",
                       "failed_login_count", "threat_percentage")


def soc_dashboard(sliding: DataFrame, customer_id: str, as_of, lookback_minutes: int = 10,
                  k: int = 20) -> DataFrame:
    """One customer's ``k`` most recent windows of the last minutes, busiest first."""
    recent = scope_windows(sliding, as_of, lookback_minutes, customer_id=customer_id)
    top = top_windows(recent, [F.col("window_end").desc_nulls_last(), F.col("threat_count").desc_nulls_last(),
                               F.col("device_id").asc_nulls_last()], k)
    return top.select("device_id", "device_name", "window_end", "threat_count", "critical_severity_count",
                      "malware_count", "data_exfiltration_count")


def _escalations(rows: DataFrame, factor: float) -> DataFrame:
    order = [F.col("window_end"), F.col("threat_count"), F.col("total_events")]
    with_prev = previous_value(rows, ["device_id"], order, "threat_count", "prev_threat_count",
                               day_bucket("window_end"))
    fired = with_prev.where(F.col("prev_threat_count").isNotNull()
                            & (F.col("threat_count").cast("double")
                               > F.lit(float(factor)) * F.col("prev_threat_count").cast("double")))
    return fired.select("device_id", "window_end", "threat_count", "prev_threat_count",
                        (F.col("threat_count") - F.col("prev_threat_count")).alias("threat_increase"))


def escalating_threats(sliding: DataFrame, customer_id: str, as_of=None, lookback_minutes: int | None = 30,
                       factor: float = 1.5) -> DataFrame:
    """Windows whose threat count exceeds ``factor`` times the device's previous kept window.

    The previous window is the previous *existing* row of the device after the
    time filter, which may be much older than one slide.  A device's first row
    never fires; 0 followed by 1 does.
    """
    rows = sliding.where(F.col("customer_id") == F.lit(customer_id))
    if as_of is not None:
        rows = scope_windows(rows, as_of, lookback_minutes)
    return _escalations(rows, factor)


def threat_count_change(sliding: DataFrame) -> DataFrame:
    """Every stored window with its device's previous stored threat count and the change."""
    order = [F.col("window_end"), F.col("threat_count"), F.col("total_events"), F.col("customer_id").asc_nulls_first()]
    with_prev = previous_value(sliding, ["device_id"], order, "threat_count", "prev_threat_count",
                               day_bucket("window_end"))
    return with_prev.select("customer_id", "device_id", "window_end", "threat_count", "prev_threat_count",
                            (F.col("threat_count") - F.col("prev_threat_count")).alias("threat_increase"))


def attack_campaigns(sessions: DataFrame, min_threats: int = 3, max_duration_seconds: int = 300) -> DataFrame:
    """Short, intense bursts: at least ``min_threats`` threats within ``max_duration_seconds``."""
    rows = sessions.where((F.col("threat_count") >= F.lit(min_threats))
                          & (F.col("session_duration_seconds") <= F.lit(max_duration_seconds))
                          & F.col("event_burst_detected"))
    return rows.orderBy(F.col("threat_count").desc(), F.col("session_duration_seconds"), *TIES).select(
        "customer_id", "device_id", "device_name",
        F.col("window_start").alias("campaign_start"), F.col("window_end").alias("campaign_end"),
        "session_duration_seconds", "threat_count", "unique_threat_types", "malware_count",
        "data_exfiltration_count", "event_burst_detected")


def threat_ratio() -> F.Column:
    """threat_count * 100 / total_events rounded half away from zero to 2 decimals.

    Computed in integers (hundredths) so the rounding is exact.
    """
    num = F.col("threat_count").cast("long") * F.lit(20_000) + F.col("total_events").cast("long")
    hundredths = F.floor(num / (F.col("total_events").cast("long") * F.lit(2)))
    return (hundredths.cast("double") / F.lit(100.0)).alias("threat_ratio")


def insider_threats(sessions: DataFrame, max_duration_seconds: int = 180, min_ratio: float = 50.0) -> DataFrame:
    """Exfiltration in a burst shorter than ``max_duration_seconds`` where most events are threats."""
    rows = sessions.where((F.col("data_exfiltration_count") > 0)
                          & (F.col("session_duration_seconds") < F.lit(max_duration_seconds))
                          & (F.col("total_events") > 0))
    rows = rows.withColumn("threat_ratio", threat_ratio()).where(F.col("threat_ratio") > F.lit(min_ratio))
    return rows.orderBy(F.col("threat_ratio").desc(), *TIES).select(
        "customer_id", "device_id", "device_name",
        F.col("window_start").alias("session_start"), F.col("window_end").alias("session_end"),
        "session_duration_seconds", "total_events", "threat_count", "data_exfiltration_count", "threat_ratio")


def incident_reports(sessions: DataFrame, as_of, lookback_minutes: int = 24 * 60) -> DataFrame:
    """Incidents of the last day graded CRITICAL (>= 5 threats), HIGH (>= 3) or MEDIUM."""
    rows = scope_windows(sessions, as_of, lookback_minutes, on="window_start")
    rows = rows.where(F.col("threat_count") > 0)
    grade = (F.when(F.col("threat_count") >= 5, F.lit("CRITICAL"))
             .when(F.col("threat_count") >= 3, F.lit("HIGH")).otherwise(F.lit("MEDIUM")))
    return rows.orderBy(F.col("threat_count").desc(), *TIES).select(
        "customer_id", "device_id", "device_name",
        F.col("window_start").alias("incident_start"), F.col("window_end").alias("incident_end"),
        F.col("session_duration_seconds").alias("incident_duration"),
        F.col("threat_count").alias("threats_in_incident"),
        "critical_severity_count", "high_severity_count", "unique_threat_types",
        grade.alias("incident_severity"))


def multi_window_alerts(sliding: DataFrame, sessions: DataFrame, as_of, immediate_threats: int = 10,
                        immediate_minutes: int = 2, campaign_minutes: int = 10) -> DataFrame:
    """IMMEDIATE (busy recent sliding windows) and CAMPAIGN (recent bursts) totals per device.

    Customers are pooled and overlapping windows count an event again.
    """
    immediate = (scope_windows(sliding, as_of, immediate_minutes)
                 .where(F.col("threat_count") > F.lit(immediate_threats))
                 .select("device_id", F.lit("IMMEDIATE").alias("alert_type"), "threat_count"))
    campaign = (scope_windows(sessions, as_of, campaign_minutes)
                .where(F.col("event_burst_detected"))
                .select("device_id", F.lit("CAMPAIGN").alias("alert_type"), "threat_count"))
    return (immediate.unionByName(campaign)
            .groupBy("device_id", "alert_type")
            .agg(F.sum("threat_count").cast("long").alias("total_threats"))
            .orderBy(F.col("total_threats").desc()))


def threat_percentage_alerts(sliding: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Every window whose threat share exceeds ``threshold`` percent; works on a stream."""
    return sliding.where(F.col("threat_percentage") > F.lit(float(threshold))).select(
        "customer_id", "device_id", "device_name", "window_start", "window_end", "threat_count",
        "threat_percentage")


def threat_rate_trend(sliding: DataFrame) -> DataFrame:
    """Threats per minute of every window and whether it rose, fell or held since the previous row."""
    rows = sliding.withColumn("threats_per_minute",
                              F.try_divide(F.col("threat_count").cast("double"),
                                           F.col("window_duration_minutes").cast("double")))
    order = [F.col("window_end"), F.col("threat_count"), F.col("total_events")]
    with_prev = previous_value(rows, list(GROUP_KEYS), order, "threats_per_minute", "prev_threats_per_minute",
                               day_bucket("window_end"))
    cur, prev = F.col("threats_per_minute"), F.col("prev_threats_per_minute")
    trend = (F.when(prev.isNull() | cur.isNull(), F.lit(None).cast("string"))
             .when(cur > prev, F.lit("rising")).when(cur < prev, F.lit("falling")).otherwise(F.lit("steady")))
    return with_prev.select("customer_id", "device_id", "window_end", "threats_per_minute",
                            "prev_threats_per_minute", trend.alias("trend"))


def threat_spikes(tumbling: DataFrame, history: int = 12, k: float = 3.0, duration_minutes: int = 5) -> DataFrame:
    """Windows whose threat count exceeds the device's trailing mean by more than ``k`` deviations.

    The trailing frame is up to ``history`` immediately preceding rows; the
    sample standard deviation needs at least two.
    """
    rows = scope_windows(tumbling, duration_minutes=duration_minutes)
    order = [F.col("window_end"), F.col("threat_count"), F.col("total_events")]
    frame = {
        "trailing_mean": lambda w: F.avg(F.col("threat_count").cast("double")).over(w.rowsBetween(-history, -1)),
        "trailing_stddev": lambda w: F.stddev_samp(F.col("threat_count").cast("double")).over(
            w.rowsBetween(-history, -1)),
    }
    stats = over_preceding(rows, list(GROUP_KEYS), order, frame, halo=history, bucket=day_bucket("window_end"))
    fired = stats.where(F.col("trailing_stddev").isNotNull()
                        & (F.col("threat_count") > F.col("trailing_mean") + F.lit(float(k)) * F.col("trailing_stddev")))
    return fired.select("customer_id", "device_id", "window_start", "window_end", "threat_count",
                        "trailing_mean", "trailing_stddev")


TIMELINE_COLUMNS = ["event_id", "event_type", "severity", "threat_detected", "threat_type", "result",
                    "kafka_partition", "kafka_offset"]


def incident_timeline(events: DataFrame, gap_seconds: int = 300, min_threats: int = 3,
                      time_col: str = "event_time") -> DataFrame:
    """For each burst session (at least ``min_threats`` threats), its raw events in order.

    Events are attached to sessions by an equi-join on group and gap-long slot
    (see :func:`threatlens.operators.windows.session_slots`), never by a range
    join.  ``seq`` numbers a session's rows by time, then event_id,
    kafka_partition, kafka_offset (nulls last): rows are numbered inside their
    slot, after the events of the session's earlier slots.
    """
    session = Window.partitionBy(*GROUP_KEYS, "window_start")
    earlier = session.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = session_slots(events, gap_seconds, time_col).select(
        *GROUP_KEYS, "slot", F.col("window_start").alias("session_start"),
        (F.max("last_t").over(session) + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.sum("threat_count").over(session).alias("threats"),
        F.coalesce(F.sum("total_events").over(earlier), F.lit(0)).alias("before"))
    burst = slots.where(F.col("threats") >= F.lit(min_threats))
    ev = (timed_events(events, time_col).withColumn("slot", time_slot(time_col, gap_seconds))
          .select(*GROUP_KEYS, "slot", F.col(time_col).alias("event_time"), *TIMELINE_COLUMNS))
    in_slot = Window.partitionBy(*GROUP_KEYS, "slot").orderBy(
        "event_time", *[F.col(c).asc_nulls_last() for c in ("event_id", "kafka_partition", "kafka_offset")])
    seq = (F.col("before") + F.row_number().over(in_slot)).cast("int")
    return null_safe_join(ev, burst, [*GROUP_KEYS, "slot"]).select(
        *GROUP_KEYS, "session_start", "session_end", seq.alias("seq"), "event_id", "event_time", "event_type",
        "severity", "threat_detected", "threat_type", "result", "kafka_partition", "kafka_offset")


def with_trailing_counts(windows: DataFrame, history: int = 12, metric: str = "threat_count") -> DataFrame:
    """Adds ``before``: number, sum and sum of squares of a count over the device's up to ``history`` windows just before."""
    def frame(column):
        return lambda w: column.over(w.rowsBetween(-history, -1))

    return over_preceding(
        windows, list(GROUP_KEYS), [F.col("window_end")],
        {"_n": frame(F.count(metric)), "_sum": frame(F.sum(metric)), "_squares": frame(F.sum(F.col(metric) * F.col(metric)))},
        halo=history, bucket=day_bucket("window_end"),
    ).withColumn("before", F.struct(F.col("_n").alias("n"), F.col("_sum").alias("total"), F.col("_squares").alias("squares"))).drop(
        "_n", "_sum", "_squares")


EVIDENCE_COLUMNS = ["event_type", "severity", "threat_type", "user", "process_name", "file_path", "action", "result", "ip_address",
                    "kafka_partition", "kafka_offset"]


def threat_hunt_evidence(events: DataFrame, windows: DataFrame, minutes: int = 5, history: int = 12) -> DataFrame:
    """The threat events behind every window whose threat count stands out from the device's windows before it.

    ``windows`` are the fixed-window summaries of ``events``.  A window is compared with up to ``history`` existing ones
    directly before it, at least two, and must exceed their mean by more than three sample standard deviations.
    """
    before = F.col("before")
    found = with_trailing_counts(windows.select(*GROUP_KEYS, "window_start", "window_end", "threat_count"), history).where(
        is_outlier(F.col("threat_count"), before["n"], before["total"], before["squares"]))
    found = found.withColumn("trailing_mean", before["total"] / before["n"]).drop("before")
    threats = (timed_events(events).where("threat_detected")
               .withColumn("window_start", F.window("event_time", f"{int(minutes)} minutes")["start"])
               .select(*GROUP_KEYS, "window_start", "event_id", "event_time", *EVIDENCE_COLUMNS))
    return null_safe_join(threats, found, [*GROUP_KEYS, "window_start"]).select(
        *GROUP_KEYS, "window_start", "window_end", "threat_count", "trailing_mean", "event_id", "event_time", *EVIDENCE_COLUMNS)


def window_trends(sliding: DataFrame, history: int = 12) -> DataFrame:
    """Every sliding window's threat rate, its trend and escalation against the device's window before it, and sudden spikes.

    A spike exceeds the mean of up to ``history`` windows before, at least two, by more than three sample standard deviations.
    A device's first window has no previous count, trend or mean, and no flags.
    """
    order = [F.col("window_end")]
    rows = previous_value(sliding, list(GROUP_KEYS), order, "threat_count", "previous_threat_count", day_bucket("window_end"))
    count, previous, before = F.col("threat_count"), F.col("previous_threat_count"), F.col("before")
    trend = F.when(count > previous, "rising").when(count < previous, "falling").when(count == previous, "steady")
    return with_trailing_counts(rows, history).select(
        *GROUP_KEYS, "window_start", "window_end", "total_events", "threat_count",
        (count / F.col("window_duration_minutes")).alias("threats_per_minute"), previous.alias("previous_threat_count"), trend.alias("trend"),
        F.coalesce(2 * count > 3 * previous, F.lit(False)).alias("escalating"),
        F.try_divide(before["total"], before["n"]).alias("trailing_mean"),
        is_outlier(count, before["n"], before["total"], before["squares"]).alias("spike"))


INCIDENT_COLUMNS = ["event_id", "event_type", "severity", "threat_detected", "threat_type", "user", "process_name", "file_path",
                    "action", "result", "ip_address"]


def incident_evidence(incidents: DataFrame, events: DataFrame, gap_seconds: int = 300, time_col: str = "event_time") -> DataFrame:
    """Every event of each incident, a row of :func:`threatlens.operators.windows.session_summary`, with the incident's grade.

    An incident is laid out over the gap-long slots it touches and joined to the events of a device and slot by equality.
    """
    step = gap_seconds * MICROS
    first, last = F.unix_micros("window_start"), F.unix_micros("window_end") - step
    slots = incidents.select(
        *GROUP_KEYS, F.col("window_start").alias("incident_start"), F.col("window_end").alias("incident_end"), "threat_count",
        F.when(F.col("threat_count") >= 5, "CRITICAL").otherwise("HIGH").alias("incident_severity"),
        F.explode(F.sequence(first - F.pmod(first, F.lit(step)), last - F.pmod(last, F.lit(step)), F.lit(step))).alias("slot"))
    timed = (timed_events(events, time_col).withColumn("slot", time_slot(time_col, gap_seconds))
             .select(*GROUP_KEYS, "slot", F.col(time_col).alias("event_time"), "kafka_partition", "kafka_offset", *INCIDENT_COLUMNS))
    inside = (F.col("event_time") >= F.col("incident_start")) & (F.unix_micros("event_time") <= F.unix_micros("incident_end") - step)
    return null_safe_join(timed, slots, [*GROUP_KEYS, "slot"]).where(inside).select(
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"), *GROUP_KEYS, "incident_start", "incident_end",
        "incident_severity", "threat_count", "event_time", *INCIDENT_COLUMNS)
