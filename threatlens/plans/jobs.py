"""Runnable analyst jobs: each takes a SparkSession and the folder holding the tables.

Tables are Parquet datasets named after the table (``<folder>/<table>.parquet``):
``endpoint_events`` (landed raw events with broker lineage), ``tumbling_summaries``,
``sliding_summaries`` and ``session_summaries`` (stored window summaries).
Jobs named ``*_from_events`` or ``*_from_sessions`` rebuild the summaries from
raw events first; the others read the stored summaries as they are.

Report parameters default to the reporting instant and customer of the
standard daily run and can be overridden per call.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.event_time import EVENT_TIME_PATTERN, use_utc
from threatlens.functions.metrics import IndicatorLabels
from threatlens.functions.schema import (
    SESSION_COLUMNS,
    SLIDING_COLUMNS,
    SUMMARY_COLUMNS,
    TUMBLING_COLUMNS,
    inactivity_table_name,
    session_table_name,
    sliding_table_name,
    tumbling_table_name,
)
from threatlens.operators import windows as W
from threatlens.operators.relational import instant, minutes_before, stack_summaries
from threatlens.plans import audits as A
from threatlens.plans import detections as D
from threatlens.plans import investigations as I
from threatlens.plans import reports as R
from threatlens.sources import tables
from threatlens.sources.storage import materialize, new_run_folder

REPORT_AS_OF = "2026-03-28T12:00:00Z"
REPORT_CUSTOMER = "cust_00001"
COMPLIANCE_AS_OF = "2026-03-15T00:00:00Z"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``, pinning the session to UTC first."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "endpoint_events")


def recent_events(spark: SparkSession, data_dir: str, as_of, days: float) -> DataFrame:
    """The events that can lie in windows or sessions of the last ``days`` days before ``as_of``.

    Readable event times sort as text, so the range reaches the scan.  It starts an hour early: windows last up to an
    hour, and an event within the gap before a session shows that the session began earlier.
    """
    end = instant(as_of)
    def text(t):
        return F.date_format(t, EVENT_TIME_PATTERN)
    return events(spark, data_dir).where(
        F.col("timestamp").between(text(minutes_before(end, round(days * 1440) + 60)), text(end)))


# ------------------------------------------------------------ summaries from raw events

def stored_summaries(spark: SparkSession, summaries: dict[str, DataFrame]) -> DataFrame:
    """Writes summaries of one schema to new tables under their names, partitioned by customer, and reads them back."""
    run = new_run_folder(spark, "summary_tables")
    tables.write_at_once(spark, [partial(tables.write_summary, summary, f"{run}/{name}") for name, summary in summaries.items()])
    return W.union_summaries({name: tables.read_summary(spark, f"{run}/{name}", summary.schema)
                              for name, summary in summaries.items()})


def tumbling_summary_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the per-device 5-minute event-time summary of the raw events and returns the table."""
    return stored_summaries(spark, {tumbling_table_name(5): W.tumbling_summary(events(spark, data_dir), 5)})


def tumbling_summaries_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the 5, 15, 30 and 60-minute summary tables from one aggregation of the raw events; returns them stacked."""
    state = materialize(W.tumbling_state(events(spark, data_dir), 5), spark, "window_states")
    return stored_summaries(spark, {tumbling_table_name(n): W.tumbling_from_state(state, n) for n in (5, 15, 30, 60)})


def sliding_summary_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the summary of per-device 5-minute windows starting every minute and returns the table."""
    return stored_summaries(spark, {sliding_table_name(5): W.sliding_summary(events(spark, data_dir), 5, 1)})


def cumulative_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes hour-to-date summaries growing in 5-minute steps, with burst flag, and returns the table."""
    return stored_summaries(spark, {session_table_name(5): W.cumulative_summary(events(spark, data_dir), 5, 12)})


def gap_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes per-device sessions split by more than five minutes of inactivity and returns the table."""
    return stored_summaries(spark, {inactivity_table_name(5): W.session_summary(events(spark, data_dir), 300)})


def arrival_time_tumbling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-minute summary table keyed on broker arrival time."""
    return stored_summaries(spark, {
        tumbling_table_name(5): W.tumbling_summary(events(spark, data_dir), 5, time_col="kafka_timestamp")})


def arrival_time_sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding 5-minute summary table keyed on broker arrival time."""
    return stored_summaries(spark, {
        sliding_table_name(5): W.sliding_summary(events(spark, data_dir), 5, 1, time_col="kafka_timestamp")})


def arrival_time_cumulative_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour-to-date summary table keyed on broker arrival time."""
    return stored_summaries(spark, {
        session_table_name(5): W.cumulative_summary(events(spark, data_dir), 5, 12, time_col="kafka_timestamp")})


def arrival_time_gap_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of inactivity sessions keyed on broker arrival time, split by more than five minutes between arrivals."""
    return stored_summaries(spark, {
        inactivity_table_name(5): W.session_summary(events(spark, data_dir), 300, time_col="kafka_timestamp")})


def attack_indicators_by_labels(spark: SparkSession, data_dir: str,
                                failed_login_types=("failed_login",),
                                malware_types=("malware", "malware_execution"),
                                exfiltration_types=("data_exfiltration",)) -> DataFrame:
    """Hourly attack indicator counts with widened labels."""
    labels = IndicatorLabels(tuple(failed_login_types), tuple(malware_types), tuple(exfiltration_types))
    return R.attack_indicators(events(spark, data_dir), labels, 60)


def approx_hourly_devices_monitored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and an approximate count of reporting devices."""
    return R.approx_hourly_devices_monitored(events(spark, data_dir))


def trailing_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per customer over the last 1, 7 and 28 days for every date, answered from a stored table of daily sketches."""
    return R.trailing_fleet_coverage(materialize(R.daily_device_sketches(events(spark, data_dir)), spark, "daily_devices"))


# ------------------------------------------------------------ reports on raw events

def device_risk_from_events(spark, data_dir, as_of=REPORT_AS_OF):
    return R.device_risk(W.tumbling_summary(recent_events(spark, data_dir, as_of, 1), 15), as_of)


def sla_violations_from_events(spark, data_dir, customer_id=REPORT_CUSTOMER):
    ev = events(spark, data_dir).where(F.col("customer_id") == F.lit(customer_id))
    return D.sla_violations(W.tumbling_summary(ev, 60), customer_id)


def hourly_compliance_from_events(spark, data_dir, as_of=REPORT_AS_OF):
    return R.hourly_compliance(W.tumbling_summary(recent_events(spark, data_dir, as_of, 8), 60), as_of)


def daily_threat_trend_from_events(spark, data_dir, as_of=REPORT_AS_OF):
    return R.daily_threat_trend(W.tumbling_summary(recent_events(spark, data_dir, as_of, 31), 60), as_of)


def weekly_threat_profile_from_events(spark, data_dir, customer_id=REPORT_CUSTOMER, as_of=REPORT_AS_OF):
    ev = recent_events(spark, data_dir, as_of, 8).where(F.col("customer_id") == F.lit(customer_id))
    return R.weekly_threat_profile(W.tumbling_summary(ev, 5), customer_id, as_of)


def compare_window_sizes_from_events(spark, data_dir, customer_id=REPORT_CUSTOMER, as_of=REPORT_AS_OF):
    ev = recent_events(spark, data_dir, as_of, 1).where(F.col("customer_id") == F.lit(customer_id))
    both = W.stacked_tumbling_summaries(ev, (5, 60))
    return R.compare_window_sizes(both, customer_id, as_of)


def current_threat_levels_from_events(spark, data_dir, as_of=REPORT_AS_OF):
    return D.current_threat_levels(W.sliding_summary(recent_events(spark, data_dir, as_of, 1)), as_of)


def escalating_threats_from_events(spark, data_dir, customer_id=REPORT_CUSTOMER):
    ev = events(spark, data_dir).where(F.col("customer_id") == F.lit(customer_id))
    return D.escalating_threats(materialize(W.sliding_summary(ev), spark, "summaries"), customer_id, as_of=None)


def multi_window_alerts_from_events(spark, data_dir, as_of=REPORT_AS_OF):
    ev = recent_events(spark, data_dir, as_of, 1)
    return D.multi_window_alerts(W.sliding_summary(ev), W.cumulative_summary(ev), as_of)


def threat_spikes_from_events(spark, data_dir):
    """Spike detection over 5-minute windows summarized from the raw events, not read from stored rows."""
    return D.threat_spikes(materialize(W.tumbling_summary(events(spark, data_dir), 5), spark, "summaries"))


def customer_period_rollup_from_events(spark, data_dir):
    return R.customer_period_rollup_from_events(events(spark, data_dir))


def _sessions(spark, data_dir):
    return W.session_summary(events(spark, data_dir), 300)


def insider_threats_from_sessions(spark, data_dir):
    return D.insider_threats(_sessions(spark, data_dir))


def attack_campaigns_from_sessions(spark, data_dir):
    return D.attack_campaigns(_sessions(spark, data_dir))


def incident_reports_from_sessions(spark, data_dir, as_of=REPORT_AS_OF):
    return D.incident_reports(W.session_summary(recent_events(spark, data_dir, as_of, 1), 300), as_of)


def incident_timeline(spark, data_dir):
    """Ordered raw events of every burst session, for incident reconstruction."""
    return D.incident_timeline(events(spark, data_dir))


def campaign_investigation_from_sessions(spark, data_dir):
    return D.campaign_investigation(_sessions(spark, data_dir), with_keys=True)


def threat_hunt_evidence(spark, data_dir):
    """The threat events behind every 5-minute window whose threat count stands out in its device's history."""
    windows = materialize(W.tumbling_summary(events(spark, data_dir), 5), spark, "summaries")
    return D.threat_hunt_evidence(events(spark, data_dir), windows)


def device_inventory(spark, data_dir):
    """What each device is, who used it last, when it was seen and its longest silence."""
    return I.device_inventory(events(spark, data_dir))


def logins_after_brute_force(spark, data_dir):
    """Logins that succeeded right after more than ten failed ones on the device, and what followed in the session."""
    return I.logins_after_brute_force(events(spark, data_dir))


def coordinated_campaigns(spark, data_dir):
    """Incidents on several devices of a customer that network addresses tie together."""
    return I.coordinated_campaigns(events(spark, data_dir))


# ------------------------------------------------------------ audits of landed and stored rows

def restated_compliance_hours(spark, data_dir, as_of=COMPLIANCE_AS_OF):
    """Customer hours whose figures changed after the compliance report was drawn, because events landed later."""
    return I.restated_hours(events(spark, data_dir), as_of)



def lost_and_repeated_offsets(spark, data_dir):
    """Runs of topic records that never reached the raw table or reached it more than once."""
    return A.offset_findings(events(spark, data_dir))


def windows_losing_late_events(spark, data_dir, delay_seconds: int = 5):
    """The 5-minute windows of which live summaries lose late events, and the lateness bound that would keep them."""
    return A.windows_losing_events(table(spark, data_dir, "event_envelopes"), delay_seconds)


def stored_summaries_against_events(spark, data_dir):
    """Stored fixed windows that are missing, unfounded, wrong or repeated against those of the raw events."""
    return A.summary_findings(_stored(spark, data_dir, "tumbling_summaries"), W.stacked_tumbling_summaries(events(spark, data_dir)))


# ------------------------------------------------------------ reports on stored summaries

def _stored(spark, data_dir, name):
    return table(spark, data_dir, name)


def current_threat_levels(spark, data_dir, as_of=REPORT_AS_OF):
    return D.current_threat_levels(_stored(spark, data_dir, "sliding_summaries"), as_of)


def campaign_investigation(spark, data_dir):
    return D.campaign_investigation(_stored(spark, data_dir, "session_summaries"))


def hourly_compliance(spark, data_dir, as_of=REPORT_AS_OF):
    return R.hourly_compliance(_stored(spark, data_dir, "tumbling_summaries"), as_of)


def device_risk(spark, data_dir, as_of=REPORT_AS_OF):
    return R.device_risk(_stored(spark, data_dir, "tumbling_summaries"), as_of)


def daily_threat_trend(spark, data_dir, as_of=REPORT_AS_OF):
    return R.daily_threat_trend(_stored(spark, data_dir, "tumbling_summaries"), as_of)


def customer_hourly_report(spark, data_dir, customer_id=REPORT_CUSTOMER, as_of=REPORT_AS_OF):
    return R.customer_hourly_report(_stored(spark, data_dir, "tumbling_summaries"), customer_id, as_of)


def sla_violations(spark, data_dir, customer_id=REPORT_CUSTOMER):
    return D.sla_violations(_stored(spark, data_dir, "tumbling_summaries"), customer_id)


def weekly_threat_profile(spark, data_dir, customer_id=REPORT_CUSTOMER, as_of=REPORT_AS_OF):
    return R.weekly_threat_profile(_stored(spark, data_dir, "tumbling_summaries"), customer_id, as_of)


def brute_force_alerts(spark, data_dir, as_of=REPORT_AS_OF):
    return D.brute_force_alerts(_stored(spark, data_dir, "sliding_summaries"), as_of)


def soc_dashboard(spark, data_dir, customer_id=REPORT_CUSTOMER, as_of=REPORT_AS_OF):
    return D.soc_dashboard(_stored(spark, data_dir, "sliding_summaries"), customer_id, as_of)


def escalating_threats(spark, data_dir, customer_id=REPORT_CUSTOMER, as_of=REPORT_AS_OF):
    return D.escalating_threats(_stored(spark, data_dir, "sliding_summaries"), customer_id, as_of)


def threat_count_change(spark, data_dir):
    return D.threat_count_change(_stored(spark, data_dir, "sliding_summaries"))


def attack_campaigns(spark, data_dir):
    return D.attack_campaigns(_stored(spark, data_dir, "session_summaries"))


def insider_threats(spark, data_dir):
    return D.insider_threats(_stored(spark, data_dir, "session_summaries"))


def incident_reports(spark, data_dir, as_of=REPORT_AS_OF):
    return D.incident_reports(_stored(spark, data_dir, "session_summaries"), as_of)


def compare_window_sizes(spark, data_dir, customer_id=REPORT_CUSTOMER, as_of=REPORT_AS_OF):
    return R.compare_window_sizes(_stored(spark, data_dir, "tumbling_summaries"), customer_id, as_of)


def multi_window_alerts(spark, data_dir, as_of=REPORT_AS_OF):
    return D.multi_window_alerts(_stored(spark, data_dir, "sliding_summaries"),
                                 _stored(spark, data_dir, "session_summaries"), as_of)


def threat_rate_trend(spark, data_dir):
    return D.threat_rate_trend(_stored(spark, data_dir, "sliding_summaries"))


def threat_spikes(spark, data_dir):
    return D.threat_spikes(_stored(spark, data_dir, "tumbling_summaries"))


def customer_period_rollup(spark, data_dir):
    return R.customer_period_rollup(_stored(spark, data_dir, "tumbling_summaries"))


ALL_SUMMARIES_COLUMNS = (["summary_type"] + SUMMARY_COLUMNS
                         + ["window_duration_minutes", "slide_interval_minutes",
                            "session_duration_seconds", "event_burst_detected"])


def all_summaries_view(spark, data_dir):
    """All stored summaries in one labelled table (absent columns null)."""
    tumbling = _stored(spark, data_dir, "tumbling_summaries").select(*TUMBLING_COLUMNS)
    sliding = _stored(spark, data_dir, "sliding_summaries").select(*SLIDING_COLUMNS)
    session = _stored(spark, data_dir, "session_summaries").select(*SESSION_COLUMNS)
    stacked = stack_summaries({"tumbling": tumbling, "sliding_5min": sliding, "session_5min_gap": session})
    label = F.when(F.col("summary_type") == F.lit("tumbling"),
                   F.concat(F.lit("tumbling_"), F.col("window_duration_minutes").cast("string"), F.lit("min"))
                   ).otherwise(F.col("summary_type"))
    return stacked.withColumn("summary_type", label).select(*ALL_SUMMARIES_COLUMNS)
