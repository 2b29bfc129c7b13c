"""Compliance, trend and customer reports over summaries and raw events.

Averages of per-window percentages are unweighted, as the reports have always
been defined; :func:`customer_period_rollup` recomputes the share from sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.metrics import indicator_metrics, threat_percentage
from threatlens.operators.relational import instant, scope_windows, start_of_day
from threatlens.operators.windows import timed_events

PERIODS = ("day", "week", "month")


def hourly_compliance(hourly: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per hour of the last ``days`` days: devices, events, threats, criticals, blocks, mean share."""
    rows = scope_windows(hourly, as_of, duration_minutes=60, on="window_start",
                         since=start_of_day(instant(as_of), days))
    return (rows.groupBy(F.date_trunc("hour", "window_start").alias("report_hour"))
            .agg(F.count_distinct("device_id").alias("devices_monitored"),
                 F.sum("total_events").cast("long").alias("total_events"),
                 F.sum("threat_count").cast("long").alias("total_threats"),
                 F.avg("threat_percentage").alias("avg_threat_percentage"),
                 F.sum("critical_severity_count").cast("long").alias("critical_threats"),
                 F.sum("blocked_count").cast("long").alias("threats_blocked"))
            .orderBy(F.col("report_hour").desc()))


def device_risk(quarter_hourly: DataFrame, as_of, lookback_minutes: int = 24 * 60,
                min_rate: float = 5.0) -> DataFrame:
    """Devices (by name) whose mean 15-minute threat share over the last day exceeds ``min_rate``."""
    rows = scope_windows(quarter_hourly, as_of, lookback_minutes, on="window_start", duration_minutes=15)
    return (rows.groupBy("device_name")
            .agg(F.count(F.lit(1)).alias("window_count"),
                 F.avg("threat_percentage").alias("avg_threat_rate"),
                 F.max("threat_count").alias("max_threats_in_window"),
                 F.sum("critical_severity_count").cast("long").alias("total_critical_threats"),
                 F.sum("data_exfiltration_count").cast("long").alias("data_exfil_attempts"))
            .where(F.col("avg_threat_rate") > F.lit(float(min_rate)))
            .orderBy(F.col("avg_threat_rate").desc()))


def daily_threat_trend(hourly: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per day of the last ``days`` days: windows, mean share and attack indicator sums."""
    rows = scope_windows(hourly, as_of, duration_minutes=60, on="window_start",
                         since=start_of_day(instant(as_of), days))
    return (rows.groupBy(F.date_trunc("day", "window_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.avg("threat_percentage").alias("avg_threat_rate"),
                 F.sum("malware_count").cast("long").alias("malware_detections"),
                 F.sum("data_exfiltration_count").cast("long").alias("data_exfil_attempts"),
                 F.sum("failed_login_count").cast("long").alias("failed_logins"))
            .orderBy("day"))


def customer_hourly_report(hourly: DataFrame, customer_id: str, as_of) -> DataFrame:
    """Today's hourly rows of one customer."""
    rows = scope_windows(hourly, as_of, duration_minutes=60, customer_id=customer_id, on="window_start",
                         since=start_of_day(instant(as_of)))
    return rows.orderBy("window_start").select(
        "customer_id", "device_id", "window_start", "threat_count", "critical_severity_count", "blocked_count")


def weekly_threat_profile(five_minute: DataFrame, customer_id: str, as_of, days: int = 7) -> DataFrame:
    """One customer's mean and peak threats per 5-minute window, by date and hour of day."""
    rows = scope_windows(five_minute, as_of, duration_minutes=5, customer_id=customer_id, on="window_start",
                         since=start_of_day(instant(as_of), days))
    return (rows.groupBy(F.to_date("window_start").alias("date"), F.hour("window_start").alias("hour"))
            .agg(F.avg(F.col("threat_count").cast("double")).alias("avg_threats_per_5min"),
                 F.max("threat_count").alias("peak_threats_per_5min"))
            .orderBy("date", "hour"))


def compare_window_sizes(tumbling: DataFrame, customer_id: str, as_of,
                         lookback_minutes: int = 24 * 60, sizes: tuple[int, ...] = (5, 60),
                         size_column: bool = True) -> DataFrame:
    """Mean and peak threats per window at each size; always one row per size.

    ``tumbling`` holds rows of several sizes told apart by
    ``window_duration_minutes``.
    """
    rows = scope_windows(tumbling, as_of, lookback_minutes, on="window_start", customer_id=customer_id)
    out = None
    for n in sizes:
        part = rows.where(F.col("window_duration_minutes") == F.lit(n)) if size_column else rows
        agg = part.agg(F.avg(F.col("threat_count").cast("double")).alias("avg_threats"),
                       F.max("threat_count").alias("max_threats"))
        agg = agg.select(F.lit(f"{n}-min").alias("window_type"), "avg_threats", "max_threats")
        out = agg if out is None else out.unionByName(agg)
    return out


def _period_rows(df: DataFrame, time_col: str) -> DataFrame:
    """Each row once per reporting period, tagged with the period's start date."""
    t = F.col(time_col)
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, t)).alias("period_start"))
                        for p in PERIODS])
    return df.withColumn("_p", F.explode(periods)).select("*", "_p.period", "_p.period_start").drop("_p")


def customer_period_rollup(hourly: DataFrame) -> DataFrame:
    """Daily, weekly (from Monday) and monthly customer reports from hourly rows.

    The threat share is recomputed from summed counts rather than averaged.
    """
    rows = _period_rows(scope_windows(hourly, duration_minutes=60), "window_start")
    agg = (rows.groupBy("customer_id", "period", "period_start")
           .agg(F.count(F.lit(1)).alias("windows"),
                F.count_distinct("device_id").alias("devices"),
                F.sum("total_events").cast("long").alias("total_events"),
                F.sum("threat_count").cast("long").alias("threat_count"),
                F.sum("critical_severity_count").cast("long").alias("critical_severity_count"),
                F.sum("blocked_count").cast("long").alias("blocked_count")))
    return agg.withColumn("threat_percentage", threat_percentage())


def customer_period_rollup_from_events(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Daily, weekly and monthly customer reports straight from raw events.

    Distinct devices and threat types are exact.  Events are first reduced to
    one row per customer, day, device and threat type, so the period rollups
    shuffle those rows rather than events, and no list grows with the fleet.
    """
    ev = timed_events(events, time_col)
    daily = (ev.groupBy("customer_id", F.date_trunc("day", time_col).alias("day"), "device_id", "threat_type")
             .agg(F.count(F.lit(1)).alias("total_events"),
                  F.count_if(F.col("threat_detected")).alias("threat_count"),
                  F.count_if(F.col("severity") == F.lit("CRITICAL")).alias("critical_severity_count"),
                  F.count_if(F.col("result") == F.lit("blocked")).alias("blocked_count")))
    agg = (_period_rows(daily, "day").groupBy("customer_id", "period", "period_start")
           .agg(F.count_distinct("device_id").alias("devices"), F.count_distinct("threat_type").alias("unique_threat_types"),
                *[F.sum(c).cast("long").alias(c) for c in
                  ("total_events", "threat_count", "critical_severity_count", "blocked_count")]))
    return agg.select("customer_id", "period", "period_start", "devices", "total_events", "threat_count",
                      threat_percentage().alias("threat_percentage"), "critical_severity_count",
                      "blocked_count", "unique_threat_types")


def approx_hourly_devices_monitored(events: DataFrame, time_col: str = "event_time",
                                    relative_error: float = 0.02) -> DataFrame:
    """Per hour: exact event count and a HyperLogLog++ estimate of distinct reporting devices.

    The sketch keeps memory per hour fixed however many devices report, and it
    merges map-side, so no hour's devices are ever gathered in one place.
    """
    ev = timed_events(events, time_col)
    return (ev.groupBy(F.date_trunc("hour", time_col).alias("report_hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("device_id", rsd=relative_error).cast("double").alias("devices_estimate")))


def attack_indicators(events: DataFrame, labels, minutes: int = 60, time_col: str = "event_time") -> DataFrame:
    """Per group and fixed window: attack indicator counts with caller-chosen labels."""
    ev = timed_events(events, time_col)
    return (ev.groupBy("customer_id", "device_id", F.window(time_col, f"{int(minutes)} minutes").alias("w"))
            .agg(*indicator_metrics(labels))
            .select("customer_id", "device_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "failed_login_count", "malware_count",
                    "data_exfiltration_count"))


SKETCH_BITS = 17  # 2^17 registers: a standard error of 0.3 percent; small sets are counted exactly


def daily_device_sketches(events: DataFrame) -> DataFrame:
    """A row per customer and UTC date with events: their number and a mergeable sketch of the reporting devices.

    The sketch is null if no event names a device.
    """
    return (timed_events(events).groupBy("customer_id", F.to_date("event_time").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("total_events"), F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices")))


def trailing_fleet_coverage(daily: DataFrame, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Different devices per customer over the last days before and with every date, from daily sketches alone."""
    day = F.unix_date("report_date")
    dated = Window.partitionBy("customer_id").orderBy(day)  # a row a day
    return daily.select("customer_id", "report_date", "total_events", *[
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("devices").over(dated.rangeBetween(1 - n, 0))), F.lit(0))
        .cast("double").alias(f"devices_{n}d") for n in days])
