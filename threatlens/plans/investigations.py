"""Questions that analysts ask of the raw events: clean events, the fleet, break-ins, coordinated attacks, restated reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.schema import EVENT_FIELDS, GROUP_KEYS
from threatlens.operators.components import connected_components
from threatlens.operators.ordered import numbered, over_all_before
from threatlens.operators.relational import instant
from threatlens.operators.sequence import day_bucket, null_safe_join, previous_value
from threatlens.operators.windows import MICROS, session_slots, time_slot, timed_events
from threatlens.sources.storage import materialize

ARRIVAL = ["kafka_timestamp", "kafka_partition", "kafka_offset"]


def distinct_events(raw: DataFrame) -> DataFrame:
    """Each event once, with its first and last arrival, how often it was sent and how many rows landed.

    Rows are the same event if all event fields are equal, null to null.  Rows without any field are no events.
    """
    return (raw.where(F.coalesce(*[F.col(c).cast("string") for c in EVENT_FIELDS]).isNotNull())
            .groupBy(*EVENT_FIELDS, "kafka_partition", "kafka_offset")
            .agg(F.min("kafka_timestamp").alias("first"), F.max("kafka_timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
            .groupBy(*EVENT_FIELDS)
            .agg(F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"), F.count(F.lit(1)).alias("deliveries"),
                 F.sum("n").alias("landed_rows")))


def device_inventory(events: DataFrame) -> DataFrame:
    """What each device of a customer is, who used it last, when it was seen and its longest silence.

    Names, types and users are the latest known ones; the system and its version come from one row.  The silence is
    found between neighbouring event times in bounded blocks, so a busy device takes several tasks.
    """
    ev = timed_events(events).where(F.col("device_id").isNotNull())

    def latest(*columns: str) -> Column:
        known = F.lit(True)
        for c in columns:
            known &= F.col(c).isNotNull()
        return F.max(F.when(known, F.struct("event_time", *ARRIVAL, *columns)))

    seen = ev.groupBy(*GROUP_KEYS).agg(
        *[latest(c)[c].alias(c) for c in ("device_name", "device_type")], latest("os", "os_version").alias("system"),
        latest("user")["user"].alias("last_user"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("total_events"), F.count_if("threat_detected").alias("threat_count"))
    times = materialize(ev.select(*GROUP_KEYS, "event_time").distinct(), events.sparkSession, "event_times")
    gaps = previous_value(times, GROUP_KEYS, [F.col("event_time")], "event_time", "before", day_bucket("event_time"))
    silence = F.max(F.unix_micros("event_time") - F.unix_micros("before"))
    silent = gaps.groupBy(*GROUP_KEYS).agg(F.floor(F.coalesce(silence, F.lit(0)) / MICROS).alias("longest_silence_seconds"))
    return null_safe_join(seen, silent, GROUP_KEYS).select(
        *GROUP_KEYS, "device_name", "device_type", F.col("system.os").alias("os"), F.col("system.os_version").alias("os_version"),
        "last_user", "first_seen", "last_seen", "longest_silence_seconds", "total_events", "threat_count")


def restated_hours(events: DataFrame, as_of) -> DataFrame:
    """Customer hours of a report drawn at ``as_of`` that have other figures today, because events landed later."""
    t = instant(as_of)
    reported = F.col("processing_timestamp") <= t
    hour = F.date_trunc("hour", "event_time")
    figures = {"events": F.lit(True), "threats": F.col("threat_detected"), "critical": F.col("severity") == "CRITICAL",
               "blocked": F.col("result") == "blocked"}
    found = (timed_events(events).where(hour + F.make_dt_interval(hours=F.lit(1)) <= t)
             .groupBy("customer_id", hour.alias("report_hour"))
             .agg(F.count_distinct(F.when(reported, F.col("device_id"))).alias("reported_devices"),
                  F.count_distinct("device_id").alias("current_devices"),
                  *[F.count_if(c).alias(f"{state}_{name}") for name, figure in figures.items()
                    for state, c in (("reported", figure & reported), ("current", figure))]))
    return found.where(F.col("current_events") > F.col("reported_events"))


LOGIN_COLUMNS = ["event_id", "user", "ip_address", "process_name", "kafka_partition", "kafka_offset"]


def logins_after_brute_force(events: DataFrame, least_failures: int = 11, seconds: int = 300, gap_seconds: int = 300) -> DataFrame:
    """Successful logins right after many failed ones on the same device, and what followed in the session.

    Failures are counted for each instant and meet only logins of their own slot and the next one.  What follows a login
    is the session's running total at its end less that at the login, over one order of all instants.
    """
    ev = timed_events(events)
    login = (F.col("event_type") == "authentication") & (F.col("result") == "allowed")
    instants = materialize(
        ev.groupBy(*GROUP_KEYS, "event_time").agg(
            F.count_if(login).alias("logins"), F.count_if(F.col("event_type") == "failed_login").alias("failures"),
            F.count_if("threat_detected").alias("threats"), F.count_if(F.col("threat_type") == "data_exfiltration").alias("exfiltrations")),
        events.sparkSession, "instants")
    slot = time_slot("event_time", seconds)
    failed = instants.where("failures > 0").select(
        *GROUP_KEYS, F.explode(F.array(slot, slot + seconds * MICROS)).alias("slot"), F.unix_micros("event_time").alias("failed_at"), "failures")
    behind = F.unix_micros("event_time") - F.col("failed_at")
    broken = (null_safe_join(instants.where("logins > 0").select(*GROUP_KEYS, "event_time", slot.alias("slot")), failed, [*GROUP_KEYS, "slot"])
              .where((behind > 0) & (behind <= seconds * MICROS))
              .groupBy(*GROUP_KEYS, "event_time").agg(F.sum("failures").alias("failed_logins"))
              .where(F.col("failed_logins") >= least_failures))
    sessions = session_slots(events, gap_seconds).select(*GROUP_KEYS, F.col("slot").alias("own_slot"), "window_start")
    placed = null_safe_join(instants.withColumn("own_slot", time_slot("event_time", gap_seconds)), sessions, [*GROUP_KEYS, "own_slot"])
    after = ["threats", "exfiltrations"]
    totals = over_all_before(placed, [*[F.col(c) for c in GROUP_KEYS], F.col("event_time")], sums={f"{c}_before": F.col(c) for c in after})
    upto = materialize(totals.select(*GROUP_KEYS, "window_start", "event_time", *[(F.col(f"{c}_before") + F.col(c)).alias(c) for c in after]),
                       events.sparkSession, "session_totals")
    ends = upto.groupBy(*GROUP_KEYS, "window_start").agg(F.max("event_time").alias("session_end"), *[F.max(c).alias(f"{c}_end") for c in after])
    at_login = null_safe_join(null_safe_join(broken, upto, [*GROUP_KEYS, "event_time"]), ends, [*GROUP_KEYS, "window_start"])
    found = at_login.select(*GROUP_KEYS, "event_time", "failed_logins", *[(F.col(f"{c}_end") - F.col(c)).alias(f"{c}_after") for c in after],
                            "session_end")
    return null_safe_join(ev.where(login).select(*GROUP_KEYS, "event_time", *LOGIN_COLUMNS), found, [*GROUP_KEYS, "event_time"]).select(
        *GROUP_KEYS, F.col("event_time").alias("login_time"), *LOGIN_COLUMNS, "failed_logins", "threats_after", "exfiltrations_after", "session_end")


def coordinated_campaigns(events: DataFrame, gap_seconds: int = 300, min_threats: int = 3, hours: int = 24) -> DataFrame:
    """Incidents on several devices of a customer that network addresses of their threats tie together, directly or not.

    Two incidents with a common address are linked if the later one starts at most ``hours`` after the earlier one ends.
    For each address an incident is linked only to the earlier one that ends last: if any earlier one is near enough, so
    is that one, and groups stay the same.  It is found as a running maximum, so an address that all share takes many tasks.
    """
    spark = events.sparkSession
    slots = session_slots(events, gap_seconds).select(*GROUP_KEYS, "slot", "window_start", "last_t", "threat_count")
    incidents = slots.groupBy(*GROUP_KEYS, "window_start").agg(F.max("last_t").alias("incident_end"), F.sum("threat_count").alias("threat_count"))
    incidents = materialize(numbered(incidents.where(F.col("threat_count") >= min_threats), [F.col(c) for c in (*GROUP_KEYS, "window_start")], "id"),
                            spark, "incidents")
    in_slots = null_safe_join(slots.select(*GROUP_KEYS, "slot", "window_start"), incidents, [*GROUP_KEYS, "window_start"])
    threats = (timed_events(events).where("threat_detected and ip_address is not null")
               .select(*GROUP_KEYS, time_slot("event_time", gap_seconds).alias("slot"), "ip_address").distinct())
    seen = (null_safe_join(threats, in_slots, [*GROUP_KEYS, "slot"])
            .select("customer_id", "ip_address", F.col("window_start").alias("start"), F.col("incident_end").alias("end"), "id").distinct())
    # The order runs through one customer and address after the other, so the largest row so far is of the current pair.
    latest = over_all_before(seen, [F.col(c) for c in ("customer_id", "ip_address", "start", "id")],
                             maxima={"earlier": F.struct("customer_id", "ip_address", "end", "id")})
    near = (F.col("earlier.customer_id").eqNullSafe(F.col("customer_id")) & (F.col("earlier.ip_address") == F.col("ip_address"))
            & (F.col("start") <= F.col("earlier.end") + F.make_dt_interval(hours=F.lit(hours))))
    groups = connected_components(latest.where(near).select("id", F.col("earlier.id").alias("other")), "id", "other")
    members = materialize(incidents.join(groups.withColumnRenamed("node", "id"), "id"), spark, "campaigns")
    devices = F.count_distinct(F.coalesce(F.concat(F.lit("="), "device_id"), F.lit("")))  # null counts as one device
    campaigns = members.groupBy("component").agg(
        F.min("window_start").alias("campaign_start"), F.max("incident_end").alias("campaign_end"), F.count(F.lit(1)).alias("campaign_incidents"),
        devices.alias("campaign_devices"), F.sum("threat_count").alias("campaign_threats")).where("campaign_devices > 1")
    return members.join(campaigns, "component").select(
        *GROUP_KEYS, F.col("window_start").alias("incident_start"), "incident_end", "threat_count",
        F.col("component").cast("string").alias("campaign_id"), "campaign_start", "campaign_end", "campaign_incidents", "campaign_devices",
        "campaign_threats")
