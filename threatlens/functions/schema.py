"""Schemas and column lists of the raw and summary tables: the names and types every job relies on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of an endpoint event, in wire order.  All are strings except
# threat_detected, a boolean.
EVENT_FIELDS: list[str] = [
    "event_id", "customer_id", "tenant_id", "device_id", "device_name", "device_type",
    "event_type", "event_category", "severity", "timestamp", "user", "process_name",
    "file_path", "action", "result", "ip_address", "os", "os_version", "threat_detected",
    "threat_type", "ingestion_timestamp", "source", "version",
]

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.BooleanType() if name == "threat_detected" else T.StringType(), True)
     for name in EVENT_FIELDS]
)

# Fields carried by landed batch files: customer_id through threat_type.
BATCH_FIELDS: list[str] = EVENT_FIELDS[1:EVENT_FIELDS.index("threat_type") + 1]
BATCH_SCHEMA = T.StructType([f for f in EVENT_SCHEMA.fields if f.name in BATCH_FIELDS])

# Broker lineage columns of the raw table, in table order.
LINEAGE_COLUMNS: list[str] = ["kafka_timestamp", "kafka_partition", "kafka_offset", "processing_timestamp"]
RAW_COLUMNS: list[str] = EVENT_FIELDS + LINEAGE_COLUMNS

CALENDAR_COLUMNS: list[str] = ["event_year", "event_month", "event_day", "event_hour"]
DATE_PARTITION_COLUMNS: list[str] = ["event_year", "event_month", "event_day"]

# The 32-column raw table with lineage, and the 29-column plain raw table.
LINEAGE_RAW_COLUMNS: list[str] = RAW_COLUMNS + ["event_timestamp"] + CALENDAR_COLUMNS
PLAIN_RAW_COLUMNS: list[str] = EVENT_FIELDS + ["event_time", "processing_time"] + CALENDAR_COLUMNS

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

GROUP_KEYS: list[str] = ["customer_id", "device_id"]

# Count metrics of every summary row, in table order.
COUNT_METRICS: list[str] = [
    "high_severity_count", "critical_severity_count", "medium_severity_count", "low_severity_count",
]
OUTCOME_METRICS: list[str] = ["blocked_count", "allowed_count"]
INDICATOR_METRICS: list[str] = ["failed_login_count", "malware_count", "data_exfiltration_count"]

# The 18 columns shared by all summary tables, in table order.
SUMMARY_COLUMNS: list[str] = (
    ["customer_id", "device_id", "device_name", "window_start", "window_end",
     "total_events", "threat_count", "threat_percentage"]
    + COUNT_METRICS + ["unique_threat_types"] + OUTCOME_METRICS + INDICATOR_METRICS
)
TUMBLING_COLUMNS: list[str] = SUMMARY_COLUMNS + ["window_duration_minutes"]
SLIDING_COLUMNS: list[str] = SUMMARY_COLUMNS + ["window_duration_minutes", "slide_interval_minutes"]
SESSION_COLUMNS: list[str] = SUMMARY_COLUMNS + ["session_duration_seconds", "event_burst_detected"]

# Table names the summary jobs append to.
def tumbling_table_name(minutes: int) -> str:
    return f"threat_summary_tumbling_{minutes}min"


def sliding_table_name(size_minutes: int) -> str:
    return f"threat_summary_sliding_{size_minutes}min"


def session_table_name(step_minutes: int) -> str:
    return f"threat_sessions_{step_minutes}min_gap"


def inactivity_table_name(gap_minutes: int) -> str:
    return f"threat_inactivity_sessions_{gap_minutes}min"
