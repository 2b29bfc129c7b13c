"""Ingest transforms: wire records to raw-table rows, enrichment and publishing records.

Two raw layouts exist.  The lineage layout (32 columns) keeps one row per wire
record, undecodable ones as rows of nulls, plus the broker's timestamp,
partition and offset.  The plain layout (29 columns) skips records that are not
JSON objects and stamps a processing time instead.  Both add the parsed event
time and its UTC calendar parts, and are partitioned by event year, month, day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.functions.event_time import calendar_parts, parse_event_time
from threatlens.functions.json_codec import (
    decode_event,
    decode_if_object,
    decode_object,
    encode_event,
    encode_key,
    event_fields,
    is_json_object,
    is_one_document,
    payload_problem,
    payload_text,
    quoted_numbers,
)
from threatlens.functions.schema import (
    BATCH_FIELDS,
    BATCH_SCHEMA,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    LINEAGE_RAW_COLUMNS,
    PLAIN_RAW_COLUMNS,
    RAW_COLUMNS,
)
from threatlens.operators.relational import instant


def _now(now) -> Column:
    return F.current_timestamp() if now is None else instant(now)


def parse_events(envelopes: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """One row per envelope with the decoded event fields (all null when undecodable)."""
    fields = [f.name for f in schema.fields]
    return envelopes.withColumn("_event", decode_event(payload_text("value"), schema)).select(
        *event_fields("_event", fields), *[c for c in envelopes.columns if c not in fields])


def parse_valid_events(envelopes: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """As :func:`parse_events`, but skips envelopes whose value is not a JSON object."""
    fields = [f.name for f in schema.fields]
    return envelopes.select(F.inline(decode_if_object(payload_text("value"), schema)), *[c for c in envelopes.columns if c not in fields])


def raw_events_with_lineage(envelopes: DataFrame, now=None) -> DataFrame:
    """The 32-column raw rows: event fields, broker lineage, processing time, event time, calendar."""
    ev = (envelopes.withColumnsRenamed({"timestamp": "kafka_timestamp", "partition": "kafka_partition",
                                        "offset": "kafka_offset"})
          .withColumn("_event", decode_event(payload_text("value")))
          .select(*event_fields("_event"), "kafka_timestamp", "kafka_partition", "kafka_offset")
          .withColumn("processing_timestamp", _now(now))
          .withColumn("event_timestamp", parse_event_time("timestamp")))
    return ev.withColumns(calendar_parts("event_timestamp")).select(*LINEAGE_RAW_COLUMNS)


def raw_events_plain(envelopes: DataFrame, now=None, arrival: bool = False) -> DataFrame:
    """The 29-column raw rows from envelopes holding JSON objects; others are skipped.

    With ``arrival``, the broker time of the record follows as ``kafka_timestamp``.
    """
    broker_time = [F.col("timestamp").alias("kafka_timestamp")] if arrival else []
    ev = (parse_valid_events(envelopes.select("value", *broker_time))
          .withColumn("event_time", parse_event_time("timestamp"))
          .withColumn("processing_time", _now(now)))
    return ev.withColumns(calendar_parts("event_time")).select(*PLAIN_RAW_COLUMNS, *["kafka_timestamp"] * arrival)


def quarantined_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every envelope the plain ingest skips, unchanged, with the reason."""
    tagged = envelopes.withColumn("reason", payload_problem("value"))
    return tagged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason")


def backfill_plain(raw: DataFrame) -> DataFrame:
    """Landed lineage rows rewritten into the 29-column plain layout.

    The event fields are copied, the event time re-parsed, and the processing
    time taken from ``processing_timestamp``.
    """
    ev = (raw.withColumn("event_time", parse_event_time("timestamp"))
          .withColumn("processing_time", F.col("processing_timestamp")))
    return ev.withColumns(calendar_parts("event_time")).select(*PLAIN_RAW_COLUMNS)


def with_date_parts(raw: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Raw rows plus parsed event time and calendar parts (for date-partitioned layouts)."""
    if time_col not in raw.columns:
        raw = raw.withColumn(time_col, parse_event_time("timestamp"))
    return raw.withColumns(calendar_parts(time_col))


def unparseable_event_times(raw: DataFrame) -> DataFrame:
    """Raw rows whose event time cannot be read: 'missing' text or 'malformed' text."""
    bad = raw.where(parse_event_time("timestamp").isNull())
    reason = F.when(F.col("timestamp").isNull(), F.lit("missing")).otherwise(F.lit("malformed"))
    return bad.select("kafka_partition", "kafka_offset", "customer_id", "device_id", "timestamp",
                      reason.alias("reason"))


def ingestion_text(now: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` when the microseconds are not zero, no zone."""
    whole = F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(now) % F.lit(1_000_000)
    return F.when(micros == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def enrich_events(events: DataFrame, source: str = "msk_data_generator", version: str = "2.0",
                  now: str | dt.datetime | None = None) -> DataFrame:
    """Stamps ingestion time, source and version, and adds ``generated = true``."""
    return events.select(*[c for c in EVENT_FIELDS]).withColumns({
        "ingestion_timestamp": ingestion_text(_now(now)),
        "source": F.lit(source),
        "version": F.lit(version),
        "generated": F.lit(True),
    })


ENRICHED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("generated", T.BooleanType(), True)])


def to_records(events: DataFrame, fields: list[str] = EVENT_FIELDS, key: str = "tenant_id") -> DataFrame:
    """Topic records: key = tenant id bytes (null when null or empty), value = JSON object bytes."""
    return events.select(encode_key(key).alias("key"), encode_event(fields).alias("value"))


def from_records(records: DataFrame, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Decodes topic records back into event fields (the inverse of :func:`to_records`)."""
    return records.withColumn("_event", decode_event(payload_text("value"), schema)).select(
        *event_fields("_event", [f.name for f in schema.fields]))


def batch_file_events(batches: DataFrame) -> DataFrame:
    """Events of landed JSON batch files, one row per object element, with its position.

    A body is one JSON document: an array gives one row per element that is an
    object (``position`` is the 1-based index among all elements), a single
    object gives one row at position 1, anything else (empty, invalid or
    truncated text, other top-level values) gives no rows.  Elements are
    decoded with the same declared schema and rules as wire payloads.
    """
    body = F.col("body")
    elements = (F.when(is_json_object(body), F.array(body))
                .when(is_one_document(body), F.from_json(quoted_numbers(body), "array<string>")))  # as text, numbers would change
    items = (batches.select("batch_id", "file_name", F.posexplode(elements).alias("pos", "item"))
             .where(is_json_object(F.col("item"))))
    decoded = items.withColumn("_event", decode_object(F.col("item"), BATCH_SCHEMA))
    return decoded.select(
        "batch_id", "file_name", (F.col("pos") + 1).cast("int").alias("position"),
        *event_fields("_event", BATCH_FIELDS), parse_event_time(F.col("_event.timestamp")).alias("event_time"))


def only_text(value: str, field: str) -> Column:
    """A payload's field if it is a JSON string, else null; numbers and other values have no text of their own."""
    found = F.from_json(payload_text(value), f"{field} variant")[field]
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def raw_columns(df: DataFrame) -> DataFrame:
    """The 27 columns of the landed raw table, in table order."""
    return df.select(*RAW_COLUMNS)
