"""Runnable ingest, publishing and table-upkeep jobs over the tables in a folder.

Tables read: ``event_envelopes`` (wire records of the event topic),
``endpoint_events`` (the landed raw table), ``event_batches`` (landed JSON
batch files), ``sliding_summaries`` (stored sliding windows).  Every job writes
under a new run folder of the session's shared checkpoint folder and returns
what it wrote, read back.  Streaming jobs run with an available-now trigger
here, so they stop once the input is consumed; the library functions default
to a 30-second processing-time trigger that runs until stopped.
Row counts of a run are reported through the logger of this module.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.functions.event_time import use_utc
from threatlens.functions.schema import (
    DATE_PARTITION_COLUMNS,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    LINEAGE_RAW_COLUMNS,
    PLAIN_RAW_COLUMNS,
    RAW_COLUMNS,
    session_table_name,
    sliding_table_name,
    tumbling_table_name,
)
from threatlens.operators import ingest, lookups, maintenance
from threatlens.operators import windows as W
from threatlens.plans.detections import threat_percentage_alerts as percentage_alerts
from threatlens.plans.investigations import distinct_events
from threatlens.sources import tables
from threatlens.sources.storage import materialize, new_run_folder
from threatlens.sources.topic import publish_records, read_event_stream
from threatlens.streaming import pipeline as P

log = logging.getLogger(__name__)

SNAPSHOT_AS_OF = "2026-03-15T00:00:00Z"
INVESTIGATED_CUSTOMER = "cust_00001"
INVESTIGATED_DATES = (dt.date(2026, 3, 10), dt.date(2026, 3, 12))


def _table(spark, data_dir, name):
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def envelope_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_event_stream(spark, data_dir, file_name="event_envelopes.parquet")


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])


def land_raw_events_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the topic into the lineage raw table and returns the table."""
    run = new_run_folder(spark, "land_raw_events_with_lineage")
    q = P.land_raw_events(envelope_stream(spark, data_dir), f"{run}/raw_events", f"{run}/checkpoints/raw_events",
                          "lineage", trigger="available_now")
    P.await_all([q])
    return tables.read_table(spark, f"{run}/raw_events", P.LINEAGE_RAW_SCHEMA).select(*LINEAGE_RAW_COLUMNS)


def land_raw_events_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the topic into the plain raw table and returns the table."""
    run = new_run_folder(spark, "land_raw_events_plain")
    q = P.land_raw_events(envelope_stream(spark, data_dir), f"{run}/raw_events", f"{run}/checkpoints/raw_events",
                          "plain", trigger="available_now")
    P.await_all([q])
    return tables.read_table(spark, f"{run}/raw_events", P.PLAIN_RAW_SCHEMA).select(*PLAIN_RAW_COLUMNS)


def quarantine_unparseable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the plain ingest with its quarantine side output and returns the quarantine table."""
    run = new_run_folder(spark, "quarantine_unparseable_payloads")
    stream = envelope_stream(spark, data_dir)
    qs = [P.land_raw_events(stream, f"{run}/raw_events", f"{run}/checkpoints/raw_events", "plain",
                            trigger="available_now"),
          P.land_quarantine(stream, f"{run}/quarantine", f"{run}/checkpoints/quarantine", trigger="available_now")]
    P.await_all(qs)
    return tables.read_table(spark, f"{run}/quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())


def threat_percentage_alerts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Streams the stored sliding summaries and appends an alert per window above the threshold."""
    use_utc(spark)
    run = new_run_folder(spark, "threat_percentage_alerts")
    schema = _table(spark, data_dir, "sliding_summaries").schema
    summaries = (spark.readStream.schema(schema).option("pathGlobFilter", "sliding_summaries.parquet")
                 .parquet(data_dir))
    q = P.stream_alerts(percentage_alerts(summaries, threshold), f"{run}/alerts", f"{run}/checkpoints/alerts",
                        trigger="available_now")
    P.await_all([q])
    return spark.read.schema(percentage_alerts(summaries, threshold).schema).parquet(f"{run}/alerts")


def backfill_raw_events_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the landed raw events into a new plain table partitioned by event date."""
    run = new_run_folder(spark, "backfill_raw_events_plain")
    plain = ingest.backfill_plain(_table(spark, data_dir, "endpoint_events"))
    tables.write_partitioned(plain, f"{run}/raw_events", DATE_PARTITION_COLUMNS)
    return tables.read_table(spark, f"{run}/raw_events", P.PLAIN_RAW_SCHEMA).select(*PLAIN_RAW_COLUMNS)


@dataclass
class BatchLoad:
    """Outcome of loading batch files: the table after the append, its row count, files with no rows."""

    table: DataFrame
    rows: int
    empty_files: DataFrame


def load_batch_files(batches: DataFrame, target: str) -> BatchLoad:
    """Decodes landed batch files with the declared schema and appends them to the raw table."""
    decoded = ingest.batch_file_events(batches)
    table, rows = tables.append_batch(decoded, target)
    empty = batches.join(decoded.select("batch_id").distinct(), "batch_id", "left_anti").select(
        "batch_id", "file_name", "received_at")
    return BatchLoad(table, rows, empty)


def load_event_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills events from the landed batch files and returns the loaded table.

    Files without rows are listed in the table ``empty_files`` beside it.
    """
    run = new_run_folder(spark, "load_event_batch_files")
    loaded = load_batch_files(_table(spark, data_dir, "event_batches"), f"{run}/batch_events")
    loaded.empty_files.write.parquet(f"{run}/empty_files")
    log.info("%d events loaded; files without events are in %s/empty_files", loaded.rows, run)
    return loaded.table


def replay_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the stored raw events back to the topic stand-in and returns the records sent."""
    run = new_run_folder(spark, "replay_events_to_topic")
    records = ingest.to_records(_table(spark, data_dir, "endpoint_events"))
    log.info("%d records sent", publish_records(records, f"{run}/topic"))
    return spark.read.parquet(f"{run}/topic")


def enrich_and_publish(events: DataFrame, target: str, source: str = "msk_data_generator",
                       version: str = "2.0", now=None, format: str = "parquet") -> tuple[DataFrame, int]:
    """Stamps events and publishes them; returns the published events decoded back, and the count."""
    enriched = ingest.enrich_events(events, source, version, now)
    sent = publish_records(ingest.to_records(enriched, EVENT_FIELDS + ["generated"]), target, format)
    spark = events.sparkSession
    return ingest.from_records(spark.read.format(format).load(target), ingest.ENRICHED_SCHEMA), sent


def enrich_and_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer path over the stored raw events: enrich, publish keyed by tenant, return what was sent."""
    run = new_run_folder(spark, "enrich_and_publish_events")
    published, sent = enrich_and_publish(_table(spark, data_dir, "endpoint_events"), f"{run}/topic")
    log.info("%d records sent", sent)
    return published


def raw_events_for_customer_days(spark: SparkSession, data_dir: str, customer_id: str = INVESTIGATED_CUSTOMER,
                                 dates=INVESTIGATED_DATES) -> DataFrame:
    """One customer's raw events on some event dates, read through date-partition pruning.

    The customer's events of these days are first laid out by event date (as the
    raw stream writes them); the read then filters on the partition columns.
    Readable event times sort as text, so the range of days reaches the first scan.
    """
    run = new_run_folder(spark, "raw_events_for_customer_days")
    wanted = F.col("timestamp").between(min(dates).isoformat(), (max(dates) + dt.timedelta(days=1)).isoformat())
    raw = ingest.with_date_parts(_table(spark, data_dir, "endpoint_events").where((F.col("customer_id") == customer_id) & wanted),
                                 "event_timestamp")
    tables.write_partitioned(raw, f"{run}/raw_events", DATE_PARTITION_COLUMNS)
    found = tables.read_raw_events(spark, f"{run}/raw_events", customer_id, dates, P.LINEAGE_RAW_SCHEMA)
    return found.select(*RAW_COLUMNS)


def raw_events_as_of(spark: SparkSession, data_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The raw table as it stood at ``as_of``."""
    return maintenance.events_as_of(_table(spark, data_dir, "endpoint_events"), as_of).select(*RAW_COLUMNS)


def append_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends decoded envelopes carrying a new ``agent_build`` field to a copy of the raw table."""
    run = new_run_folder(spark, "append_with_new_columns")
    target = f"{run}/raw_events"
    _table(spark, data_dir, "endpoint_events").select(*RAW_COLUMNS).write.mode("errorifexists").parquet(target)
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("agent_build", T.StringType(), True)])
    envelopes = _table(spark, data_dir, "event_envelopes").withColumnsRenamed(
        {"timestamp": "kafka_timestamp", "partition": "kafka_partition", "offset": "kafka_offset"})
    parsed = (ingest.parse_valid_events(envelopes, schema)
              .withColumn("agent_build", ingest.only_text("value", "agent_build"))
              .withColumn("processing_timestamp", F.current_timestamp())
              .select(*RAW_COLUMNS, "agent_build"))
    return maintenance.append_with_new_columns(parsed, target)


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the raw table into a new location with few files per event-date partition."""
    run = new_run_folder(spark, "compact_raw_table")
    raw = ingest.with_date_parts(_table(spark, data_dir, "endpoint_events").select(*RAW_COLUMNS), "_event_time")
    raw = raw.drop("_event_time", "event_hour")
    back = maintenance.compact_table(raw, f"{run}/raw_events", DATE_PARTITION_COLUMNS,
                                     ["kafka_partition", "kafka_offset"])
    return back.select(*RAW_COLUMNS)


def events_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the landed events, each once, to a clean table partitioned by event date and returns it."""
    target = f"{new_run_folder(spark, 'events_without_resends')}/events"
    clean = distinct_events(_table(spark, data_dir, "endpoint_events"))
    tables.write_partitioned(ingest.with_date_parts(clean).drop("event_time", "event_hour"), target, DATE_PARTITION_COLUMNS)
    return spark.read.schema(clean.schema).parquet(target).select(clean.columns)


def raw_table_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the raw table for lookups by customer or device and returns what each lookup reads."""
    target = new_run_folder(spark, "raw_table_for_lookups")
    columns = ["customer_id", "device_id"]
    lookups.write_for_lookups(_table(spark, data_dir, "endpoint_events"), target, columns)
    return lookups.lookup_costs(spark, target, columns)


def unparseable_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw rows whose event time cannot be read to a quarantine table and returns it."""
    run = new_run_folder(spark, "unparseable_event_times")
    bad = ingest.unparseable_event_times(_table(spark, data_dir, "endpoint_events"))
    tables.write_partitioned(bad, f"{run}/quarantine", ["reason"])
    written = spark.read.schema(bad.schema).parquet(f"{run}/quarantine")
    for row in unparseable_counts(written).collect():  # one row for each kind of reason
        log.info("%d rows: %s", row.rows, row.reason)
    return written.select("kafka_partition", "kafka_offset", "customer_id", "device_id", "timestamp", "reason")


def unparseable_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per reason of an event-time quarantine table."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def backfill_raw_and_summaries(envelopes: DataFrame, root: str, sizes=(5, 15, 30, 60)) -> dict[str, str]:
    """Batch reprocessing of history: wire records -> plain raw table -> all six summary tables.

    The batch counterpart of the live fan-out, for replaying weeks of records
    without holding their windows in stream state.  The raw table is written
    once (partitioned by event date) and read back; it is then aggregated once
    into per-minute partial states, from which every summary is merged.
    Returns the folder of each table written.
    """
    spark = envelopes.sparkSession
    raw_path = f"{root}/raw_events"
    tables.write_partitioned(ingest.raw_events_plain(envelopes), raw_path, DATE_PARTITION_COLUMNS)
    raw = tables.read_table(spark, raw_path, P.PLAIN_RAW_SCHEMA)
    out = {"raw_events": raw_path}
    # One scan and one shuffle of the raw table: per-minute partial states,
    # written once; every summary is merged from them.
    minute = materialize(W.tumbling_state(raw, 1), spark, "minute_states")
    summaries = {tumbling_table_name(n): W.tumbling_from_state(minute, n) for n in sizes}
    summaries[sliding_table_name(5)] = W.sliding_from_state(minute, 5, 1)
    summaries[session_table_name(5)] = W.cumulative_from_state(minute, 5, 12)
    out |= {name: f"{root}/{name}" for name in summaries}
    tables.write_at_once(spark, [partial(tables.write_summary, summary, out[name], replace=True) for name, summary in summaries.items()])
    return out


def backfill_raw_and_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocesses the stored wire records in batch into the raw and summary tables; returns row counts."""
    run = new_run_folder(spark, "backfill_raw_and_summaries")
    return table_sizes(spark, backfill_raw_and_summaries(_table(spark, data_dir, "event_envelopes"), run))


def table_sizes(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """(table_name, rows) of tables given by their folders."""
    counts = [spark.read.schema("device_id string").parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name, path in folders.items()]
    return reduce(DataFrame.unionByName, counts)
