"""Table upkeep and the physical plans behind the jobs."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.support import data_dir, make_events, spark_rows
from threatlens.functions.schema import DATE_PARTITION_COLUMNS, RAW_COLUMNS
from threatlens.operators import ingest, lookups, maintenance
from threatlens.operators import windows as W
from threatlens.plans import ingest_jobs, jobs
from threatlens.sources import tables


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/endpoint_events.parquet")


def test_compaction_keeps_rows_and_is_repeatable(spark, raw, tmp_path):
    parts = ingest.with_date_parts(raw.select(*RAW_COLUMNS), "_t").drop("_t", "event_hour")
    once = maintenance.compact_table(parts, str(tmp_path / "once"), DATE_PARTITION_COLUMNS,
                                     ["kafka_partition", "kafka_offset"], files=3)
    twice = maintenance.compact_table(once, str(tmp_path / "twice"), DATE_PARTITION_COLUMNS,
                                      ["kafka_partition", "kafka_offset"], files=2)
    assert spark_rows(once.select(*RAW_COLUMNS))[1] == spark_rows(raw.select(*RAW_COLUMNS))[1]
    assert spark_rows(twice.select(*RAW_COLUMNS))[1] == spark_rows(raw.select(*RAW_COLUMNS))[1]
    with pytest.raises(Exception):
        maintenance.compact_table(parts, str(tmp_path / "once"), DATE_PARTITION_COLUMNS, ["kafka_offset"])


def test_append_with_new_columns(spark, tmp_path):
    target = str(tmp_path / "raw")
    old = make_events(spark, [{"event_id": "old"}])
    old.write.parquet(target)
    new = make_events(spark, [{"event_id": "new"}]).withColumn("agent_build", F.lit("b7"))
    after = maintenance.append_with_new_columns(new.select("agent_build", *old.columns), target)
    got = {r.event_id: r.agent_build for r in after.collect()}
    assert got == {"old": None, "new": "b7"}
    assert after.columns[-1] == "agent_build"


def test_events_as_of_grows(spark, raw):
    early = maintenance.events_as_of(raw, "2026-03-10T00:00:00Z")
    late = maintenance.events_as_of(raw, "2026-03-20T00:00:00Z")
    assert early.exceptAll(late).count() == 0
    assert early.count() <= late.count()


def test_partition_pruning_on_customer_days(spark):
    df = ingest_jobs.raw_events_for_customer_days(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "event_year" in pruned and "= 2026" in pruned


def test_date_filter_range_expands_days():
    cond = str(tables.date_partition_filter((dt.date(2026, 2, 27), dt.date(2026, 3, 2))))
    assert cond.count("event_day") == 4


@pytest.mark.parametrize("summary", [
    lambda spark, folder: W.tumbling_summary(jobs.events(spark, folder)), lambda spark, folder: W.sliding_summary(jobs.events(spark, folder)),
    lambda spark, folder: W.session_summary(jobs.events(spark, folder)), jobs.incident_timeline, jobs.threat_count_change, jobs.device_risk])
def test_plans_have_no_python_and_prune_columns(spark, summary):
    df = summary(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema" in s for s in scans)


def test_scan_reads_only_needed_columns(spark):
    df = W.tumbling_summary(jobs.events(spark, data_dir("sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "file_path" not in read and "ip_address" not in read and "severity" in read


def test_schema_of_raw_tables():
    from threatlens.streaming.pipeline import LINEAGE_RAW_SCHEMA, PLAIN_RAW_SCHEMA

    assert len(LINEAGE_RAW_SCHEMA.fields) == 32 and len(PLAIN_RAW_SCHEMA.fields) == 29
    assert isinstance(LINEAGE_RAW_SCHEMA["kafka_offset"].dataType, T.LongType)


def test_batch_backfill_writes_raw_and_all_summaries(spark, tmp_path):
    envelopes = spark.read.parquet(f"{data_dir('sf0.001')}/event_envelopes.parquet")
    written = ingest_jobs.backfill_raw_and_summaries(envelopes, str(tmp_path))
    assert len(written) == 7
    raw = ingest.raw_events_plain(envelopes)
    assert spark.read.parquet(written["raw_events"]).count() == raw.count()
    direct = {f"threat_summary_tumbling_{n}min": W.tumbling_summary(raw, n) for n in (5, 15, 30, 60)}
    direct["threat_summary_sliding_5min"] = W.sliding_summary(raw)
    direct["threat_sessions_5min_gap"] = W.cumulative_summary(raw)
    for name, want in direct.items():
        assert spark_rows(tables.read_summary(spark, written[name], want.schema))[1] == spark_rows(want)[1], name


def test_summary_tables_keep_empty_and_numeric_customers(spark, tmp_path):
    events = make_events(spark, [{"customer_id": c, "device_id": "d", "timestamp": "2024-01-16T10:00:00Z"} for c in ("", "00012", None, "a b")])
    want = W.tumbling_summary(events)
    tables.write_summary(want, str(tmp_path / "t"))
    assert spark_rows(tables.read_summary(spark, str(tmp_path / "t"), want.schema)) == spark_rows(want)
    for customer in ("", "00012"):
        assert [r.customer_id for r in tables.read_summary(spark, str(tmp_path / "t"), want.schema, customer).collect()] == [customer]


def test_jobs_report_what_they_wrote(spark, caplog):
    folder = data_dir("sf0.001")
    with caplog.at_level("INFO", logger=ingest_jobs.__name__):
        sent = ingest_jobs.replay_events_to_topic(spark, folder).count()
        assert f"{sent} records sent" in caplog.text
        loaded = ingest_jobs.load_event_batch_files(spark, folder).count()
        assert f"{loaded} events loaded" in caplog.text
        caplog.clear()
        unreadable = ingest_jobs.unparseable_event_times(spark, folder).count()
        assert sum(int(r.getMessage().split()[0]) for r in caplog.records) == unreadable


def test_lookups_read_few_files_and_find_every_row(spark, tmp_path):
    rows = [(None if i % 50 == 0 else "busy" if i % 3 == 0 else f"c{i % 90:02d}", None if i % 70 == 0 else f"d{i * 7 % 500:03d}", i) for i in range(6000)]
    table = spark.createDataFrame(rows, "customer_id string, device_id string, n int")
    columns, target = ["customer_id", "device_id"], str(tmp_path / "lookups")
    lookups.write_for_lookups(table, target, columns)
    files = spark.read.parquet(f"{target}/files").collect()
    assert spark_rows(spark.read.parquet(f"{target}/rows").select(table.columns))[1] == spark_rows(table)[1]
    costs = {(r.lookup_column, r.lookup_value): r for r in lookups.lookup_costs(spark, target, columns).collect()}
    for k, column in enumerate(columns):
        count = Counter(r[k] for r in rows if r[k] is not None)
        assert {v: r.matching_rows for (c, v), r in costs.items() if c == column} == count
        own = [(costs[column, v].files_to_read, sum(f[f"least_{column}"] is not None and f[f"least_{column}"] <= v <= f[f"most_{column}"]
                                                     for f in files)) for v in count]
        assert all(a == b for a, b in own) and {r.files_total for r in costs.values()} == {len(files)} and len(files) >= 50
        assert sum(a / len(files) - count[v] / len(rows) for (a, _), v in zip(own, count)) / len(count) < 0.33
        for value in [next(iter(count)), "nobody"]:
            assert lookups.look_up(spark, target, column, value, table).count() == count[value]
