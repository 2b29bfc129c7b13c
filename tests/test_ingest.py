"""Decoding wire records and batch files, encoding records, and enrichment."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from threatlens.functions.event_time import parse_event_time
from threatlens.functions.json_codec import payload_problem
from threatlens.functions.schema import ENVELOPE_SCHEMA, EVENT_FIELDS, LINEAGE_RAW_COLUMNS, PLAIN_RAW_COLUMNS
from threatlens.operators import ingest
from tests.support import make_events

# Payloads as producers and broken producers send them; all made up for the tests.
GOOD = {"event_id": "evt_1", "customer_id": "cust_00001", "device_id": "device_1", "severity": "HIGH",
        "timestamp": "2024-01-16T10:30:00Z", "threat_detected": True, "user": "josé@example.com",
        "generated": True}
PAYLOADS = [
    ("good", json.dumps(GOOD).encode()),
    ("raw_unicode", json.dumps({"user": "rémy"}, ensure_ascii=False).encode("utf-8")),
    ("bad", b"{bad"),
    ("empty", b""),
    ("null_value", None),
    ("json_null", b"null"),
    ("array", b'[{"customer_id": "c"}]'),
    ("empty_object", b"{}"),
    ("truncated", b'{"customer_id": "c", "device_id": "d'),
    ("string_bool", b'{"customer_id": "c", "threat_detected": "true"}'),
    ("number_in_string", b'{"os_version": 15, "customer_id": "c"}'),
    ("not_utf8", b'{"customer_id": "\xff\xfe"}'),
    ("padded", b'  {"customer_id": "p"}  '),
]


@pytest.fixture(scope="module")
def envelopes(spark):
    ts = dt.datetime(2024, 1, 16, 10, 31)
    rows = [(name.encode(), value, "endpoint_logs", 0, i, ts, 0) for i, (name, value) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def by_offset(df, col="kafka_offset"):
    return {r[col]: r for r in df.collect()}


def test_lineage_keeps_every_record(envelopes):
    raw = ingest.raw_events_with_lineage(envelopes)
    assert raw.columns == LINEAGE_RAW_COLUMNS
    rows = by_offset(raw)
    assert len(rows) == len(PAYLOADS)
    names = [n for n, _ in PAYLOADS]
    good = rows[names.index("good")]
    assert (good.customer_id, good.threat_detected, good.user) == ("cust_00001", True, "josé@example.com")
    assert good.event_timestamp == dt.datetime(2024, 1, 16, 10, 30)
    assert (good.event_year, good.event_month, good.event_day, good.event_hour) == (2024, 1, 16, 10)
    for n in ["bad", "empty", "null_value", "json_null", "array", "empty_object", "truncated", "not_utf8"]:
        r = rows[names.index(n)]
        assert all(r[f] is None for f in EVENT_FIELDS), n
        assert r.kafka_offset == names.index(n)
    sb = rows[names.index("string_bool")]
    assert (sb.customer_id, sb.threat_detected) == ("c", None)
    assert rows[names.index("number_in_string")].os_version == "15"
    assert rows[names.index("raw_unicode")].user == "rémy"
    assert rows[names.index("padded")].customer_id == "p"


def test_plain_and_quarantine_partition_the_records(envelopes):
    plain = ingest.raw_events_plain(envelopes)
    assert plain.columns == PLAIN_RAW_COLUMNS
    quarantined = {r.key.decode(): r.reason for r in ingest.quarantined_envelopes(envelopes).collect()}
    assert quarantined == {"bad": "not_json", "empty": "not_json", "null_value": "null_value",
                           "json_null": "not_object", "array": "not_object", "truncated": "not_json",
                           "not_utf8": "not_json"}
    assert plain.count() + len(quarantined) == len(PAYLOADS)
    all_null = F.lit(True)
    for f in EVENT_FIELDS:
        all_null = all_null & F.col(f).isNull()
    assert plain.where(all_null).count() == 1  # the empty object


def test_payload_problem_reasons(spark):
    df = spark.createDataFrame([(b'"text"',), (b"12",), (b"[]",), (b'{"a":1}',)], "value binary")
    assert [r.p for r in df.select(payload_problem("value").alias("p")).collect()] == [
        "not_object", "not_object", "not_object", None]


@pytest.mark.parametrize("text,ok", [
    ("2024-01-16T10:30:00Z", True), ("2024-01-16T10:30:00.123Z", False), ("2024-01-16T10:30:00+02:00", False),
    ("2024-02-30T10:30:00Z", False), ("1705401000", False), (" 2024-01-16T10:30:00Z", False), ("bad", False),
    (None, False)])
def test_event_time_pattern(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("p")).first().p
    assert (got is not None) == ok


def test_records_round_trip(spark):
    rows = [{"event_id": "e1", "tenant_id": "tenant_a", "user": "über@example.com", "threat_detected": False},
            {"event_id": "e2", "tenant_id": "", "threat_detected": None},
            {"event_id": None, "tenant_id": None}]
    events = make_events(spark, rows)
    records = ingest.to_records(events)
    keys = [r.key for r in records.collect()]
    assert keys == [b"tenant_a", None, None]
    value = json.loads(records.first().value.decode("utf-8"))
    assert sorted(value) == sorted(EVENT_FIELDS) and value["file_path"] is None and value["threat_detected"] is False
    back = ingest.from_records(records)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, events.select(*EVENT_FIELDS).collect()),
                                                                 key=str)


@pytest.mark.parametrize("now,text", [
    ("2026-03-28T12:00:00Z", "2026-03-28T12:00:00"),
    ("2026-03-28T12:00:00.000250Z", "2026-03-28T12:00:00.000250"),
])
def test_enrichment(spark, now, text):
    events = make_events(spark, [{"event_id": "e1", "source": "old", "tenant_id": "t"}])
    out = ingest.enrich_events(events, "msk_data_generator", "2.0", now=now).first()
    assert (out.ingestion_timestamp, out.source, out.version, out.generated) == (text, "msk_data_generator", "2.0",
                                                                                 True)


def test_batch_files(spark):
    bodies = [
        (1, "f1", '[\n {"customer_id": "a", "threat_detected": true},\n 5,\n {"customer_id": "b", "os_version": 15}\n]'),
        (2, "f2", '{"customer_id": "c", "timestamp": "2024-01-16T10:30:00Z"}'),
        (3, "f3", "[]"), (4, "f4", ""), (5, "f5", '[{"customer_id": "x"'), (6, "f6", "null"), (7, "f7", "[1, 2]"),
    ]
    df = spark.createDataFrame(bodies, "batch_id long, file_name string, body string")
    got = [(r.batch_id, r.position, r.customer_id, r.os_version, r.threat_detected, r.event_time)
           for r in ingest.batch_file_events(df).orderBy("batch_id", "position").collect()]
    assert got == [(1, 1, "a", None, True, None), (1, 3, "b", "15", None, None),
                   (2, 1, "c", None, None, dt.datetime(2024, 1, 16, 10, 30))]


def test_batch_files_match_python_decoder(spark):
    from tests.support import data_dir

    batches = spark.read.parquet(f"{data_dir('sf0.01')}/event_batches.parquet")
    expected = 0
    for r in batches.select("body").collect():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        items = doc if isinstance(doc, list) else [doc] if isinstance(doc, dict) else []
        expected += sum(isinstance(x, dict) for x in items)
    assert ingest.batch_file_events(batches).count() == expected > 0


# Payloads made up for the tests: what is one complete JSON object, and the reason where it isn't.
@pytest.mark.parametrize("text, problem", [
    ('{"a":1}', None), (' {"a":1} \n', None), ("{}", None), ('{"a":1,"a":2}', None),
    ('{"a":1} junk', "not_json"), ("{'a':1}", "not_json"), ('{"a":1}{"b":2}', "not_json"), ('{"a":1},{"b":2}', "not_json"),
    ('{"device_id":"x"}]', "not_json"), ('{"device_id":"x"}] junk', "not_json"), ('{"device_id":"x"}}', "not_json"),
    ('{"a":1},"b":{}', "not_json"), ('{"a":"x","b":"y",}', "not_json"), ('{"a":NaN}', "not_json"), ('{"a":"x" "b":"y"}', "not_json"),
    ('{"a":"tab\there"}', "not_json"), ('{"a":"\\q"}', "not_json"), ('{"a":"\\u12"}', "not_json"), ('"text"', "not_object"),
    ('[{"a":1}]', "not_object"), ("null", "not_object"), ("12", "not_object"), ("", "not_json"), ('{"a":', "not_json")])
def test_only_complete_objects_are_events(spark, text, problem):
    row = spark.createDataFrame([(text,)], "value string").select(payload_problem("value").alias("p")).first()
    assert row.p == problem


def test_batch_files_keep_events_with_repeated_keys_and_skip_broken_bodies(spark):
    bodies = ['[{"customer_id":"a","customer_id":"b"},3,{"customer_id":"c"}]', '[{"customer_id":"a"}] junk', '{"customer_id":"d"}',
              "[]", "", '[{"customer_id":"a"},{"cust', None]
    batches = spark.createDataFrame([(i, "f", b) for i, b in enumerate(bodies)], "batch_id long, file_name string, body string")
    found = ingest.batch_file_events(batches).select("batch_id", "position", "customer_id").collect()
    assert sorted(map(tuple, found)) == [(0, 1, "b"), (0, 3, "c"), (2, 1, "d")]


def test_only_text_fields_count_as_text(spark):
    rows = spark.createDataFrame([('{"build":7}',), ('{"build":"7"}',), ('{"build":{"a":1}}',), ("{}",)], "value string")
    assert [r[0] for r in rows.select(ingest.only_text("value", "build")).collect()] == [None, "7", None, None]


@pytest.mark.parametrize("text", ["2024-01-16t10:30:00Z", "2024-01-16T10:30:00z"])
def test_event_times_need_upper_case_letters(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_event_time("t")).first()[0] is None


@pytest.mark.parametrize("value, decoded", [
    ('"true"', "true"), ("true", None), ("false", None), ('{"x": "y"}', None), ('["x"]', None), ("[]", None), ("null", None), ("15", "15"),
    ("10.10", "10.10"), ("1e3", "1e3"), ("-0", "-0"), ("-1.50E+2", "-1.50E+2"), ("123456789012345678901234567890", "123456789012345678901234567890"),
    ('"10.10"', "10.10"), (r'"say \"os\": 5, or \\"', 'say "os": 5, or \\'), ('"{"', "{"), (r'"\u00e9\n"', "é\n"), ('""', "")])
def test_string_fields_keep_texts_and_numbers_alone(spark, value, decoded):
    # Made-up payloads, with the field alone, beside plain fields, and beside one that is a number or nested.
    for rest in ("", ', "customer_id": "c", "generated": true, "threat_detected": true',
                 ', "customer_id": "c", "threat_detected": true, "n": {"os": 7.0, "customer_id": [1]}, "version": 2.50'):
        text = f'{{"os": {value}{rest}}}'
        row = ingest.parse_valid_events(spark.createDataFrame([(text.encode(),)], "value binary")).first()
        assert row.os == decoded, text
        assert (row.customer_id, row.threat_detected, row.version) == (
            "c" if rest else None, True if rest else None, "2.50" if "2.50" in rest else None), text


def test_batch_files_keep_numbers_as_sent(spark):
    body = '[{"customer_id": "c", "os_version": 10.10, "device_id": {"x": 1}}, 5, "x"]'  # made up
    row = ingest.batch_file_events(spark.createDataFrame([(1, "f", body)], "batch_id long, file_name string, body string")).collect()
    assert [(r.position, r.customer_id, r.os_version, r.device_id) for r in row] == [(1, "c", "10.10", None)]


def test_each_payload_is_tested_once_and_only_objects_give_rows(spark):
    # Made-up payloads.
    texts = ['{"event_id": "a", "threat_detected": true}', '{"event_id": 1.50}', '{"event_id": true}', "{}", "[1]", "", '{"event_id": "b"} x', None]
    envelopes = spark.createDataFrame([(None if t is None else t.encode(), i) for i, t in enumerate(texts)], "value binary, offset long")
    found = ingest.parse_valid_events(envelopes)
    assert [(r.offset, r.event_id, r.threat_detected) for r in found.orderBy("offset").collect()] == [
        (0, "a", True), (1, "1.50", None), (2, None, None), (3, None, None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(") == 1
