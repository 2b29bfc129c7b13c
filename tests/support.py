"""Helpers shared by the tests: table folders, DuckDB views and row-multiset comparison."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        return _canon(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.10g}")
    return str(v)


def canonical_rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    cols = [pdf[c].astype(object).tolist() for c in columns]
    return Counter(tuple(_canon(v) for v in row) for row in zip(*cols)) if cols else Counter()


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    cols = df.columns
    return cols, Counter(tuple(_canon(r[i]) for i in range(len(cols))) for r in rows)


def assert_same_rows(df, sql: str, folder: str, min_rows: int = 0) -> int:
    cols, got = spark_rows(df)
    want = canonical_rows(duckdb_rows(sql, folder), cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
    n = sum(got.values())
    assert n >= min_rows, f"expected at least {min_rows} rows, got {n}"
    return n


def make_events(spark, rows: list[dict]):
    """A raw-event frame (23 event fields plus lineage) from partial dicts; unset fields are null.

    The events are made up for the tests.
    """
    from threatlens.functions.schema import EVENT_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType(EVENT_SCHEMA.fields + [
        T.StructField("kafka_timestamp", T.TimestampType()), T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()), T.StructField("processing_timestamp", T.TimestampType())])
    data = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("kafka_partition", 0)
        r.setdefault("kafka_offset", i)
        data.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)
