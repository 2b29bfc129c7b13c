"""Blocked ordered frames agree with a plain per-group window, across block edges."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from threatlens.operators.sequence import over_preceding, with_positions


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    for g in ["a", "b", None]:
        for i in range(23):
            data.append((g, i // 3, i, (i * 7) % 5))
    # repeated rows and a group with one row
    data += [("a", 2, 6, 4), ("c", 0, 0, 1)]
    return spark.createDataFrame(data, "g string, day long, t long, v long")


@pytest.mark.parametrize("block_rows", [3, 4, 64])
def test_lag_and_trailing_stats_match_plain_window(rows, block_rows):
    order = [F.col("t"), F.col("v")]
    frame = {
        "prev": lambda w: F.lag("v").over(w),
        "mean": lambda w: F.avg("v").over(w.rowsBetween(-2, -1)),
        "sd": lambda w: F.stddev_samp("v").over(w.rowsBetween(-2, -1)),
    }
    got = over_preceding(rows, ["g"], order, frame, halo=2, bucket=F.col("day"), block_rows=block_rows)
    plain = Window.partitionBy("g").orderBy(*order)
    want = rows.withColumns({k: fn(plain) for k, fn in frame.items()})
    key = ["g", "t", "v", "prev", "mean", "sd"]
    assert sorted(got.select(*key).collect(), key=str) == sorted(want.select(*key).collect(), key=str)


def test_weighted_positions(spark):
    df = spark.createDataFrame([("a", 0, 1, 2), ("a", 0, 2, 1), ("a", 1, 3, 4), ("a", 3, 9, 1), (None, 0, 1, 5)],
                               "g string, day long, t long, n long")
    got = with_positions(df, ["g"], [F.col("t")], F.col("day"), weight="n")
    assert sorted((r.g, r.t, r._pos) for r in got.collect() if r.g) == [("a", 1, 2), ("a", 2, 3), ("a", 3, 7),
                                                                          ("a", 9, 8)]
    assert [r._pos for r in got.collect() if r.g is None] == [5]


def test_with_previous_window(spark):
    import datetime as dt

    from threatlens.operators.relational import with_previous_window

    t = dt.datetime(2024, 1, 16, 10)
    rows = [("d1", t, 1, 5), ("d1", t + dt.timedelta(minutes=1), 4, 5), ("d1", t + dt.timedelta(days=2), 2, 5),
            ("d2", t, 7, 9)]
    df = spark.createDataFrame(rows, "device_id string, window_end timestamp, threat_count long, total_events long")
    got = sorted((r.device_id, r.threat_count, r.prev_threat_count, r.threat_count_change)
                 for r in with_previous_window(df).collect())
    assert got == [("d1", 1, None, None), ("d1", 2, 4, -2), ("d1", 4, 1, 3), ("d2", 7, None, None)]
