"""Randomized checks of the skew-safe algorithms against plain computations."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import make_events
from threatlens.operators import windows as W
from threatlens.operators.sequence import over_preceding

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2024, 1, 16)


def plain_sessions(times, gap):
    out = []
    for t in sorted(times):
        if out and (t - out[-1][1]).total_seconds() <= gap:
            out[-1] = (out[-1][0], t, out[-1][2] + 1)
        else:
            out.append((t, t, 1))
    return out


@SLOW
@given(offsets=st.lists(st.integers(0, 4000), min_size=1, max_size=40),
       other=st.lists(st.integers(0, 4000), max_size=10),
       gap=st.sampled_from([60, 299, 300, 600]))
def test_sessions_equal_plain_scan(spark, offsets, other, gap):
    rows = [{"customer_id": "c", "device_id": "d", "timestamp": (BASE + dt.timedelta(seconds=s)).strftime(
        "%Y-%m-%dT%H:%M:%SZ")} for s in offsets]
    rows += [{"customer_id": None, "device_id": None, "timestamp": (BASE + dt.timedelta(seconds=s)).strftime(
        "%Y-%m-%dT%H:%M:%SZ")} for s in other]
    got = W.session_summary(make_events(spark, rows), gap).collect()
    for key, sec in (("d", offsets), (None, other)):
        mine = sorted((r.window_start, r.window_end - dt.timedelta(seconds=gap), r.total_events)
                      for r in got if r.device_id == key)
        assert mine == plain_sessions([BASE + dt.timedelta(seconds=s) for s in sec], gap)


@SLOW
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 50), st.integers(0, 9)),
                       min_size=1, max_size=60),
       block=st.integers(3, 9), halo=st.integers(1, 2), day=st.integers(1, 20))
def test_blocked_frames_equal_plain_window(spark, values, block, halo, day):
    # A unique tiebreaker keeps the row order total, so both sides see one order.
    data = [(g, t, v, i) for i, (g, t, v) in enumerate(values)]
    df = spark.createDataFrame(data, "g string, t long, v long, i long")
    order = [F.col("t"), F.col("v"), F.col("i")]
    frame = {"prev": lambda w: F.lag("v").over(w),
             "total": lambda w: F.sum("v").over(w.rowsBetween(-halo, -1))}
    got = over_preceding(df, ["g"], order, frame, halo=halo, bucket=F.floor(F.col("t") / day), block_rows=block)
    plain = Window.partitionBy("g").orderBy(*order)
    want = df.withColumns({k: fn(plain) for k, fn in frame.items()})
    cols = ["g", "t", "v", "i", "prev", "total"]
    assert sorted(got.select(*cols).collect(), key=str) == sorted(want.select(*cols).collect(), key=str)
