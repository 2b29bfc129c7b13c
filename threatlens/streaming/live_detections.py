"""Detections that keep up with live tables: trends of every closed window, and closed incidents with their events.

Both read what the pipeline has written, so they restart on their own from their
checkpoints.  Results equal those of the batch functions of the same purpose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threatlens.functions.schema import DATE_PARTITION_COLUMNS, GROUP_KEYS
from threatlens.plans.detections import incident_evidence
from threatlens.sources.tables import append_stream, with_trigger

HISTORY = 12
DEVICE_GROUPS = 1024  # a call of Python takes milliseconds, so devices share one
TREND_SCHEMA = ("customer_id string, device_id string, window_start timestamp, window_end timestamp, total_events bigint, "
                "threat_count bigint, threats_per_minute double, previous_threat_count bigint, trend string, escalating boolean, "
                "trailing_mean double, spike boolean")


def device_trends(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The trends of the newly closed windows of one group of devices.

    The state holds the threat counts of the last HISTORY windows of each device, oldest first.
    """
    customers, devices, known = state.get if state.exists else ([], [], [])
    sizes = [len(counts) for counts in known]
    earlier = pd.DataFrame({"customer_id": np.repeat(np.array(customers, dtype=object), sizes),
                            "device_id": np.repeat(np.array(devices, dtype=object), sizes)})
    new = pd.concat(list(frames), ignore_index=True)
    ids = pd.concat([earlier, new[GROUP_KEYS]], ignore_index=True)
    device = ids.groupby(GROUP_KEYS, dropna=False, sort=False).ngroup().to_numpy()
    ends = np.concatenate([np.full(len(earlier), np.iinfo(np.int64).min), new["window_end"].astype("int64")])
    order = np.lexsort((ends, device))  # stable, so earlier windows keep their order
    counts = np.array([c for of_device in known for c in of_device] + new["threat_count"].tolist(), dtype=object)[order]  # whole numbers of any size
    starts = np.flatnonzero(np.diff(device[order], prepend=-1))
    stops = np.append(starts[1:], len(order))
    last = ids.iloc[order[starts]].astype(object)
    last = last.where(last.notna(), None)
    state.update((last["customer_id"].tolist(), last["device_id"].tolist(),
                  [counts[max(start, stop - HISTORY):stop].tolist() for start, stop in zip(starts, stops)]))

    at = np.flatnonzero(order >= len(earlier))
    begin = np.repeat(starts, stops - starts)[at]
    since = np.maximum(at - HISTORY, begin)
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * counts))
    n, total, square, own = (at - since).astype(object), sums[at] - sums[since], squares[at] - squares[since], counts[at]
    above = n * own - total
    first = at == begin
    previous = np.where(first, 0, counts[at - 1])
    rows = new.iloc[order[at] - len(earlier)].reset_index(drop=True)
    rows["threats_per_minute"] = own.astype(float) / rows["window_duration_minutes"]
    rows["previous_threat_count"] = pd.array(np.where(first, None, previous), dtype="Int64")
    rows["trend"] = np.where(first, None, np.select([(own > previous).astype(bool), (own < previous).astype(bool)], ["rising", "falling"], "steady"))
    rows["escalating"] = ~first & (2 * own > 3 * previous).astype(bool)
    rows["trailing_mean"] = np.where(first, None, total / np.maximum(n, 1)).astype(float)
    rows["spike"] = ((n >= 2) & (above > 0) & (above * above * (n - 1) > 9 * n * (n * square - total * total))).astype(bool)
    yield rows[TREND_COLUMNS]


TREND_COLUMNS = [column.split()[0] for column in TREND_SCHEMA.split(", ")]


def run_threat_trends(sliding: DataFrame, target: str, checkpoint: str, trigger: str | None = "30 seconds") -> StreamingQuery:
    """Appends every closed sliding window with its trends, once.

    ``sliding`` streams a summary table whose windows arrive in order of their ends, as closed windows do; those of one
    micro-batch may come in any order.  A restart goes on with what is known of each device.
    """
    group = F.pmod(F.xxhash64(*GROUP_KEYS), F.lit(DEVICE_GROUPS)).alias("device_group")
    windows = sliding.select(group, *GROUP_KEYS, "window_start", "window_end", "total_events", "threat_count", "window_duration_minutes")
    trends = windows.groupBy("device_group").applyInPandasWithState(
        device_trends, TREND_SCHEMA, "customer_ids array<string>, device_ids array<string>, counts array<array<bigint>>", "append",
        GroupStateTimeout.NoTimeout)
    return append_stream(trends, target, checkpoint, [], trigger)


def run_incident_evidence(spark: SparkSession, sessions: DataFrame, raw_folder: str, raw_schema, target: str, checkpoint: str,
                          min_threats: int = 3, trigger: str | None = "30 seconds") -> StreamingQuery:
    """Appends each closed incident with all its events, once.

    ``sessions`` streams the table of inactivity sessions; an incident is one with at least ``min_threats`` threats.  All
    events of a closed session have landed in the raw table (lineage layout), of which only the incidents' dates are
    read.  Every micro-batch fills a partition of its own, so repeating one after a failure replaces it.
    """
    def land(incidents: DataFrame, batch: int) -> None:
        incidents = incidents.persist()
        try:
            dates = incidents.agg(F.to_date(F.min("window_start")), F.to_date(F.max("window_end"))).first()
            if dates[0] is None:
                return
            day = F.make_date(*[F.col(c) for c in DATE_PARTITION_COLUMNS])
            raw = incidents.sparkSession.read.schema(raw_schema).parquet(raw_folder).where(day.between(*[F.lit(d) for d in dates]))
            (incident_evidence(incidents, raw, time_col="event_timestamp").withColumn("batch", F.lit(batch))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))
        finally:
            incidents.unpersist()

    found = sessions.where(F.col("threat_count") >= min_threats)
    return with_trigger(found.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), trigger).start()
