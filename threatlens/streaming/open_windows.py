"""Open windows of a live event stream, kept as the events' counts for each minute.

An event lies in a dozen windows or more, so a row of state for each window
would hold it as often.  Here the state has one row for each device, minute and
threat type, and a window is summed up when the watermark passes its end.  Many
devices share a state, since a call of Python takes milliseconds; each state
holds the windows that start within three hours, so that new events touch few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threatlens.functions.metrics import STATE_COUNTS, IndicatorLabels, event_counts, threat_percentage
from threatlens.functions.schema import GROUP_KEYS, SUMMARY_COLUMNS

DEVICE_GROUPS = 16
PERIOD = 180  # minutes
MINUTE_MS = 60_000
MINUTE_KEYS = [*GROUP_KEYS, "device_name", "threat_type", "minute"]
MINUTE_ROWS = pa.schema([*[(name, pa.string()) for name in MINUTE_KEYS[:-1]], ("minute", pa.int64()), *[(name, pa.int64()) for name in STATE_COUNTS]])
WINDOW_ROWS = ("table_name string, customer_id string, device_id string, device_name string, start_minute bigint, end_minute bigint, "
               + "".join(f"{name} bigint, " for name in STATE_COUNTS) + "unique_threat_types bigint")

# The windows that may hold a minute: a name and the first minute and end of each, from the minute and a function for remainders.
Places = Callable[[Any, Callable], list[tuple[str, Any, Any]]]


def _by_minute(tables: list[pa.Table]) -> pa.Table:
    """One row for each device, name, threat type and minute."""
    summed = pa.concat_tables(tables).group_by(MINUTE_KEYS, use_threads=False).aggregate([(name, "sum") for name in STATE_COUNTS])
    return summed.rename_columns([name.removesuffix("_sum") for name in summed.column_names]).select(MINUTE_ROWS.names)


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in the order of the values, 0 for null, and the value of each number."""
    values = column.unique().drop_null()
    values = values.take(pc.sort_indices(values))
    return pc.index_in(column, values).fill_null(-1).to_numpy() + 1, np.array([None, *values.to_pylist()], dtype=object)


def _first_in_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])


def windows_between(rows: pa.Table, places: Places, period: int, since: int, until: int) -> pd.DataFrame | None:
    """The windows that start in ``period`` and end after minute ``since``, but not after ``until``."""
    minute = rows["minute"].to_numpy()
    found = []
    for table, (_, start, end) in enumerate(places(minute, np.mod)):
        at = np.flatnonzero((end > minute) & (start - start % PERIOD == period) & (end > since) & (end <= until))
        found.append((at, np.full(len(at), table), start[at], end[at]))
    at, table, start, end = (np.concatenate(x) for x in zip(*found))
    if not len(at):
        return None
    names = [name for name, _, _ in places(minute[:1], np.mod)]
    tables = np.array([names.index(name) for name in names])[table]  # windows of one table that slide have several places
    (customer, customers), (device, devices), (name, device_names), (threat, _) = (_codes(rows[c]) for c in MINUTE_KEYS[:-1])
    _, owner = np.unique(customer * len(devices) + device, return_inverse=True)
    length = int((end - period).max()) + 1
    window = ((owner[at] * len(names) + tables) * PERIOD + start - period) * length + end - period
    order = np.lexsort((threat[at], window))
    at, window = at[order], window[order]
    opens = _first_in_group(window)
    first = np.flatnonzero(opens)
    kinds = threat[at]
    new_kind = (kinds > 0) & (opens | np.concatenate([[True], kinds[1:] != kinds[:-1]]))
    out = {"table_name": np.array(names, dtype=object)[tables[order[first]]], "customer_id": customers[customer[at[first]]],
           "device_id": devices[device[at[first]]], "device_name": device_names[np.maximum.reduceat(name[at], first)],
           "start_minute": start[order[first]], "end_minute": end[order[first]]}
    out |= {count: np.add.reduceat(rows[count].to_numpy()[at], first) for count in STATE_COUNTS}
    return pd.DataFrame(out | {"unique_threat_types": np.add.reduceat(new_kind.astype(np.int64), first)})


def _last_end(rows: pa.Table, places: Places, period: int) -> np.ndarray:
    minute = rows["minute"].to_numpy()
    return np.max([np.where((end > minute) & (start - start % PERIOD == period), end, 0) for _, start, end in places(minute, np.mod)], axis=0)


def _next_end(rows: pa.Table, places: Places, period: int, after: int) -> int:
    minute = np.unique(rows["minute"].to_numpy())
    ends = [end[(end > minute) & (start - start % PERIOD == period) & (end > after)] for _, start, end in places(minute, np.mod)]
    return int(np.concatenate(ends).min())


def window_closer(places: Places) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The function that keeps one state: gives out its windows that have closed, then takes in new events."""
    def close(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        period, now = int(key[1]), max(state.getCurrentWatermarkMs(), 0) // MINUTE_MS
        parts = []
        if state.exists:
            stored, since = state.get
            parts.append(pa.ipc.open_stream(stored).read_all())
            windows = windows_between(parts[0], places, period, since, now)
            if windows is not None:
                yield windows
        if not state.hasTimedOut:
            parts += [_by_minute([pa.Table.from_pandas(frame[MINUTE_ROWS.names], MINUTE_ROWS, preserve_index=False)]) for frame in frames]
        rows = _by_minute(parts) if len(parts) > 1 else parts[0]
        rows = rows.filter(pa.array(_last_end(rows, places, period) > now))
        if not rows.num_rows:
            if state.exists:
                state.remove()
            return
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
            writer.write_table(rows)
        state.update((sink.getvalue().to_pybytes(), now))
        state.setTimeoutTimestamp(_next_end(rows, places, period, now) * MINUTE_MS - 1)

    return close


def live_windows(timed: DataFrame, time_col: str, places: Places, labels: IndicatorLabels, device_groups: int = DEVICE_GROUPS) -> DataFrame:
    """Each window of ``places`` with its metrics and ``table_name``, once the watermark on ``time_col`` has passed its end.

    An event counts in those of its windows that are still open when it arrives.  More ``device_groups`` make smaller
    states, for fleets with millions of events an hour; a checkpoint goes on with the number it began with.
    """
    minute = F.floor(F.unix_micros(time_col) / F.lit(MINUTE_MS * 1000))
    events = timed.select(*GROUP_KEYS, "device_name", "threat_type", minute.alias("minute"), *event_counts(labels),
                          F.pmod(F.xxhash64(*GROUP_KEYS), F.lit(device_groups)).alias("device_group"),
                          F.col(time_col).alias("_time"))
    held = places(F.col("minute"), lambda x, n: F.pmod(x, F.lit(n)))
    periods = F.array_distinct(F.array(*[start - F.pmod(start, F.lit(PERIOD)) for _, start, _ in held]))
    # Spark drops late rows by the column with the watermark's mark; an event is late once its last window has closed.
    closes = F.timestamp_seconds(F.greatest(*[end for _, _, end in held], F.lit(0)) * 60)
    mark = timed.schema[time_col].metadata
    placed = events.select("device_group", F.explode(periods).alias("period"), *MINUTE_ROWS.names, closes.alias("closes", metadata=mark))
    closed = placed.groupBy("device_group", "period").applyInPandasWithState(
        window_closer(places), WINDOW_ROWS, "minutes binary, closed_until bigint", "append", GroupStateTimeout.EventTimeTimeout)
    return (closed.withColumns({"window_start": F.timestamp_seconds(F.col("start_minute") * 60),
                                "window_end": F.timestamp_seconds(F.col("end_minute") * 60), "threat_percentage": threat_percentage()})
            .select(*SUMMARY_COLUMNS, "table_name"))
