"""Removal of long byte strings that occur more than once, by sorting sampled suffixes.

A string of LENGTH bytes that starts at two places is found without sorting every
suffix.  Each such window names one suffix inside it: the one whose first HEAD
bytes have the least hash.  The choice depends on the window's bytes alone, so equal
windows name equal suffixes, and neighbouring windows mostly share one.  A run of
windows with the same suffix becomes one record: the name of the suffix's leading
bytes, the name of all bytes the run covers, and its place.

Sampled splitters deal the records to ranges by these names, each range is sorted,
and records are compared with their neighbours, across the borders of ranges too.
If a neighbour has both names, all windows of the run repeat.  If only the leading
bytes are shared, the run is open: its bytes are fetched and its windows compared
one by one with those of the other open runs with the same leading bytes.  Where
more than CROWD runs share them, the windows are sorted across ranges like the records
before.  So no group of copies, however large, needs one task.  Names are 64-bit
hashes; two of them must agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.sources.storage import materialize

HEAD = 32
CROWD = 16_000  # their windows fill about 100 MB
BLOCK = 1 << 20
_PLACE_BITS = 21
_SPAN = 1 << 20  # a span is packed as start * _SPAN + length
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Hashes:
    """Hashes of all substrings of a buffer from prefix sums of a polynomial over random byte values."""

    values = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    power: np.ndarray | None = None
    inverse: np.ndarray | None = None

    def __init__(self, data: np.ndarray):
        if _Hashes.power is None or len(_Hashes.power) < len(data):
            size = max(len(data), 1 << _PLACE_BITS)
            _Hashes.power, _Hashes.inverse = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.power[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts] + np.asarray(lengths, dtype=np.uint64))

    def every(self, length: int) -> np.ndarray:
        sums = self.sums
        return _mixed((sums[length:] - sums[:-length]) * self.inverse[:len(sums) - length] + np.uint64(length))


def _sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values."""
    n = len(x) - size + 1
    rows = np.full(-(-len(x) // size) * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[:len(x)] = x
    rows = rows.reshape(-1, size)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1:size - 1 + n])


def _runs(data: np.ndarray, parts: list[tuple[int, int, int]], length: int) -> dict[str, np.ndarray]:
    """Records of the windows in a buffer that holds ``parts``: (document key, place in the document, bytes)."""
    hashes = _Hashes(data)
    heads = hashes.every(HEAD)
    places = np.uint64((1 << _PLACE_BITS) - 1)
    least = _sliding_least((heads & ~places) | np.arange(len(heads), dtype=np.uint64), length - HEAD + 1)
    named = (least & places).astype(np.int64)
    sizes = np.array([p[2] for p in parts])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    whole = np.zeros(len(data) + 1, dtype=np.int8)
    whole[begins] = 1
    np.add.at(whole, begins + sizes - length + 1, -1)
    at = np.flatnonzero(np.cumsum(whole[:len(named)]))
    new = np.flatnonzero((np.diff(at) != 1) | (np.diff(named[at]) != 0)) + 1
    first, last = at[np.concatenate([[0], new])], at[np.concatenate([new - 1, [len(at) - 1]])]
    part = np.searchsorted(begins, first, side="right") - 1
    shift = np.array([p[1] for p in parts])[part] - begins[part]
    return {"doc": np.array([p[0] for p in parts], dtype=np.int64)[part], "head": heads[named[first]].view(np.int64),
            "name": hashes.of(first, last - first + length).view(np.int64), "start": first + shift, "windows": last - first + 1}


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Buffers of about BLOCK bytes; longer texts go on in the next one, which starts with the last window's other bytes."""
    held, parts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if not text.is_valid:
                continue
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            for begin in range(0, len(data) - length + 1, BLOCK - length):
                piece = data[begin:begin + BLOCK - 1]
                held.append(piece)
                parts.append((doc, begin, len(piece)))
                size += len(piece)
                if size >= BLOCK // 2:
                    yield np.concatenate(held), parts
                    held, parts, size = [], [], 0
    if parts:
        yield np.concatenate(held), parts


def _shared_names(records: DataFrame, job: str, keep: str) -> DataFrame:
    """Sorts records by (head, name) and compares each with its neighbours.

    ``one`` tells whether there is a neighbour with the same head and another name, ``both`` whether one has both
    in common.  Only records for which the SQL condition ``keep`` holds are returned.
    """
    keys = ["head", "name"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, names, last = TaskContext.get().partitionId(), None, None

        def given(rows: pa.Table, before: int, after: int, edge: int) -> Iterator[pa.RecordBatch]:
            """Rows with what they share with their neighbours; before and after: of the first and the last row."""
            head, name = (rows[k].to_numpy() for k in keys)
            common = (head[1:] == head[:-1]).astype(np.int8)
            common += common * (name[1:] == name[:-1])
            back, ahead = np.concatenate([[before], common]), np.concatenate([common, [after]])
            edges = np.zeros(len(rows), dtype=np.int64)
            edges[0] |= edge & 1
            edges[-1] |= edge & 2
            one, both = (back == 1) | (ahead == 1), (back == 2) | (ahead == 2)
            kept = pa.array(both | (edges > 0) | (one if "one" in keep else False))
            for k, v in (("one", one), ("both", both), ("part", np.full(len(rows), part)), ("edge", edges)):
                rows = rows.append_column(k, pa.array(v))
            yield from rows.filter(kept).combine_chunks().to_batches()

        # The last row of each batch waits for the first of the next.
        before, edge = 0, 1
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            if last is not None:
                rows = pa.concat_tables([last, rows])
            if len(rows) > 1:
                head, name = (rows[k][-2:].to_pylist() for k in keys)
                after = (head[0] == head[1]) * (1 + (name[0] == name[1]))
                yield from given(rows.slice(0, len(rows) - 1), before, after, edge)
                before, edge = after, 0
            last = rows.slice(len(rows) - 1)
        if last is not None:
            yield from given(last.combine_chunks(), before, 0, edge | 2)

    spark = records.sparkSession
    kind = f"{', '.join(f'{n} {t}' for n, t in records.dtypes)}, one boolean, both boolean, part bigint, edge bigint"
    ranged = records.repartitionByRange(*keys, "doc", "start").sortWithinPartitions(*keys, "doc", "start")
    found = materialize(ranged.mapInArrow(compared, kind), spark, job)

    # The first and last record of each range meet those of the next ranges; two rows for each range.
    edges = sorted((r.asDict() for r in found.where("edge > 0").collect()), key=lambda r: (r["part"], r["edge"] == 2))
    for a, b in zip(edges, edges[1:]):
        if a["part"] != b["part"] and a["head"] == b["head"]:
            same = "both" if a["name"] == b["name"] else "one"
            a[same] = b[same] = True
    mended = spark.createDataFrame([tuple(r.values()) for r in edges], found.schema)
    return found.where("edge = 0").union(mended).where(keep).drop("part", "edge")


def _windows(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the runs in ``rows``: the row, the name of its bytes and its place in the document."""
    parts = [np.frombuffer(b.as_buffer(), dtype=np.uint8) for b in rows["bytes"]]
    windows, start = rows["windows"].to_numpy(), rows["start"].to_numpy()
    row = np.repeat(np.arange(len(parts)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    begins = np.cumsum([0] + [len(p) for p in parts[:-1]])
    return row, _Hashes(np.concatenate(parts)).of(begins[row] + within, length), start[row] + within


def _single_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A record (doc, head, name, start) for each window of each run."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            rows = pa.Table.from_batches([batch.slice(at, 4096)])
            row, name, start = _windows(rows, length)
            yield pa.RecordBatch.from_pydict({"doc": rows["doc"].to_numpy()[row], "head": rows["head"].to_numpy()[row],
                                              "name": name.view(np.int64), "start": start})


def _repeated_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans (doc, span) of windows that two runs with one head share; runs come sorted by head."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        row, name, start = _windows(rows, length)
        head, doc = rows["head"].to_numpy()[row], rows["doc"].to_numpy()[row]
        order = np.lexsort((name, head))
        same = (head[order][1:] == head[order][:-1]) & (name[order][1:] == name[order][:-1])
        found = np.zeros(len(row), dtype=bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        at = np.flatnonzero(found)
        if not len(at):
            return pa.RecordBatch.from_pydict({"doc": at, "span": at})
        new = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0)) + 1
        first, last = at[np.concatenate([[0], new])], at[np.concatenate([new - 1, [len(at) - 1]])]
        return pa.RecordBatch.from_pydict({"doc": doc[first], "span": start[first] * _SPAN + last - first + length})

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        heads = rows["head"].to_numpy()
        done = int(np.searchsorted(heads, heads[-1]))  # the last head may go on in the next batch
        at = 0
        while at < done:
            upto = done if done - at <= 4096 else int(np.searchsorted(heads, heads[at + 4096], side="right"))
            upto = min(upto, done)
            yield compared(rows.slice(at, upto - at))
            at = upto
        held = rows.slice(done)
    if held is not None:
        yield compared(held)


def repeated_spans(docs: DataFrame, length: int, key: str = "doc", text_col: str = "text") -> DataFrame:
    """(doc, spans): every document's windows of ``length`` bytes that also start elsewhere.

    ``docs`` has a BIGINT key and a text.  A span is start * 2^20 + bytes, in no order, and spans overlap.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, parts in _blocks(batches, length):
            yield pa.RecordBatch.from_pydict(_runs(data, parts, length))

    records = materialize(texts.mapInArrow(runs, "doc bigint, head bigint, name bigint, start bigint, windows bigint"), spark, "repeats")
    shared = materialize(_shared_names(records, "repeats", "one or both"), spark, "repeats")
    whole = shared.where("both").select("doc", (F.col("start") * _SPAN + F.col("windows") + (length - 1)).alias("span"))

    open_runs = shared.where("one").select("doc", "head", "start", "windows")
    crowded = open_runs.groupBy("head").count().where(F.col("count") > CROWD).select("head", F.lit(True).alias("crowded"))
    by_doc = (open_runs.join(crowded, "head", "left")
              .groupBy("doc").agg(F.collect_list(F.struct("head", "start", "windows", "crowded")).alias("runs")))
    opened = materialize(
        texts.join(by_doc, "doc").select("doc", F.explode("runs").alias("r"), "text")
        .select("doc", "r.*", F.substring("text", F.col("r.start").cast("int") + 1, F.col("r.windows").cast("int") + (length - 1)).alias("bytes")),
        spark, "repeats")
    few = (opened.where("crowded is null").repartition("head").sortWithinPartitions("head")
           .mapInArrow(lambda batches: _repeated_windows(batches, length), "doc bigint, span bigint"))
    many = materialize(opened.where("crowded").mapInArrow(
        lambda batches: _single_windows(batches, length), "doc bigint, head bigint, name bigint, start bigint"), spark, "repeats")
    single = _shared_names(many, "repeats", "both").select("doc", (F.col("start") * _SPAN + length).alias("span"))
    return whole.union(few).union(single).groupBy("doc").agg(F.collect_list("span").alias("spans"))


def _cut(text: bytes, spans: np.ndarray, whole_characters: bool) -> tuple[int, int, int, bytes]:
    """(bytes, removed bytes, removed runs, what is left) of one text."""
    if not len(spans):
        return len(text), 0, 0, text
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edges, spans // _SPAN, 1)
    np.add.at(edges, spans // _SPAN + spans % _SPAN, -1)
    gone = np.cumsum(edges[:-1]) > 0
    removed, runs = int(gone.sum()), int(gone[0]) + int(np.count_nonzero(gone[1:] > gone[:-1]))
    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
    return len(text), removed, runs, kept.decode("utf-8", "ignore").encode() if whole_characters else kept


def without_repeats(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text",
                    whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``repeats``: a struct of n_bytes, n_removed, n_spans and ``kept``, the UTF-8 bytes that are left.

    A byte goes if any string of ``length`` bytes that covers it also starts elsewhere, in the same text or another;
    strings never cross texts.  Null and short texts stay whole; a null text counts as empty.  With
    ``whole_characters`` the rest of a character that lost a byte goes too.  Rows that repeat an id are texts of their own.
    A column of ``docs`` that is called ``repeats`` is replaced; all others stay, whatever their names.
    """
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.struct("*").alias("row"))
    text = f"row.{text_col}"
    spans = repeated_spans(keyed, length, "doc", text)

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_cut(t.as_buffer().to_pybytes() if t.is_valid else b"",
                     s.values.to_numpy() if s.is_valid else np.zeros(0, dtype=np.int64), whole_characters)
                for t, s in zip(texts, spans)]
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))

    of = F.arrow_udf(cut, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>").asNondeterministic()
    return keyed.join(spans, "doc", "left").select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c != "repeats"], of(text, "spans").alias("repeats"))
