"""Compression of vectors to short codes: each part of a vector becomes the number of a close codebook entry.

Codebooks are learned by Lloyd's rounds over whole numbers, so results are exact.
Every task arranges its vectors in cover trees: a node stands for the points
within a radius of its centre, and its children for those within half of it.  If a
codebook entry is closer to the centre than any other by more than twice the
radius, it is the closest one for the whole node, whose sum comes from cumulative
sums over the tree's order.  Only nodes in doubt go down to their children, and small
ones to their points.  A round then sends one sum for each entry and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.sources.storage import materialize

SCALE = 1024
LARGEST = 1 << 27  # of a scaled component, so that squared distances fit 64 bits
IN_TREE = 2048
LEAF = 8
NODE = ["centre", "start", "end", "first_child", "last_child"]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry, for components up to LARGEST."""
    most = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * float(most) ** 2 * points.shape[1] < 1 << 53:  # floats hold every sum exactly
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return (p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)
    return np.stack([((points - e) ** 2).sum(1) for e in entries], axis=1)


@dataclass
class CoverTree:
    """A tree over ``points``, which lie in its order; ``order`` holds their places before, ``nodes`` a row for each node."""

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray) -> CoverTree:
        """Children are centred on the farthest points in turn, until half the parent's radius covers all."""
        order = np.arange(len(points))
        away = np.sqrt(squared_distances(points, points[:1])[:, 0])
        nodes, radii, at = [[0, 0, len(points), 0, 0]], [away.max()], 0
        distances = {0: away}
        while at < len(nodes):
            centre, start, end, _, _ = nodes[at]
            nearest = distances.pop(at)
            if radii[at] > 0 and end - start > LEAF:
                members = order[start:end]
                own, child, centres = points[members], np.zeros(end - start, dtype=np.int64), [centre]
                while nearest.max() > radii[at] / 2:
                    far = int(nearest.argmax())
                    new = np.sqrt(squared_distances(own, own[far:far + 1])[:, 0])
                    closer = new < nearest
                    child[closer], nearest[closer] = len(centres), new[closer]
                    centres.append(members[far])
                by_child = np.argsort(child, kind="stable")
                order[start:end], nearest = members[by_child], nearest[by_child]
                borders = np.searchsorted(child[by_child], np.arange(len(centres) + 1))
                nodes[at][3:] = len(nodes), len(nodes) + len(centres)
                for c, a, b in zip(centres, borders[:-1].tolist(), borders[1:].tolist()):
                    distances[len(nodes)] = nearest[a:b]
                    radii.append(nearest[a:b].max())
                    nodes.append([c, start + a, start + b, 0, 0])
            at += 1
        nodes = np.array(nodes, dtype=np.int64)
        place = np.empty(len(points), dtype=np.int64)
        place[order] = np.arange(len(points))
        nodes[:, 0] = place[nodes[:, 0]]
        return cls(points[order], order, nodes, np.array(radii))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each point's closest entry (the first of equally close ones), and the count and sum of each entry's points."""
        codes = np.empty(len(self.points), dtype=np.int64)
        counts, sums = np.zeros(len(entries), dtype=np.int64), np.zeros(entries.shape, dtype=np.int64)
        cumulative = np.concatenate([np.zeros((1, entries.shape[1]), dtype=np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])

        def take(starts: np.ndarray, ends: np.ndarray, found: np.ndarray) -> None:
            np.add.at(counts, found, ends - starts)
            np.add.at(sums, found, cumulative[ends] - cumulative[starts])
            codes[_joined(starts, ends)] = np.repeat(found, ends - starts)

        open_nodes = np.zeros(1, dtype=np.int64)
        while len(open_nodes):
            centre, start, end, first, last = self.nodes[open_nodes].T
            away = np.sqrt(squared_distances(self.points[centre], entries))
            found = away.argmin(1)
            rows = np.arange(len(found))
            closest = away[rows, found]
            away[rows, found] = np.inf
            other, radius = away.min(1), self.radii[open_nodes]
            sure = (radius == 0) | (other * (1 - 1e-9) > closest + 2 * radius)
            take(start[sure], end[sure], found[sure])
            small = ~sure & (first == last)
            points = _joined(start[small], end[small])
            take(points, points + 1, squared_distances(self.points[points], entries).argmin(1))
            down = ~sure & ~small
            open_nodes = _joined(first[down], last[down])
        return codes, counts, sums


def _joined(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges from ``starts`` to before ``ends``."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def whole_numbers(vectors: pa.Array, parts: int, size: int) -> np.ndarray:
    """floor(SCALE * component) of vectors that have ``parts`` parts of ``size`` components."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), parts, size)
    return np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _stored(trees: list[CoverTree]) -> list[dict]:
    return [{"points": t.points.astype("<i4").tobytes(), "order": t.order.astype("<i4").tobytes(),
             "nodes": t.nodes.astype("<i4").tobytes(), "radii": t.radii.astype("<f8").tobytes()} for t in trees]


def _loaded(trees: list[dict], size: int) -> list[CoverTree]:
    def table(data: bytes, columns: int) -> np.ndarray:
        return np.frombuffer(data, "<i4").reshape(-1, columns).astype(np.int64)

    return [CoverTree(table(t["points"], size), table(t["order"], 1)[:, 0], table(t["nodes"], len(NODE)),
                      np.frombuffer(t["radii"], "<f8")) for t in trees]


def _usable(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def learned_codebooks(trees: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks after some rounds; an entry becomes the floor of its points' mean, and stays without points."""
    parts, entries, size = codebooks.shape
    total = F.array(*[F.sum(F.col("total")[i]) for i in range(size)])
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros((parts, entries), dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
            for row in (r for batch in batches for r in batch.column(0)):
                for part, tree in enumerate(_loaded(row.as_py(), size)):
                    _, n, s = tree.assign(codebooks[part])
                    counts[part] += n
                    totals[part] += s
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"entry": used, "n": counts.ravel()[used],
                                              "total": list(totals.reshape(-1, size)[used])},
                                             pa.schema({"entry": pa.int64(), "n": pa.int64(), "total": pa.list_(pa.int64())}))

        found = (trees.select("trees").mapInArrow(sums, "entry bigint, n bigint, total array<bigint>")
                 .groupBy("entry").agg(F.sum("n").alias("n"), total.alias("total")).collect())  # a row for each entry
        codebooks = codebooks.copy()
        for row in found:
            codebooks[divmod(row.entry, entries)] = np.array(row.total) // row.n
    return codebooks


def codebooks_checksum(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, key_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """(key, code, error) for each vector, and the codebooks (part, entry, component) that codes refer to.

    Components count in whole 1/1024, rounded down; the length must be a multiple of ``parts``.  ``code`` is BINARY,
    one byte for each part, and ``error`` the squared distance to what it stands for.  Codebooks start as the vectors
    with the smallest keys; there are fewer entries if there are fewer vectors.  A key may be a struct.  Left out are
    vectors that are null, empty, of another length than the first one, or hold null or non-finite components.
    Components beyond 131,072 count as that.  An empty table gives an empty table and no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part: at most 256 entries")
    usable = vectors.select(F.col(key_col).alias("key"), F.col(vector_col).alias("vector")).where(_usable(F.col("vector")))
    first = usable.orderBy("key", "vector").limit(1).select(F.size("vector")).collect()
    length = first[0][0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    size = length // parts
    usable = usable.where(F.size("vector") == length)
    key_type = usable.schema["key"].dataType.simpleString()

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, IN_TREE):
                some = batch.slice(at, IN_TREE)
                points = whole_numbers(some.column(1), parts, size)
                keys = pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some.column(0))
                trees = pa.array([_stored([CoverTree.over(points[:, p]) for p in range(parts)])],
                                 pa.list_(pa.struct([(n, pa.binary()) for n in ("points", "order", "nodes", "radii")])))
                yield pa.RecordBatch.from_arrays([keys, trees], names=["keys", "trees"])

    trees = materialize(usable.mapInArrow(
        grown, f"keys array<{key_type}>, trees array<struct<points:binary,order:binary,nodes:binary,radii:binary>>"),
        vectors.sparkSession, "vector-codes")
    start = usable.orderBy("key", "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    codebooks = whole_numbers(start, parts, size).transpose(1, 0, 2)
    codebooks = learned_codebooks(trees, codebooks, rounds) if len(start) else codebooks

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys = batch.column(0).slice(row, 1).flatten()
                codes, error = np.empty((len(keys), parts), dtype=np.uint8), np.zeros(len(keys), dtype=np.int64)
                for part, tree in enumerate(_loaded(batch.column(1)[row].as_py(), size)):
                    found = tree.assign(codebooks[part])[0]
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - codebooks[part][found]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([keys, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                                 names=["key", "code", "error"])

    return trees.mapInArrow(encoded, f"key {key_type}, code binary, error bigint"), codebooks
