"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Close vectors lie close together on every line they are projected to.  Two
vectors collide on a line if one lies in the window around the other; the number
of lines on which a pair collides separates close pairs from the rest, and pairs
that reach a count which close pairs miss with a chance of MISS have their cosine
computed.

Counting needs pairs that meet.  So that not all pairs do, vectors are dealt to
cells by the signs of a few further projections, more of them the more vectors a
label has, and in several tables, as many as bring close pairs together with a
chance of 1 - MISS.  A pair counts in the first table where it meets.  Equal vectors
are one vector with a weight, and a crowded cell is compared in blocks, one pair of
blocks for each task.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.components import connected_components
from threatlens.sources.storage import materialize

LINES = 32
WIDTH = 2.0  # of a window to either side, in standard deviations of a pair at the least cosine
MISS = 0.001
CELL = 1024
BLOCK = 1024
SEED = 11


@lru_cache(maxsize=8)
def _lines(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng((seed, dimensions)).standard_normal((count, dimensions)).T


def least_count(lines: int, width: float = WIDTH, miss: float = MISS) -> int:
    """The count that a pair at the least cosine misses with a chance of at most ``miss``."""
    p = math.erf(width / math.sqrt(2))
    below = 0.0
    for k in range(lines + 1):
        below += math.comb(lines, k) * p**k * (1 - p) ** (lines - k)
        if below > miss:
            return k
    return lines


def tables_for(bits: int, cosine: float, miss: float = MISS) -> int:
    """Tables of ``bits`` signs each in which a pair at ``cosine`` meets at least once, but for a chance of ``miss``."""
    if not bits:
        return 1
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(miss) / math.log(1 - same))


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size as rows of length one."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(vectors: pa.Array, bits: pa.Array, tables: pa.Array) -> pa.Array:
    """For each vector, its cell in every table."""
    out: list = [None] * len(vectors)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    bits, tables = bits.to_numpy(), tables.to_numpy()
    kinds = np.stack([sizes, bits, tables], axis=1)
    for kind in np.unique(kinds, axis=0):
        rows = np.flatnonzero((kinds == kind).all(axis=1))
        size, b, t = map(int, kind)
        above = _units(vectors.take(pa.array(rows))) @ _lines(size, max(1, b * t), SEED + 1) > 0
        cells = above[:, :b * t].reshape(len(rows), t, b) @ (1 << np.arange(b, dtype=np.int64))
        for row, cell in zip(rows, cells):
            out[row] = cell
    return pa.array(out, pa.list_(pa.int64()))


def _local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least linked index of each of ``n`` items."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(rows: pa.Table, cosine: float) -> pa.Table:
    """Links inside one block or between two: (id, links, other) with a linked id for each row that has links."""
    block = rows["block"].to_numpy()
    order = np.argsort(block, kind="stable")
    rows = rows.take(pa.array(order)).combine_chunks()
    block, ids, weight = block[order], rows["id"].to_numpy(), rows["n"].to_numpy()
    table = rows["table"][0].as_py()
    units = _units(rows["vector"].chunk(0))
    places = units @ _lines(units.shape[1], LINES, SEED)
    window = WIDTH * math.sqrt(2 * (1 - cosine))
    cells = np.array(rows["cells"].to_pylist(), dtype=np.int64).reshape(len(ids), -1)[:, :table]
    alone = block[0] == block[-1]
    cut = len(ids) if alone else int(np.searchsorted(block, block[-1]))
    mine, others = np.arange(cut), np.arange(0 if alone else cut, len(ids))
    others = others[np.argsort(places[others, 0], kind="stable")]
    mine = mine[np.argsort(places[mine, 0], kind="stable")]
    line, need = places[others, 0], least_count(LINES)
    found_a, found_b = [], []
    for at in range(0, len(mine), 128):
        some = mine[at:at + 128]  # neighbours on the first line share a stretch of candidates
        low = np.searchsorted(line, places[some[0], 0] - 4 * window)
        high = np.searchsorted(line, places[some[-1], 0] + 4 * window, side="right")
        near = others[low:high]
        hits = np.zeros((len(some), len(near)), dtype=np.int8)
        for k in range(LINES):
            hits += np.abs(places[some, k][:, None] - places[near, k][None, :]) <= window
        a, b = np.nonzero(hits >= need)
        a, b = some[a], near[b]
        if alone:
            a, b = a[a < b], b[a < b]
        for part in range(0, len(a), 1 << 16):
            i, j = a[part:part + (1 << 16)], b[part:part + (1 << 16)]
            close = np.einsum("ij,ij->i", units[i], units[j]) >= cosine
            close &= ~(cells[i] == cells[j]).any(axis=1)  # else an earlier table has it
            found_a.append(i[close])
            found_b.append(j[close])
    a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (found_a, found_b))
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "other": ids[_local_components(len(ids), a, b)[linked]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Rows link if their labels are equal and not null and the cosine is at least ``cosine``.  Vectors that are null,
    empty or all zero or that hold a null or non-finite number link with nothing, nor do vectors of different sizes.
    A row that repeats another counts as one more vector and links with it.  A component is named by its smallest
    id; the row with that id is kept.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    different = materialize(rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("n")),
                            spark, "vector-links")

    sizes = different.groupBy("label").agg(F.count("*").alias("in_label"))
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("in_label") / CELL))).cast("int")
    tables = F.element_at(F.array(*[F.lit(tables_for(b, cosine)) for b in range(48)]), F.col("bits") + 1)
    dealt = (different.join(sizes.withColumn("bits", bits).withColumn("tables", tables), "label")
             .withColumn("cells", F.arrow_udf(_cells, "array<bigint>")("vector", "bits", "tables")))
    dealt = materialize(dealt.select("label", "id", "n", "vector", "cells", F.size("vector").alias("size")), spark, "vector-links")
    places = ["label", "size", "table", "cell"]
    met = dealt.select("*", F.posexplode("cells").alias("table", "cell"))
    blocks = met.groupBy(*places).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pairs = (met.join(blocks, places)
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")))
    found = materialize(pairs.select(*places, "low", "high", "block", "id", "n", "vector", "cells")
                        .groupBy(*places, "low", "high").applyInArrow(lambda t: _compare(t, cosine), "id bigint, links bigint, other bigint"),
                        spark, "vector-links")

    components = connected_components(found.select("id", "other"), "id", "other")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (different.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select(F.col("label"), F.col("vector"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = rows.where("usable").select("id", "label", "vector").join(named, ["label", "vector"]).select("id", "n_links", "component_id")
    single = rows.where("not usable").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(single).select(F.col("id").alias(id_col), "n_links", "component_id",
                                       F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
