"""Near-duplicate texts by SimHash fingerprints, searched by hashing balls that meet in the middle.

Two fingerprints within ``max_bits`` differing bits have a value between them
that is within half of that distance of both.  So every different fingerprint
emits all values within half the distance, one shuffle brings together those
that emit the same value, and the pairs found are deduplicated and verified.
The fingerprints that meet at one value lie in a ball around it, which bounds
their number whatever the number of documents: copies count once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.operators.components import connected_components
from threatlens.sources.storage import materialize

SEED = 42
SHINGLES_AT_ONCE = 1 << 18

# Bits of each byte value, highest first, and where the counts of each byte position start.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_POSITIONS = (np.arange(8) * 256)[None, :]


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint: a bit is one if it is set in more than half of the shingles' XXH64 values.

    Letters A to Z count as lower case.  A shingle is ``shingle_words`` words joined by spaces, repeats
    included; a text of fewer words is one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(8 * 256, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = range(at, min(n, at + SHINGLES_AT_ONCE))
        digests = b"".join([xxhash.xxh64_digest(b" ".join(words[i:i + shingle_words]), SEED) for i in part])
        values = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8) + _POSITIONS
        counts += np.bincount(values.ravel(), minlength=8 * 256)
    ones = counts.reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits((2 * ones > n).ravel()).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The SimHash of a text column as BIGINT; null texts count as empty."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts], pa.int64())

    return of.asNondeterministic()(text)


def _ball(radius: int) -> list[int]:
    """Every mask of at most ``radius`` set bits, as signed 64-bit integers."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(fingerprints: DataFrame, max_bits: int, column: str = "fingerprint") -> DataFrame:
    """All pairs (a, b), a < b, of different fingerprints at ``max_bits`` or fewer differing bits."""
    masks = F.array(*map(F.lit, _ball((max_bits + 1) // 2)))
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (fingerprints.select(F.col(column).alias("f")).where("f is not null").distinct()
           .repartition(tasks, F.xxhash64("f"))  # a fixed number, as each row is about to become many
           .select("f", F.explode(F.transform(masks, lambda m: F.col("f").bitwiseXOR(m))).alias("middle"))
           .groupBy("middle").agg(F.array_sort(F.collect_list("f")).alias("fs")).where(F.size("fs") > 1))
    pairs = met.select(F.explode(F.expr(
        "flatten(transform(fs, (x, i) -> transform(slice(fs, i + 2, size(fs)), y -> struct(x as a, y as b))))")).alias("p"))
    return pairs.select("p.a", "p.b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_hash, fingerprint, component, component_id) for every row; ``component`` is never null."""
    marked = materialize(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                     fingerprint(text_col, shingle_words).alias("fingerprint")), docs.sparkSession, "simhash")
    different = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    components = connected_components(close_fingerprints(different, max_bits))
    groups = (different.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(names, "component").drop("first_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint BIGINT, component_id) for every row of ``docs``.

    The component is the smallest id that links reach, the row's own included;
    fingerprints link at ``max_bits`` or fewer differing bits.  Rows that repeat
    an id stay separate rows.  A row without an id takes part in links but never
    names a component; its component is null if no other row is in it.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat an id are judged by their own texts, so a different text stays; of equal rows one stays.  Documents
    without an id all stay.
    """
    groups = _grouped(docs.where(F.col(id_col).isNotNull()), shingle_words, max_bits, id_col, text_col)
    kept = groups.groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    mine = (F.col(id_col) == F.col("first.id")) & (F.xxhash64(text_col) == F.col("first.text_hash"))
    once = docs.join(kept, mine, "left_semi").withColumn("_text_hash", F.xxhash64(text_col)).dropDuplicates([id_col, "_text_hash"])
    return once.select(docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
