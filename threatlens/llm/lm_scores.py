"""Document scores by the cross-entropy difference of two n-gram models.

A target model is counted over texts of the wanted kind and a background model over
all texts.  Both are bigram models with the same vocabulary, the same pairs and the same
smoothing, so the difference of their losses on a token tells the kinds apart and not
the models.  Every word and every pair that occurs twice or more belongs to the models,
which therefore grow with the corpus: no task holds them whole.  Texts are laid in blocks
of bounded size.  A block sends each of its different words and pairs once, with its count,
to the part of the models that they belong to, and gets the counts of the corpus back in the same order.
Words that occur once count as one unknown word, such pairs back off to single words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlens.sources.storage import materialize

LEAST_COUNT = 2
PAIR_WEIGHT = 0.6   # of the pair's frequency, the rest goes to the single word's
PRIOR = 1.0
BLOCK_BYTES = 8 << 20
ROW_BYTES = 100     # what a text adds to its block besides its own bytes
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LM = "n_words bigint, background_loss double, target_loss double, difference double"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


class _Block:
    """Words of some texts as numbers, with 64-bit keys of the different words (even) and of all neighbours (odd)."""

    def __init__(self, texts: list[pa.Scalar]):
        number = defaultdict(count().__next__)
        found = [np.zeros(0, dtype=np.int64)]
        for text in texts:
            words = _words(text)
            found.append(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)))
        self.lengths = np.array([len(x) for x in found[1:]], dtype=np.int64)
        self.words = np.concatenate(found)
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.keys = pd.util.hash_array(np.array(list(number), dtype=object), categorize=False) & ~np.uint64(1)
        self.second = np.flatnonzero(self.text[1:] == self.text[:-1]) + 1  # words that follow another one of their text
        self.pairs = self.keys[self.words[self.second - 1]] * _MIX + self.keys[self.words[self.second]] | np.uint64(1)
        self.different, _ = np.unique(self.pairs, return_counts=True)  # with counts it sorts, which is faster here than hashing

    def counts(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each of ``sorted_keys`` occurs in all and in marked texts."""
        marked = marks[self.text]
        keys, found = self.sorted_keys(), np.zeros((2, len(self.keys) + len(self.different)), dtype=np.int64)
        for k, (words, pairs) in enumerate(((self.words, self.pairs), (self.words[marked], self.pairs[marked[self.second]]))):
            found[k, np.searchsorted(keys, self.keys)] = np.bincount(words, minlength=len(self.keys))
            some, n = np.unique(pairs, return_counts=True)
            found[k, np.searchsorted(keys, some)] = n
        return found[0], found[1]

    def sorted_keys(self) -> np.ndarray:
        return np.sort(np.concatenate([self.keys, self.different]))

    def losses(self, counts: np.ndarray, totals: np.ndarray, unknown: np.ndarray, size: int) -> np.ndarray:
        """Mean loss of a word of each text in the background and the target model, in nats.

        ``counts`` are (all, target) of each of ``sorted_keys`` in the corpus.
        """
        keys = self.sorted_keys()
        words = counts[np.searchsorted(keys, self.keys)]
        words[words[:, 0] < LEAST_COUNT] = unknown
        single = (words + PRIOR) / (totals + PRIOR * size)
        loss = -np.log(single)[self.words]
        loss[self.second] -= np.log(1 - PAIR_WEIGHT)
        pairs = counts[np.searchsorted(keys, self.pairs)]
        known = np.flatnonzero(pairs[:, 0] >= LEAST_COUNT)
        second = self.second[known]
        seen = np.minimum(pairs[known] / np.maximum(words[self.words[second - 1]], 1), 1)
        loss[second] = -np.log(PAIR_WEIGHT * seen + (1 - PAIR_WEIGHT) * single[self.words[second]])
        sums = [np.bincount(self.text, weights=loss[:, k], minlength=len(self.lengths)) for k in (0, 1)]
        return np.stack(sums) / np.maximum(self.lengths, 1)


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their highest bytes together, so that they compress."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fills the first two columns: the block of each text, by the sizes that the first one holds, and its row."""
    first, size, row = TaskContext.get().partitionId() << 33, 0, 0
    for batch in batches:
        ends = size + np.cumsum(batch.column(0).to_numpy(zero_copy_only=False) + ROW_BYTES)
        rows = np.arange(row, row + len(ends))
        size, row = int(ends[-1]) if len(ends) else size, row + len(ends)
        yield pa.RecordBatch.from_arrays([pa.array(first + ends // BLOCK_BYTES, pa.int64()), pa.array(rows, pa.int64()), *batch.columns[2:]],
                                         names=batch.schema.names)


def _sent(parts: int):
    """Counts of each block, cut into ``parts`` ranges of keys.  A block that two tasks read is sent in two runs of rows."""
    bounds = np.array([-(-(k << 64) // parts) for k in range(1, parts)], dtype=np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (x for b in batches for x in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2), b.column(3).to_pylist()))
        for _, run in groupby(enumerate(texts), key=lambda x: (x[1][0], x[1][1] - x[0])):
            blocks, places, own, marks = zip(*(x for _, x in run))
            block = _Block(own)
            keys, (n, target) = block.sorted_keys(), block.counts(np.array(marks, dtype=bool))
            cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
            # Without empty ranges a block sends no more rows than it has keys, however many parts there are.
            used = [k for k in range(parts) if cuts[k] < cuts[k + 1]] or [0]
            spans = [(cuts[k], cuts[k + 1]) for k in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int64()), *(pa.array([x[0]] * len(used), pa.int64()) for x in (blocks, places)),
                 pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                 *(pa.array([_packed(x[a:b]) for a, b in spans], pa.binary()) for x in (n, target))],
                names=["part", "block", "row", "keys", "n", "target"])
    return rows


def _returned(sent: pa.Table) -> pa.Table:
    """Adds up one range of keys and gives each run its keys' counts in the corpus; the first row has the sums over words."""
    found = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in sent["keys"].to_pylist()]
    ends = np.cumsum([len(x) for x in found])[:-1]
    keys, at = np.unique(np.concatenate(found), return_inverse=True)
    n, target = (np.bincount(at, weights=np.concatenate([_unpacked(x) for x in sent[c].to_pylist()]), minlength=len(keys)).astype(np.int64)
                 for c in ("n", "target"))
    known, word = n >= LEAST_COUNT, keys & np.uint64(1) == 0
    sums = [int((known & word).sum()), *(int(x[w].sum()) for w in (word, word & ~known) for x in (n, target))]
    target[~known] = 0  # never read
    own = np.split(at, ends)
    return pa.table({**{c: sent[c] for c in ("part", "block", "row")},
                     **{c: pa.array([_packed(v[x]) for x in own], pa.binary()) for c, v in (("n", n), ("target", target))},
                     "sums": pa.array([sums, *[[0] * 5] * (len(own) - 1)], pa.list_(pa.int64()))})


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once; its shuffle files go when it is written, not when the driver next collects its garbage."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        return materialize(df, spark, "lm-scores")
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def cross_entropy_difference(docs: DataFrame, target: Column, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lm``: n_words, background_loss, target_loss and difference (target minus background).

    ``target`` marks the texts of the wanted kind; a null mark counts as false.  A lower difference means closer to them.
    Losses are nats for each word; texts without words have losses and a difference of 0.  A column ``lm`` of ``docs``
    is replaced.
    """
    kept = [c for c in docs.columns if c != "lm"]
    rows = docs.select(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("row"),
                       F.coalesce(target, F.lit(False)).alias("target"), F.struct("*").alias("doc"))
    texts = _stored(rows.mapInArrow(_in_blocks, rows.schema))
    text = F.col("doc")[text_col].alias("text")
    blocks = texts.select("block").distinct().count()
    sent = texts.select("block", "row", text, "target").mapInArrow(
        _sent(max(1, blocks)), "part bigint, block bigint, row bigint, keys binary, n binary, target binary")
    counts = _stored(sent.groupBy("part").applyInArrow(
        _returned, "part bigint, block bigint, row bigint, n binary, target binary, sums array<bigint>"))
    size, *sums = counts.agg(*[F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(5)]).first()
    totals, unknown = np.array(sums, dtype=np.float64).reshape(2, 2)

    def scored(own: pa.Table, known: pa.Table) -> pa.Table:
        own, known = own.sort_by("row"), known.sort_by([("row", "ascending"), ("part", "ascending")])
        doc = own["doc"].combine_chunks()
        found = list(pc.struct_field(doc, text_col))
        runs, starts = np.unique(known["row"].to_numpy(), return_index=True)
        cuts = [*np.searchsorted(own["row"].to_numpy(), runs).tolist(), len(found)]
        lengths, losses = [], []
        for a, b, rows in zip(cuts, cuts[1:], np.split(np.arange(len(known)), starts[1:])):
            block, of_run = _Block(found[a:b]), known.slice(rows[0], len(rows))
            n = [np.concatenate([_unpacked(x) for x in of_run[c].to_pylist()]) for c in ("n", "target")]
            lengths.append(block.lengths)
            losses.append(block.losses(np.stack(n, axis=1).astype(np.float64), totals, unknown, size + 1))
        background, wanted = np.concatenate(losses, axis=1)
        lm = pa.StructArray.from_arrays([pa.array(x) for x in (np.concatenate(lengths), background, wanted, wanted - background)],
                                        names=["n_words", "background_loss", "target_loss", "difference"])
        return pa.table({"doc": doc, "lm": lm})

    schema = StructType([texts.schema["doc"]]).add("lm", StructType.fromDDL(_LM))
    return (texts.select("block", "row", "doc").groupBy("block").cogroup(counts.drop("sums").groupBy("block"))
            .applyInArrow(scored, schema).select(*[F.col("doc")[c].alias(c) for c in kept], "lm"))
