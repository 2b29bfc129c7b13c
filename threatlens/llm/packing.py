"""Packing of tokenized documents into training sequences of nearly equal length.

A task reads its documents in order and packs them in groups of WINDOWS
sequences.  The pieces of a group are spread by multiway differencing: partial
partitions start with one piece each, and the two most uneven ones merge, the
largest sums of one on the smallest of the other, until one partition is left.
If its largest sum exceeds the capacity, the group gets another sequence.
Nothing is shuffled, and a task holds one group of tokens at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.tokens import word_encoder

WINDOWS = 96
PIECE = 512
SPARE = 20


def spread(lengths: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``lengths`` in ``windows`` lists with nearly equal sums, by multiway differencing."""
    n = len(lengths)
    joined: list[tuple[int, int]] = []  # node n + k stands for both nodes of entry k; the first n are the lengths
    # A partition lists its used windows as (-sum, node), the fullest first; the most uneven partition leads the heap.
    heap = [(-length, i, [(-length, i)]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        alone, shared = max(0, windows - len(b)), len(a) + len(b) - windows
        both = a + b
        if shared > 0:  # the emptiest windows of one take the fullest of the other
            both = a[:alone] + b[:windows - len(a)]
            for (x, left), (y, right) in zip(a[alone:], b[windows - len(a):][::-1]):
                both.append((x + y, n + len(joined)))
                joined.append((left, right))
        both.sort()
        heapq.heappush(heap, (both[0][0] - (both[-1][0] if len(both) == windows else 0), i, both))

    def members(node: int) -> list[int]:
        found, left = [], [node]
        while left:
            x = left.pop()
            if x < n:
                found.append(x)
            else:
                left.extend(joined[x - n])
        return sorted(found)

    used = [members(node) for _, node in heap[0][2]] if heap else []
    return used + [[] for _ in range(windows - len(used))]


def pack_group(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences of at most ``capacity`` tokens: as few as hold everything, one more whenever the largest is too long."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        sequences = spread(lengths, windows)
        if max(sum(lengths[i] for i in s) for s in sequences) <= capacity:
            return [s for s in sequences if s]
        windows += 1


class _Packer:
    """Collects the pieces of one task and gives out packed groups."""

    def __init__(self, capacity: int, sequence: int):
        self.capacity, self.sequence = capacity, sequence
        self.target = WINDOWS * (capacity - min(SPARE, capacity // 128))
        self.pieces: list[tuple] = []
        self.total = 0

    def add(self, doc, ids: bytes) -> Iterator[pa.RecordBatch]:
        """Cuts one document's ids into pieces; gives a batch for each group that became full."""
        n = len(ids) // 4
        start = 0
        while start < n:
            length = min(PIECE, self.capacity, n - start, self.target - self.total)
            self.pieces.append((doc, start, length, ids[4 * start:4 * (start + length)], n))
            self.total += length
            start += length
            if self.total == self.target:
                yield self._packed(pack_group([p[2] for p in self.pieces], self.capacity))

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What is left: whole sequences as usual, then a few whose lengths are powers of two and need no padding."""
        windows, spare = self.total // self.capacity, min(SPARE, self.capacity // 128)
        while windows and spare < self.capacity // 4:
            whole = windows * (self.capacity - spare)
            pieces, last = self._cut(self.pieces, [whole, self.total - whole])
            sequences = pack_group([p[2] for p in pieces], self.capacity)
            if len(sequences) <= windows:
                left, self.pieces = self.total - whole, pieces
                yield self._packed(sequences)
                self.pieces, self.total = last, left
                break
            spare = 2 * spare + 1  # fewer sequences come out less even
        if self.total:
            sizes = [self.capacity] * (self.total // self.capacity)
            sizes += [1 << b for b in range(self.capacity.bit_length(), -1, -1) if (self.total % self.capacity) >> b & 1]
            sequences = self._cut(self.pieces, sizes)
            self.pieces = [piece for sequence in sequences for piece in sequence]
            ends = np.cumsum([len(sequence) for sequence in sequences]).tolist()
            yield self._packed([list(range(a, b)) for a, b in zip([0, *ends], ends)])

    @staticmethod
    def _cut(pieces: list[tuple], sizes: list[int]) -> list[list[tuple]]:
        """Pieces in order, in groups of exactly ``sizes`` tokens; a piece over a border is cut there."""
        groups, room = [[]], sizes[0]
        for doc, start, length, ids, n in pieces:
            at = 0
            while at < length:
                if not room:
                    room = sizes[len(groups)]
                    groups.append([])
                part = min(room, length - at)
                groups[-1].append((doc, start + at, part, ids[4 * at:4 * (at + part)], n))
                at += part
                room -= part
        return groups

    def _packed(self, sequences: list[list[int]]) -> pa.RecordBatch:
        rows = []
        for members in sequences:
            offset = 0
            for i in members:
                doc, start, length, ids, n = self.pieces[i]
                rows.append((doc, start, length, ids, n, self.sequence, offset))
                offset += length
            self.sequence += 1
        self.pieces, self.total = [], 0
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_NAMES)


_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: doc_id, start (ids of the document before the piece), length, ids (BINARY, little-endian unsigned
    32-bit), doc_tokens (ids of the document, its ``end_id`` included), sequence_id and offset (place of the piece
    in the sequence).  Every id lies in exactly one piece; pieces fill a sequence from 0 without gaps.  A null or
    empty text is its end id alone.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from packer.add(doc, encoder.ids(text.as_py() or "") + end)
        yield from packer.rest()

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        packed, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
