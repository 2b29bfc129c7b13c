"""Token ids of a corpus as flat binary files that can be memory-mapped.

A folder holds shards in ascending document order.  A shard is three files of
little-endian numbers without headers: ``ids`` (unsigned, 16 bits if the
vocabulary fits, else 32), ``ends`` (unsigned 64-bit, the shard's ids up to the end
of each document) and ``docs`` (signed 64-bit document ids).  The table
``shards`` lists them with ``base``, the number of ids in all shards before, from
prefix sums over the shards; base plus an offset is a position in the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatlens.llm.tokens import vocabulary_size, word_encoder

NO_ID = -(1 << 63)  # stands for a null document id, which sorts first
IDS_AT_ONCE = 1 << 20


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; a path without a scheme is local or mounted."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Writes the ids of every text, each followed by ``end_id``, to a new folder that all executors reach.

    Null texts count as empty.  Rows that repeat an id are written one after the other, in the order of their texts.
    A repeated task writes the same files again under their final names.
    """
    width = 2 if max(vocabulary_size(tokenizer_file), end_id + 1) <= 1 << 16 else 4
    end = end_id.to_bytes(4, "little")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        store, path = file_store(folder)
        store.create_dir(path, recursive=True)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        ids_file = f"{path}/.{attempt}.ids"
        lengths, ids_of_docs = [], []
        with store.open_output_stream(ids_file) as out:
            for batch in batches:
                ids_of_docs += batch.column(0).fill_null(NO_ID).to_pylist()
                for text in batch.column(1):
                    ids = np.frombuffer(encoder.ids(text.as_py() or "") + end, dtype="<u4")
                    lengths.append(len(ids))
                    out.write(ids.astype(f"<u{width}").tobytes())
        for name, values in (("ends", np.cumsum(lengths, dtype="<u8")), ("docs", np.array(ids_of_docs, dtype="<i8"))):
            with store.open_output_stream(f"{path}/.{attempt}.{name}") as out:
                out.write(values.tobytes())
        for name in ("ids", "ends", "docs"):
            store.move(f"{path}/.{attempt}.{name}", f"{path}/{shard:06d}.{name}")
        yield pa.RecordBatch.from_pydict({"shard": [shard], "width": [width], "n_docs": [len(lengths)], "n_ids": [sum(lengths)]})

    shards = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
              .repartitionByRange("id").sortWithinPartitions("id", "text")
              .mapInArrow(written, "shard bigint, width bigint, n_docs bigint, n_ids bigint"))
    shards.write.parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.schema(shards.schema).parquet(f"{folder}/counts")
    base = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts.withColumn("base", base).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document of a folder written by ``write_token_files``.

    ``start`` counts the ids of all documents before it; ``ids`` is BINARY, little-endian unsigned 32-bit.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_store(folder)

        def mapped(name: str, kind: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                if not store.get_file_info(f"{path}/{name}").size:
                    return np.zeros(0, dtype=kind)
                return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
            with store.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read(), dtype=kind)

        for row in (r for batch in batches for r in batch.to_pylist()):
            shard = f"{row['shard']:06d}"
            ids, ends, docs = mapped(f"{shard}.ids", f"<u{row['width']}"), mapped(f"{shard}.ends", "<u8"), mapped(f"{shard}.docs", "<i8")
            ends = np.concatenate([[0], ends.astype(np.int64)])
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + IDS_AT_ONCE, side="right")) - 1)
                starts = ends[first:last]
                some = ids[ends[first]:ends[last]].astype("<u4").tobytes()
                cuts = pa.array((ends[first:last + 1] - ends[first]) * 4, pa.int64())
                blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, cuts.buffers()[1], pa.py_buffer(some)])
                names = docs[first:last]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64(), mask=names == NO_ID), pa.array(starts + row["base"], pa.int64()),
                     pa.array(np.diff(ends[first:last + 1]), pa.int64()), blobs.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])
                first = last

    shards = spark.read.parquet(f"{folder}/shards")
    return (shards.repartition(max(1, shards.count()), "shard")
            .mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
