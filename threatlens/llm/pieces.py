"""Encoding with a SentencePiece BPE model, and decoding.

Texts fall into words, runs that no piece crosses, and every different word of the
corpus is encoded once, relationally: its substrings of bounded length are exploded
and joined with the piece table, which gives a lattice of pieces for each word, and a
higher-order aggregate folds the lattice into the word's pieces.  The model's pieces have
ranks of merges rather than probabilities, so the fold joins the best-ranked
neighbours step by step instead of looking for the path with the best sum.

Texts are not shuffled.  They are kept in compressed blocks that all executors reach,
each block's different words are numbered as they occur, and their ids come back
to the block under these numbers.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threatlens.llm.token_files import file_store
from threatlens.sources.storage import new_run_folder

SPACE = "▁"
BLOCK_CHARS = 1 << 25
DOCS_AT_ONCE = 500
WORDS_AT_ONCE = 50_000
BATCHES_AT_ONCE = 20  # of words with their ids
LONGEST_IN_BITS = 60
_NUMBER_BITS = 32  # of a word's number in its block

# No piece holds a space mark behind another character, or one of these marks behind a letter.
# Sixteen spaces are the longest piece of them, and a longer run starts with it.
_WORD = rf"{SPACE}{{16}}(?={SPACE})|{SPACE}*(?:[^{SPACE}.,;:!?]+|[.,;:!?]+[^{SPACE}.,;:!?]*)|{SPACE}+"


@lru_cache(maxsize=2)
def _model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def piece_table(model_file: str) -> list[tuple[str, int, float]]:
    """(piece, id, score) of every piece that stands for text; control and byte pieces are left out."""
    m = _model(model_file)
    return [(m.id_to_piece(i), i, m.get_score(i)) for i in range(m.get_piece_size())
            if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))]


@lru_cache(maxsize=2)
def _piece_bytes(model_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all pieces in a row, and where each starts and how many it has."""
    m = _model(model_file)
    first_byte = m.piece_to_id("<0x00>")
    pieces = [bytes([i - first_byte]) if m.is_byte(i) else b"" if m.is_control(i) else m.id_to_piece(i).replace(SPACE, " ").encode()
              for i in range(m.get_piece_size())]
    sizes = np.array([len(p) for p in pieces])
    return np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes


def encode_words(words: DataFrame, model_file: str) -> DataFrame:
    """``words`` with ``ids``, found by each word's lattice of pieces; ``word`` is unique and has marks for spaces.

    Characters without a piece become the pieces of their UTF-8 bytes.
    """
    table = piece_table(model_file)
    longest = max(len(p) for p, _, _ in table)
    scores = Counter(score for p, _, score in table if len(p) > 1)
    ranks = {score: rank for rank, score in enumerate(sorted(scores, reverse=True), 1)}
    rows = [(p, i, ranks[score] if len(p) > 1 else 0, len(p) > 1 and scores[score] > 1) for p, i, score in table]
    pieces = F.broadcast(words.sparkSession.createDataFrame(rows, "piece string, id int, rank int, tied boolean"))
    first_byte = _model(model_file).piece_to_id("<0x00>")
    others = [c for c in words.columns if c != "word"]
    size = F.col("stop") - F.col("start")
    lattice = (words.select("word", *others, F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
               .select("*", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, F.length("word")))).alias("stop"))
               .select("word", "start", "stop", F.substring("word", F.col("start") + 1, size).alias("piece"),
                       *(F.when(F.col("stop") == 1, F.col(c)).alias(c) for c in others))
               .join(pieces, "piece", "left").where((F.col("id").isNotNull()) | (size == 1))
               .groupBy("word").agg(
                   F.sort_array(F.collect_list(F.struct(F.coalesce("rank", F.lit(0)).alias("rank"), "start", "stop", "id"))).alias("edges"),
                   F.coalesce(F.bool_or("tied"), F.lit(False)).alias("tied"), *(F.first(c, ignorenulls=True).alias(c) for c in others)))
    # A piece's halves have better ranks than itself, so one pass in the order of ranks does; pieces of one rank need a new look after each step.
    # The places between a word's pieces are the bits of a number.
    ends = "(shiftleft(1L, e.start) | shiftleft(1L, e.stop))"
    inside = "(shiftleft(1L, e.stop) - shiftleft(2L, e.start))"
    bits = f"""
        aggregate(slice(edges, length(word) + 1, size(edges)), shiftleft(2L, length(word)) - 1, (cuts, e) ->
            if(bit_count(cuts & {inside}) = 1 and cuts & {ends} = {ends}, cuts & ~{inside}, cuts))"""
    # In long words they are a list, with two marks in front, so that a place without a cut, found at 0, never has a neighbour.
    at = "cast(array_position(cuts, e.start) as int)"
    joins, joined = f"get(cuts, {at} + 1) = e.stop", f"array_remove(cuts, get(cuts, {at}))"
    every = "concat(array(-1, -1), sequence(0, length(word)))"
    cuts = f"""
        if(tied, aggregate(sequence(1, length(word)), {every}, (cuts, step) ->
                aggregate(slice(filter(edges, e -> {joins}), 1, 1), cuts, (cuts, e) -> {joined})),
            aggregate(slice(edges, length(word) + 1, size(edges)), {every}, (cuts, e) -> if({joins}, {joined}, cuts)))"""
    short = f"length(word) <= {LONGEST_IN_BITS} and not tied"
    parts = f"""
        sort_array(transform(if({short}, filter(edges, e -> bits & ({inside} | {ends}) = {ends}), filter(edges, e -> get(cuts, {at}) = e.stop)),
            e -> struct(e.start as start, e.id as id)))"""
    ids = f"""
        if(exists(parts, p -> p.id is null), flatten(transform(parts, p -> if(p.id is not null, array(p.id),
            transform(sequence(1, octet_length(substring(word, p.start + 1, 1))),
                b -> {first_byte} + cast(conv(substring(hex(encode(substring(word, p.start + 1, 1), 'utf-8')), 2 * b - 1, 2), 16, 10) as int))))),
            transform(parts, p -> p.id))"""
    return (lattice.withColumn("bits", F.expr(f"if({short}, {bits}, null)")).withColumn("cuts", F.expr(f"if({short}, null, {cuts})"))
            .withColumn("parts", F.expr(parts)).select("word", *others, F.expr(ids).alias("ids")))


_find_words = re.compile(_WORD).findall


def _words(text: str) -> list[str]:
    """The words of a text as the model sees it: spaces as marks, one more in front."""
    return _find_words(SPACE + text.replace(" ", SPACE)) if text else []


class _WordIds(dict):
    """The ids of a block's words, given out in the order in which the words first occur."""

    def __init__(self, ids: dict[int, bytes]):
        super().__init__()
        self.ids = ids

    def __missing__(self, word: str) -> bytes:
        self[word] = found = self.ids[len(self)]
        return found


def _keep_blocks(docs: DataFrame, folder: str, text_col: str) -> DataFrame:
    """(word, place) for each different word of each block of texts; writes the blocks to ``folder`` on the way.

    A place is the block's number, then the word's in the block.  A repeated task writes the same blocks again under their final names.
    """
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_store(folder)
        store.create_dir(path, recursive=True)
        slices = (batch.slice(at, DOCS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, DOCS_AT_ONCE))
        block = TaskContext.get().partitionId() << 12
        rows = next(slices, None)
        while rows is not None:
            words, chars, attempt = {SPACE: None}, 0, f"{path}/.{uuid.uuid4().hex}"
            with store.open_output_stream(attempt) as out, pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as blocks:
                while rows is not None and chars < BLOCK_CHARS:
                    blocks.write_batch(rows)
                    for text in rows.column(text_col).to_pylist():
                        if text:
                            words.update(dict.fromkeys(_words(text)))
                            chars += len(text)
                    rows = next(slices, None)
            store.move(attempt, f"{path}/{block}")
            found = pa.array(words, pa.string())
            places = pa.array(np.arange(len(words)) + (block << _NUMBER_BITS))
            yield from pa.Table.from_arrays([found, places], names=["word", "place"]).to_batches(WORDS_AT_ONCE)
            block += 1

    return docs.mapInArrow(kept, "word string, place bigint")


def _taken(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after the other."""
    return values[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _packed(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Values in a row as compressed bytes up to each end."""
    return [zlib.compress(part.tobytes(), 1) for part in np.split(values, ends[:-1])]


def _by_block(batches: Iterator[pa.RecordBatch], id_type: str) -> Iterator[pa.RecordBatch]:
    """Rows of (places, ids) as one row for each block: the steps between its words' numbers, how many ids each has, and these."""
    while some := list(islice(batches, BATCHES_AT_ONCE)):
        table = pa.Table.from_batches(some).combine_chunks()
        if not len(table):
            continue
        places, ids = table["places"].chunk(0), table["ids"].chunk(0)
        place, row = places.flatten().to_numpy(), np.repeat(np.arange(len(table)), places.value_lengths().to_numpy())
        order = np.argsort(place)
        place, row = place[order], row[order]
        sizes = ids.value_lengths().to_numpy()
        starts, sizes = (np.cumsum(sizes) - sizes)[row], sizes[row]
        block = place >> _NUMBER_BITS
        ends = np.append(np.flatnonzero(np.diff(block)) + 1, len(block))
        steps = np.diff(place, prepend=0)
        first = np.append(0, ends[:-1])
        steps[first] = place[first] - (block[first] << _NUMBER_BITS)
        found = _taken(ids.flatten().to_numpy(), starts, sizes).astype(id_type)
        yield pa.RecordBatch.from_arrays([pa.array(block[first]), *(pa.array(x, pa.binary()) for x in (
            _packed(steps.astype("<u4"), ends), _packed(sizes.astype("<u4"), ends), _packed(found, np.cumsum(sizes)[ends - 1])))],
            names=["block", "steps", "sizes", "ids"])


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the model's ids of the whole text, and ``decoded``, whether they give the text again.

    They do unless the text itself holds the mark that stands for a space.  Null and empty texts have no ids.
    Columns of ``docs`` with the names of the two new ones are replaced.  Texts are kept under the session's shared folder.
    """
    docs = docs.drop("piece_ids", "decoded")
    folder = new_run_folder(docs.sparkSession, "pieces")
    id_type = "<u2" if _model(model_file).get_piece_size() <= 1 << 16 else "<u4"
    # Few bytes of words are much work, so their partitions stay as many as they are.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = _keep_blocks(docs, folder, text_col).repartition(parts, "word").groupBy("word").agg(F.collect_list("place").alias("places"))
    found = (encode_words(words, model_file).select("places", "ids")
             .mapInArrow(lambda batches: _by_block(batches, id_type), "block bigint, steps binary, sizes binary, ids binary"))

    def encoded(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            numbers, sizes = (np.cumsum(np.frombuffer(zlib.decompress(row[c]), dtype="<u4"), dtype=np.int64) for c in ("steps", "sizes"))
            data = np.frombuffer(zlib.decompress(row["ids"]), dtype=id_type).astype("<i4").tobytes()
            ends = (sizes * 4).tolist()
            ids.update(zip(numbers.tolist(), (data[start:end] for start, end in zip([0, *ends], ends))))
        known = _WordIds(ids)
        known[SPACE]  # every block's first word, so that one without texts has a word too
        store, path = file_store(folder)
        with store.open_input_stream(f"{path}/{key[0].as_py()}") as source, pa.ipc.open_stream(source) as block:
            for rows in block:
                texts = [t or "" for t in rows.column(text_col).to_pylist()]
                found = [b"".join(map(known.__getitem__, _words(t))) for t in texts]
                ends = np.cumsum([0] + [len(f) // 4 for f in found], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))
                same = pa.array([_decoded(np.frombuffer(f, dtype="<i4"), model_file) == t for f, t in zip(found, texts)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, same], names=[*rows.schema.names, "piece_ids", "decoded"])

    schema = T.StructType([*docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BooleanType())])
    return found.repartition(parts, "block").groupBy("block").applyInArrow(encoded, schema)


def _decoded(ids: np.ndarray, model_file: str) -> str:
    data, starts, sizes = _piece_bytes(model_file)
    size = sizes[ids]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return data[np.repeat(starts[ids], size) + within].tobytes()[1:].decode("utf-8", "replace")


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """The text of a column of piece ids; bytes that are no UTF-8 become replacement characters."""
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([_decoded(x.values.to_numpy(), model_file) if x.is_valid else None for x in lists], pa.string())

    return F.arrow_udf(decoded, "string").asNondeterministic()(ids)
