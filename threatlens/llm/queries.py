"""Runnable jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder.

Each job takes (spark, folder) and applies one operator of this package to whole tables with production settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import (fill_in_middle, html_text, lm_scores, mixing, packing, pieces, quality_model, quality_rules, repeats,
                            simhash, token_files, vector_codes, vector_links)
from threatlens.llm.statistics import text_statistics
from threatlens.operators.sequence import null_safe_join
from threatlens.sources.storage import materialize, new_run_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PACKED_END, STORED_END = 2, 1
SIMHASH_WORDS, SIMHASH_BITS = 3, 2
LEAST_COSINE = 0.93
REPEATED_BYTES = 200
SOURCE_WEIGHTS = (5, 2, 1)
CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS = 4, 256, 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group of documents at two or fewer differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def held_out(doc_id: Column) -> Column:
    """Whether labels of a document are kept from learning, by the checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels of two thirds of the documents."""
    measured = materialize(_table(spark, folder, "documents").select("doc_id", text_statistics("text").alias("s")),
                           spark, "quality-scores")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    model = quality_model.fit_rules(measured.join(labels, "doc_id"))
    return (measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(quality_model.features()).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether the rules of its language and source keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "lang", "source", "text"), keep_text=False)
    return judged.select("doc_id", *[f"s.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer(WORD_TOKENIZER), PACKED_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as binary token files and reads back each document's place, length and checksum."""
    target = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), target, _tokenizer(WORD_TOKENIZER), STORED_END)
    return token_files.read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text without menus, notices, forms, comments and markup."""
    return (_table(spark, folder, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of links within its label at a cosine of 0.93 or more, its group and whether it stays."""
    return vector_links.near_duplicate_vectors(_table(spark, folder, "embeddings"), LEAST_COSINE)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 bytes that occur twice or more in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (repeats.without_repeats(docs, REPEATED_BYTES)
            .select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256")))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and whether they decode to its text again."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (pieces.encode_pieces(docs, _tokenizer(PIECE_TOKENIZER))
            .select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids", "decoded"))


def likeness_to_good_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's losses in a model of documents labelled good and harmless and in one of all documents."""
    labels = (_table(spark, folder, "labels").groupBy("doc_id")
              .agg((F.min("quality") == 1).alias("good"), (F.max("toxic") == 0).alias("harmless")))
    docs = (_table(spark, folder, "documents").select("doc_id", "text")
            .join(labels.hint("merge"), "doc_id", "left"))  # labels grow with the documents
    return lm_scores.cross_entropy_difference(docs, F.col("good") & F.col("harmless")).select("doc_id", "lm.*")


def texts_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut in three for fill-in-middle training, with checksums of its new form and of the text rebuilt from it."""
    key = F.concat(F.lit("1:"), F.col("doc_id").cast("string"))
    cut = _table(spark, folder, "documents").select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), key).alias("cut"))
    return cut.select("doc_id", "cut.n", "cut.form", "cut.prefix_chars", "cut.middle_chars", F.sha2("cut.output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(F.col("cut.output"), F.col("cut.form")), 256).alias("restored_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in words and how many words of it a mix takes that weighs sources 5, 2 and 1 in turn."""
    taken = mixing.repetitions(_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's four-byte code and what it loses by it, alone and over its label."""
    vectors = _table(spark, folder, "embeddings").select(F.struct("vec_id", "label").alias("key"), "embedding")
    codes, codebooks = vector_codes.compress(vectors, "key", "embedding", CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS)
    codes = materialize(codes.select("key.*", F.lower(F.hex("code")).alias("code"), "error"), spark, "vector-codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return null_safe_join(codes, labels, ["label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_checksum(codebooks)).alias("codebooks_sha256"))
