"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the table ``labels``,
and returns a table that is written before the next stage reads it.  All but the
last return the columns of ``documents``, and keep further columns of any name.  A
null text counts as empty, and an empty table gives an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.packing import pack
from threatlens.llm.quality_model import features, fit_rules
from threatlens.llm.quality_rules import judge
from threatlens.llm.repeats import without_repeats
from threatlens.llm.simhash import without_near_duplicates
from threatlens.llm.statistics import text_statistics
from threatlens.sources.storage import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality score, learned from all labels, gives a half or more."""
    measured = materialize(docs.select("doc_id", text_statistics("text").alias("s")), spark, "pipeline")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit_rules(measured.join(labels, "doc_id"))
    return (docs.select(F.struct("*").alias("doc"), text_statistics("text").alias("s"))
            .where(model.score(features()) >= 0.5).select("doc.*"))


def keep_usual(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the quality rules of their language and source."""
    return judge(docs.select("lang", "source", F.struct("*").alias("doc")), "doc.text").where("kept").select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash over three-word shingles links at two or fewer bits."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur more than once; a document may end up empty."""
    cut = without_repeats(docs.select(F.struct("*").alias("doc")), 200, "doc.doc_id", "doc.text", whole_characters=True)
    text = F.col("repeats.kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cut.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of at most 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_usual),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the table ``documents`` of ``folder`` and returns the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, "pipeline")
    return docs
