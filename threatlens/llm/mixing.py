"""Mixing of sources in wanted proportions by repeating and leaving out documents.

Sizes are summed for each source, and each source gets a target: its share of all
sizes by weight, but at most LIMIT times what it has.  What a limit leaves over is
shared by weight among the others, again and again until no target is above its
limit.  A document then occurs target / size times on average: the whole part of
that rate for certain, and once more with the rest as probability, drawn from a
hash of its id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.operators.ordered import numbered
from threatlens.operators.sequence import null_safe_join
from threatlens.sources.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
LIMIT = 3
SEED = 42


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Adds ``weight``: ``weights`` in turn over the sources in order of their code points, null last."""
    turn = F.array(*[F.lit(w).cast("bigint") for w in weights])
    placed = numbered(sizes, [F.col("source").asc_nulls_last()])
    return placed.withColumn("weight", F.get(turn, (F.col("position") % len(weights)).cast("int"))).drop("position")


def with_targets(sizes: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Adds ``target`` to a table (source, source_size, weight); the targets sum to all sizes.

    A round is one aggregation over the table.  What a unit of weight gets only grows, so a source that has reached
    its limit stays there, and the rounds end when no other one reaches it.
    """
    most = F.col("source_size") * limit
    share, at_limit = 0.0, -1
    while True:
        above = most < F.col("weight") * F.lit(share)
        total, used, weight, count = sizes.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(above, most)), F.lit(0)), F.sum(F.when(~above, F.col("weight"))),
            F.count_if(above)).first()
        if count == at_limit or not weight:
            return sizes.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(share)))
        share, at_limit = (total - used) / weight, count


def source_rates(docs: DataFrame, weights: tuple[int, ...], limit: int = LIMIT) -> DataFrame:
    """(source, source_size, weight, target) of a table (source, size)."""
    spark = docs.sparkSession
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return materialize(with_targets(materialize(cycled_weights(sizes, weights), spark, "mixing"), limit), spark, "mixing")


def copies(key: Column, seed: int = SEED) -> Column:
    """How often the mix takes a document with this key, by the ``target`` and ``source_size`` beside it."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")


def repetitions(docs: DataFrame, weights: tuple[int, ...], limit: int = LIMIT, seed: int = SEED, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, copies) for each document: how often the mix takes it.

    Sizes count words.  A null text has size 0, and null is a source of its own, the last.  Documents of a source
    without words are left out of the mix.  Rows that repeat an id draw alike.  An empty table gives an empty table.
    """
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), docs.sparkSession, "mixing")
    return null_safe_join(sized, source_rates(sized, weights, limit), ["source"]).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies(F.col("id"), seed).alias("copies"))


def mixed(docs: DataFrame, weights: tuple[int, ...], limit: int = LIMIT, seed: int = SEED, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: every document as often as :func:`repetitions` says, with all its columns."""
    rates = source_rates(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), weights, limit)
    whole = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"))
    often = copies(F.col("doc").getField(id_col), seed)
    return (null_safe_join(whole, rates, ["source"]).where(often > 0)
            .select("doc", F.explode(F.sequence(F.lit(1), often.cast("int")))).select("doc.*"))
