"""Connected components of a link table, as Spark joins and aggregations.

Each round every node joins the neighbour with the least random rank, or stays
if its own is lower, and links are carried over to the merged nodes.  A
constant share of the nodes goes each round, whatever the shape of the graph,
so long chains end after a logarithmic number of rounds.  Rounds are written to
the session's shared folder, which also survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.sources.storage import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of a link; the component is its smallest node.

    Links are pairs of BIGINT in any direction; repeated links, links of a node
    with itself and links with a null end are allowed, the last two link nothing.
    """
    spark = links.sparkSession
    pairs = materialize(
        links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct(),
        spark, "components")
    merges = []
    while not pairs.isEmpty():
        salt = F.lit(len(merges))
        both = pairs.union(pairs.select("b", "a"))
        best = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(F.xxhash64("b", salt).alias("rank"), F.col("b").alias("id"))).alias("best"))
        merged = materialize(best.select(
            "node", F.when(F.col("best.rank") < F.xxhash64("node", salt), F.col("best.id")).otherwise(F.col("node")).alias("into")),
            spark, "components")
        merges.append(merged)
        pairs = materialize(
            pairs.join(merged.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            spark, "components")
    if not merges:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    last = merges.pop()
    while merges:
        last = (merges.pop().join(last.select(F.col("node").alias("into"), F.col("into").alias("end")), "into", "left")
                .select("node", F.coalesce("end", "into").alias("into")))
    last = materialize(last, spark, "components")
    names = last.groupBy("into").agg(F.min("node").alias("component"))
    return last.join(names, "into").select("node", "component")
