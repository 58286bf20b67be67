"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import cut_lineage


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of every node to the least node around it.

    ``links`` is (low, high) with low < high. With ``larger_only`` each node passes on its
    larger neighbours, otherwise its smaller ones and itself.
    """
    if larger_only:
        both = links.union(links.select(F.col("high"), F.col("low"))).toDF("node", "other")
    else:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("_node"), F.least("node", "least").alias("least"))
    tied = both.join(least, F.col("node") == F.col("_node"))
    passed = tied.where("other > node").select("least", "other") if larger_only else (
        tied.select("least", "other").union(least.select("least", "_node")))
    return passed.toDF("low", "high").where("low < high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (two columns of ids); component is its least node.

    Rounds grow with the logarithm of the longest chain. No node's neighbours are ever
    gathered into one row, and each round is kept in the checkpoint folder.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                        .where("low < high").distinct())
    state = None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if digest == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", F.col("low").alias("component")).distinct())
        state = digest
        links = cut_lineage(_stars(_stars(links, False), True))
