"""Approximate nearest neighbours with a forest of hash prefixes.

Vectors are dealt out to shards of bounded size. Each shard holds, per tree, the sorted
array of its vectors' long hash strings (signs of random projections). A query descends
every tree to its longest matching prefix and then ascends in all trees at once, one
bit at a time, until enough candidates share its prefixes; these are compared exactly.
Every block of queries visits every shard, and the best of all shards are ranked.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 32
BITS = 32
# Vectors in a shard and queries in a block, on average.
SHARD = 8192
QUERY_BLOCK = 4096
# Candidates a query gathers in a shard, counted over all trees, as a share of the shard's vectors.
GATHER = 1.5


def hash_strings(vectors: np.ndarray, trees: int = TREES, seed: int = 11) -> np.ndarray:
    """One string of BITS bits per tree (rows) and vector (columns), as integers."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], trees * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), trees, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


class PrefixForest:
    """Sorted arrays of hash strings, one per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        hashes = hash_strings(vectors, trees)
        self.orders = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.orders, axis=1)

    def matches(self, strings: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Per query (columns of ``strings``), the places of vectors found by the longest prefix length
        at which all trees together hold at least ``wanted`` matches."""
        queries = strings.shape[1]
        starts, stops = (np.zeros((len(self.sorted), queries), np.int64) for _ in range(2))
        open_queries = np.arange(queries)
        for free in range(BITS + 1):
            low = strings[:, open_queries] >> free << free
            for tree, keys in enumerate(self.sorted):
                starts[tree, open_queries] = np.searchsorted(keys, low[tree], side="left")
                stops[tree, open_queries] = np.searchsorted(keys, low[tree] + (1 << free), side="left")
            enough = (stops - starts)[:, open_queries].sum(0) >= wanted
            open_queries = open_queries[~enough]
            if not len(open_queries):
                break
        found = []
        for q in range(queries):
            hit = np.zeros(self.sorted.shape[1], bool)
            for tree, order in enumerate(self.orders):
                hit[order[starts[tree, q]:stops[tree, q]]] = True
            found.append(np.flatnonzero(hit))
        return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search(k: int, gather: float):
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(shard):
            asked, held = _matrix(queries["embedding"]), _matrix(shard["embedding"])
            ids = shard["vec_id"].to_numpy()
            places = PrefixForest(held).matches(hash_strings(asked), int(gather * len(shard)) + k)
            for query, vector, at in zip(queries["vec_id"], asked, places):
                at = at[ids[at] != query]
                scores = held[at] @ vector
                if len(at) > k:
                    near = scores >= np.partition(scores, len(at) - k)[len(at) - k]
                    at, scores = at[near], scores[near]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": scores[best]}))
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return pd.concat(found) if found else empty

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, gather: float = GATHER) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest vectors found for each query, by inner product.

    Both tables have vec_id and embedding. A query never finds its own vec_id; ties go to the
    smaller vec_id. Vectors that are null, zero, without an id, or hold null or non-finite
    components take no part, nor do those whose length differs from the commonest one.
    Rows that repeat a vec_id count once. Further columns are not used.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)))

    held, asked = usable(vectors), usable(queries)
    lengths = held.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").collect()
    length = lengths[0]["length"] if lengths else 0
    held, asked = (df.where(F.size("embedding") == length).dropDuplicates(["vec_id"]) for df in (held, asked))
    shards = max(1, round(sum(row["count"] for row in lengths) / SHARD))
    blocks = max(1, round(asked.count() / QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    found = (dealt(asked, "block", blocks, "shard", shards).groupBy("block", "shard")
             .cogroup(dealt(held, "shard", shards, "block", blocks).groupBy("block", "shard"))
             .applyInPandas(_search(k, gather), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
