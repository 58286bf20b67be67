"""Ranked lexical search of many queries at once, sharing what the queries have in common.

Pairs of terms that several queries hold are mined and become nodes; pairs of nodes and terms
are mined in turn, so the queries end up as sums over a graph of shared sets. For a block of
documents each node's partial score is added up once, from its two parts, and every query that
refers to it takes the finished sum. Scores are whole numbers, so the order of adding does not matter.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import stored

# ASCII letters and digits, and every character beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

# Queries searched in one pass over the documents; a larger set takes several passes.
QUERIES_PER_PASS = 4096
# Whole numbers held at once for the partial scores of a block of documents.
BLOCK_CELLS = 4_000_000


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def share_terms(queries: list[Counter]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Shared sets of the queries' terms, and each query as parts to add up.

    Terms are numbers from 0. The n-th shared set gets the number (largest term) + 1 + n and is
    the sum of its two parts, which have smaller numbers. Every set is used by at least two queries.
    """
    parts = [Counter(q) for q in queries]
    free = 1 + max((t for q in queries for t in q), default=-1)
    sets: list[tuple[int, int]] = []
    while True:
        holders = defaultdict(list)
        for number, q in enumerate(parts):
            held = sorted(q)
            for i, a in enumerate(held):
                if q[a] > 1:
                    holders[a, a].append(number)
                for b in held[i + 1:]:
                    holders[a, b].append(number)
        shared = sorted((pair for pair, who in holders.items() if len(who) > 1), key=lambda pair: (-len(holders[pair]), pair))
        found = len(sets)
        for a, b in shared:
            # Pairs taken before in this round may have used up a part.
            still = [n for n in holders[a, b] if parts[n][a] > (a == b) and parts[n][b] > 0]
            if len(still) < 2:
                continue
            for n in still:
                parts[n].subtract((a, b))
                parts[n] += Counter((free + len(sets),))
            sets.append((a, b))
        if len(sets) == found:
            return sets, [sorted(q.elements()) for q in parts]


def _postings(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)``: each document's length and its terms that queries hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                known = Counter(vocabulary[w] for w in words if w in vocabulary)
                lengths.append(len(words))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class _Best:
    """The ``k`` best documents of each query so far: highest score, then smallest id."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.least = k, np.ones(n_queries, np.int64)
        self.rows = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        rows = np.hstack([self.rows, np.stack([query, scores[query, doc], ids[doc]])])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        full = place == self.k - 1
        self.least[rows[0, full]] = rows[1, full]


def _scored(postings: DataFrame, weights: np.ndarray, queries: list[Counter], totals: tuple[int, int], k: int) -> DataFrame:
    """``(query, score, doc_id)``: the best ``k`` documents of each query within every task."""
    sets, parts = share_terms(queries)
    n_terms, n_docs, n_words = len(weights), *totals
    step = max(1, BLOCK_CELLS // max(1, n_terms + len(sets) + len(queries)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(parts), k)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                block = batch.slice(start, step)
                ids, length = block.column("doc_id").to_numpy(), block.column("n_terms").to_numpy()
                terms = block.column("terms").flatten().to_numpy()
                tf = block.column("counts").flatten().to_numpy()
                doc = np.repeat(np.arange(len(ids)), np.diff(block.column("terms").offsets.to_numpy()))
                m = 75 + 25 * length * n_docs // n_words
                sums = np.zeros((n_terms + len(sets), len(ids)), np.int64)
                sums[terms, doc] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
                for n, (a, b) in enumerate(sets, n_terms):
                    np.add(sums[a], sums[b], out=sums[n])
                best.add(np.stack([sums[p].sum(axis=0) for p in parts]), ids)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best.rows)), ["query", "score", "doc_id"])

    return postings.where("size(terms) > 0 and doc_id is not null").mapInArrow(score, "query long, score long, doc_id long")


def _search_pass(docs: DataFrame, queries: dict[int, Counter], k: int) -> DataFrame:
    words = sorted(set().union(*queries.values()))
    vocabulary = {w: i for i, w in enumerate(words)}
    postings = stored(_postings(docs, vocabulary), "postings")
    n_docs, n_words = postings.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # At most one row per term of the queries.
    df = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(i, 0) + 1))) for i in range(len(words))], np.int64)
    numbered = [Counter({vocabulary[w]: n for w, n in q.items()}) for q in queries.values()]
    item_ids = F.array(*map(F.lit, queries))
    return (_scored(postings, weights, numbered, (n_docs, max(n_words, 1)), k)
            .select(F.get(item_ids, F.col("query").cast("int")).cast("long").alias("item_id"), "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    A term's weight falls with the documents that hold it, and its share of a score grows with its
    occurrences and falls with the document's length. Equal scores are ranked by smaller ``doc_id``.
    Items and documents without terms, documents without an id and scores of 0 have no rows. Repeated
    item rows count once, different texts of one ``item_id`` together; repeated documents are ranked one by one.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    waiting: dict[int, Counter] = {}
    last = None
    for row in items.orderBy("item_id", "text").toLocalIterator():
        if row["item_id"] != last and len(waiting) >= QUERIES_PER_PASS:
            found, waiting = found.unionByName(_search_pass(docs, waiting, k)), {}
        last = row["item_id"]
        words = Counter(terms_of(row["text"]))
        if words:
            waiting[last] = waiting.get(last, Counter()) + words
    if waiting:
        found = found.unionByName(_search_pass(docs, waiting, k))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
