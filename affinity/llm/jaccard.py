"""Near-duplicate join on word shingles with adaptive multi-match prefixes.

Two sets with a Jaccard similarity of at least t that are ordered alike must share at
least m of their first (n - ceil(t n) + m) shingles, for any m. Every document picks the
m (and with it the length of its prefix) that its estimated candidates make cheapest;
a pair is a candidate if it shares as many prefix shingles as the smaller of both m.
Rare shingles come first, so passages that many documents share stay out of prefixes.
Prefixes are told apart by the size of their sets: documents too unequal in size to be
similar don't meet, however many rare shingles they share by chance.

Equal shingle sets form one class with one representative. Only classes are joined.
Candidates are compared in full only while they are not linked by others, so groups of
many near copies take about one comparison for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.components import connected_components
from affinity.session import cut_lineage, fresh_path, stored

# Frequent shingles that are put behind all others, with their estimated number of documents.
MAX_FREQUENT = 1_000_000
# A shingle is reported as frequent by a task that sees it in this many of its documents.
FREQUENT_IN_CHUNK = 3
CHUNK = 2_000_000
# Most prefix shingles that a pair may be asked to share, and the cost of checking a
# candidate relative to that of reading one prefix entry.
MAX_MATCHES = 4
CHECK_COST = 20
# Documents of one shared shingle that a task compares at once.
BLOCK = 1000
BINS = 128
# Bins by which candidates are compared once more before their whole sets are, four bits each.
FINE_BINS = 1024
# Hash buckets by which texts and sets are filtered: the bound of a broadcast table.
ID_BUCKETS = 1 << 20

_random = np.random.default_rng(7)
_PLACES = _random.integers(0, 2**63, 1024, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Lower-cases A-Z and sends ASCII white space to 0, other bytes to their value plus one.
_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_FOLD[[32, *range(9, 14)]] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of the whole text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; one without words has none.
    """
    codes = _FOLD[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    inside = codes > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    weights = _PLACES[place & 1023] * (2 * (place >> 10) + 1).astype(np.uint64)
    hashes = _mixed(np.add.reduceat(codes[inside] * weights, starts) + lengths.astype(np.uint64))
    width = min(words, len(hashes))
    shingles = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = _mixed((shingles * np.uint64(31)) ^ hashes[k:len(hashes) - width + 1 + k])
    return np.unique(shingles)


def _frequent_shingles(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report():
            shingle, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= FREQUENT_IN_CHUNK
            return pa.RecordBatch.from_arrays([pa.array(shingle[often].view(np.int64)), pa.array(n[often])],
                                              names=["shingle", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.append(shingle_set(text.as_py(), words))
                size += len(held[-1])
                if size >= CHUNK:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    return count


def _least_overlap(n: np.ndarray | int, percent: int):
    """Fewest shingles that a set of n must share with any similar set: ceil(percent n / 100)."""
    return -(-percent * n // 100)


def choose_prefix(ordered_cost: np.ndarray, percent: int) -> tuple[int, int]:
    """(matches, length) of the cheapest prefix, given the documents per shingle in order.

    A prefix that must share m shingles has at most (entries / m) candidates to check.
    """
    size = len(ordered_cost)
    base = size - _least_overlap(size, percent) + 1
    reads = np.cumsum(ordered_cost - 1)
    costs = [(reads[base + m - 2] * (1 + CHECK_COST / m) + m, m)
             for m in range(1, MAX_MATCHES + 1) if base + m - 1 <= size]
    matches = min(costs)[1]
    return matches, base + matches - 1


def size_zones(size: int, percent: int) -> set[int]:
    """One or two size classes of a set; any two sets whose sizes allow for similarity have one in common.

    Classes are four times as wide as the largest allowed ratio, so a quarter of all sets have two.
    """
    width = 4 * math.log(100 / percent) or 1.0
    return {math.floor(math.log(n) / width) for n in (size, size * 100 / percent)}


def _signatures(words: int, percent: int, frequent):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents = frequent.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py(), words)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, 0, None, None))
                    continue
                cost = np.ones(len(shingles), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    cost = np.where(known[at] == shingles, documents[at], 1)
                order = np.argsort(cost, kind="stable")
                matches, length = choose_prefix(cost[order], percent)
                bins = np.bincount((shingles % np.uint64(BINS)).astype(np.int64), minlength=BINS)
                with np.errstate(over="ignore"):
                    key = [int(k) for k in np.array([shingles.sum(), _mixed(shingles ^ _MIX).sum()]).view(np.int64)]
                prefix = [_mixed(shingles[order[:length]] ^ np.uint64(zone + 1)) for zone in size_zones(len(shingles), percent)]
                rows.append((doc_id, len(shingles), *key, matches, np.concatenate(prefix).view(np.int64),
                             bins.astype(np.uint8).tobytes() if bins.max() < 256 else None))
            names = ["doc_id", "n_shingles", "key_a", "key_b", "matches", "prefix", "bins"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else
                                             [pa.array([], t) for t in types], names=names)

    return sign


def block_pairs(shingle: int, crossing: bool, rows: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Candidate pairs among documents that share ``shingle``.

    Rows are (rep, n_shingles, matches, block, shared, weights, bins) in order of rep;
    ``weights`` has the number of prefix shingles that each of ``shared`` stands for. With
    ``crossing`` only pairs from different blocks count. ``bins`` holds the number of a
    set's shingles per hash bin, or null where one overflows: an upper bound of the overlap.
    """
    reps, sizes, needed, block = (np.array(c) for c in list(zip(*rows))[:4])
    shared = [dict(zip(r[4], r[5])) for r in rows]
    exact = np.array([r[6] is not None for r in rows])
    bins = np.stack([np.frombuffer(r[6] or bytes(BINS), np.uint8) for r in rows])
    for i in range(len(rows) - 1):
        small, large = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
        possible = small * 100 >= percent * large
        if crossing:
            possible &= block[i + 1:] != block[i]
        # The overlap that the similarity asks for, against the most that the bins allow.
        least = -(-percent * (small + large) // (100 + percent))
        possible &= (np.minimum(bins[i], bins[i + 1:]).sum(1, dtype=np.int64) >= least) | ~(exact[i] & exact[i + 1:])
        for other in np.flatnonzero(possible) + i + 1:
            both = shared[i].keys() & shared[other].keys()
            # A pair is reported by the least shingle that it shares only.
            if min(both) == shingle and sum(map(shared[i].get, both)) >= min(needed[i], needed[other]):
                yield int(reps[i]), int(reps[other])


def _candidates(percent: int):
    """Reads (shingle, low, high) groups that arrive sorted; holds one group at a time."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple[int, int]] = []

        def packed():
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for (shingle, low, high), group in groupby(rows, key=lambda row: row[:3]):
            found += block_pairs(shingle, low != high, [row[3:] for row in group], percent)
            if len(found) >= 10_000:
                yield packed()
                found = []
        yield packed()

    return pairs


def packed_counts(shingles: np.ndarray) -> bytes | None:
    """Number of shingles per fine hash bin, four bits each; None where one overflows."""
    counts = np.bincount((shingles % np.uint64(FINE_BINS)).astype(np.int64), minlength=FINE_BINS)
    return (counts[::2] | counts[1::2] << 4).astype(np.uint8).tobytes() if counts.max() < 16 else None


def _fine_counts(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([packed_counts(s) for s in sets], pa.binary())],
                                             names=["doc_id", "size", "counts"])

    return count


def _possible(percent: int):
    """Reads (a, b, size_a, size_b, counts_a, counts_b); leaves out pairs whose counts allow for too small an overlap."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            counts = [batch.column(i) for i in (4, 5)]
            one, other = (np.frombuffer(b"".join(c.fill_null(bytes(FINE_BINS // 2)).to_pylist()), np.uint8)
                          .reshape(-1, FINE_BINS // 2) for c in counts)
            most = (np.minimum(one & 15, other & 15) + np.minimum(one >> 4, other >> 4)).sum(1, dtype=np.int64)
            unknown = np.logical_or(*(~c.is_valid().to_numpy(zero_copy_only=False) for c in counts))
            kept = pa.array((most >= -(-percent * sizes // (100 + percent))) | unknown)
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(kept) for i in (0, 1)], names=["a", "b"])

    return possible


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])

    return sets


def near_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may have a doc_id of ``ids``, and those that have none; no row is moved."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    buckets = F.broadcast(ids.select(bucket.alias("_bucket")).distinct())
    return tuple(docs.withColumn("_bucket", bucket).join(buckets, "_bucket", how).drop("_bucket")
                 for how in ("left_semi", "left_anti"))


def sets_of(docs: DataFrame, involved: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents in ``involved``, one row per doc_id.

    Repeated ids are dropped while they still have texts, which take less room in a shuffle than their shingles.
    """
    # Most texts without a candidate are left out before any text is moved.
    needed, _ = near_ids(docs.select("doc_id", "text"), involved)
    return (needed.join(involved, "doc_id").dropDuplicates(["doc_id"])
            .mapInArrow(_sets(words), "doc_id long, shingles array<long>"))


def shingle_classes(signatures: DataFrame) -> DataFrame:
    """(rep, n_shingles, matches, prefix, bins) of each set that documents have, rep being the least of these.

    Only sets that may have several documents are dealt out; all others stay where they are.
    """
    keys = ["key_a", "key_b", "n_shingles"]
    columns = ["rep", "n_shingles", "matches", "prefix", "bins"]
    filled = signatures.where("n_shingles > 0").withColumn("bucket", F.pmod("key_a", F.lit(ID_BUCKETS)))
    several = F.broadcast(cut_lineage(filled.groupBy("bucket", *keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                                      .select("bucket").distinct()))
    shared = (filled.join(several, "bucket", "left_semi").groupBy(*keys)
              .agg(F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in columns[2:])))
    alone = filled.join(several, "bucket", "left_anti").withColumnRenamed("doc_id", "rep")
    return alone.select(columns).union(stored(shared.select(columns), "shingle-classes"))


def similar_pairs(docs: DataFrame, signatures: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified (a, b) of class representatives whose sets are similar but not equal: enough of them to link all that are."""
    classes = shingle_classes(signatures)

    # Dealt once, both for finding the holders of each shingle and for the join with what was found: the
    # plans of both agree, as the join would add this very filter.
    entries = (classes.select("rep", "n_shingles", F.explode("prefix").alias("shingle")).where("shingle is not null")
               .repartition("shingle"))
    # Copies share most of their prefixes: of shingles held by the same documents, one stands for all.
    holders = (entries.groupBy("shingle")
               .agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("first"), F.max("rep").alias("last"),
                    F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("holders"),
                    F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"))
               .where((F.col("n") > 2) | (F.col("n") == 2) & (F.col("smallest") * 100 >= percent * F.col("largest")))
               .groupBy("n", "first", "last", "holders")
               .agg(F.min("shingle").alias("shingle"), F.count(F.lit(1)).cast("int").alias("weight")))
    live = cut_lineage(entries.join(holders.select("shingle", "n", "weight"), "shingle"))
    live = live.drop("n_shingles")
    per_class = (live.groupBy(F.col("rep").alias("_rep"))
                 .agg(F.collect_list(F.struct("shingle", "weight")).alias("listed"))
                 .select("_rep", F.col("listed.shingle").alias("shared"), F.col("listed.weight").alias("weights")))
    listed = (live.drop("weight")
              .join(per_class.join(classes.select("rep", "n_shingles", "matches", "bins"), F.col("rep") == F.col("_rep"))
                    .drop("rep"), F.col("rep") == F.col("_rep")).drop("_rep"))
    # A long list is cut into blocks, and every pair of blocks is a group of its own.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = listed.withColumn("block", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
    dealt = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "n"))
    group = ["shingle", "low", "high"]
    candidates = cut_lineage(
        dealt.select(*group, "rep", "n_shingles", "matches", "block", "shared", "weights", "bins")
        .repartition(*group).sortWithinPartitions(*group, "rep").mapInArrow(_candidates(percent), "a long, b long"))

    def ids(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    counts = cut_lineage(near_ids(docs, ids(candidates))[0].mapInArrow(_fine_counts(words), "doc_id long, size long, counts binary"))
    candidates = cut_lineage(
        candidates.join(counts.toDF("a", "size_a", "counts_a"), "a").join(counts.toDF("b", "size_b", "counts_b"), "b")
        .select("a", "b", "size_a", "size_b", "counts_a", "counts_b").mapInArrow(_possible(percent), "a long, b long").distinct())
    sets = stored(sets_of(docs, ids(candidates), words), "shingle-sets")

    def similar(pairs: DataFrame) -> DataFrame:
        needed, _ = near_ids(sets, ids(pairs))
        both = (pairs.join(needed.toDF("a", "set_a"), "a").join(needed.toDF("b", "set_b"), "b")
                .withColumn("common", F.size(F.array_intersect("set_a", "set_b"))))
        return (both.where(100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common")))
                .select("a", "b"))

    # Of a group of near copies, each is compared with one other first. Pairs that this has linked need no comparison.
    links = cut_lineage(similar(candidates.groupBy("b").agg(F.min("a").alias("a"))))
    linked = connected_components(links)
    apart = cut_lineage(
        candidates.join(linked.toDF("a", "component_a"), "a", "left").join(linked.toDF("b", "component_b"), "b", "left")
        .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b"))
    return links.union(similar(apart))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked to by any chain.

    Two documents link when their sets of distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent. Null and empty texts have no shingles and
    no links; their component is their own doc_id. Rows without a doc_id are left out of
    the join and returned unlinked. doc_ids are taken to be unique; of rows that repeat
    one, each keeps its own set size and all share a component. Further columns of
    ``docs`` are not used.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = (texts.select("text").mapInArrow(_frequent_shingles(words), "shingle long, n long")
                .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle")
                .limit(MAX_FREQUENT).toPandas())
    shingle = frequent["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    known = spark.sparkContext.broadcast((shingle[order], frequent["n"].to_numpy(np.int64)[order]))

    signatures_path = fresh_path(spark, "shingle-signatures")
    texts.mapInArrow(_signatures(words, percent, known),
                     "doc_id long, n_shingles long, key_a long, key_b long, matches int, prefix array<long>, bins binary"
                     ).write.parquet(signatures_path)
    signatures = spark.read.parquet(signatures_path)
    identified = signatures.where("doc_id is not null")
    components = connected_components(similar_pairs(texts, identified, words, percent))

    classes = (identified.where("n_shingles > 0").groupBy("key_a", "key_b", "n_shingles").agg(F.min("doc_id").alias("rep"))
               .join(components, F.col("rep") == F.col("node"), "left")
               .select("key_a", "key_b", "n_shingles", F.coalesce("component", "rep").alias("component_id")))
    joined = signatures.select("doc_id", "n_shingles", "key_a", "key_b").join(
        classes, ["key_a", "key_b", "n_shingles"], "left")
    return joined.select("doc_id", "n_shingles",
                         F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
