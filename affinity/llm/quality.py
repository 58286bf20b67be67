"""Quality rules from text statistics and a hashed n-gram likelihood ratio.

Words and word pairs are hashed to a fixed number of buckets. Two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give each n-gram a log
likelihood ratio; a document's mean ratio per n-gram decides. Ratios are kept as
integers, so sums do not depend on the order of rows and a rerun decides alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import cut_lineage

# Words: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
# Steps per unit of log likelihood ratio.
SCALE = 1 << 16
# Trusted documents that the target model is counted on.
MAX_TRUSTED = 50_000
MIN_RATIO = -0.5
REPEAT_WINDOW = 5


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words the
    words inside five-word windows that occur at least twice, the first included. A text
    fails with fewer than 10 words or when over a fifth of its words are repeated. Null
    texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    last = REPEAT_WINDOW - 1
    hashed = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).withColumn(
        "_windows", F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - last, F.lit(0))),
                                lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, REPEAT_WINDOW)))))
    # Only texts with a repeated window pay for sorting windows by hash and place.
    ordered = hashed.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("_ordered", lambda w, i: (w["h"] == F.get("_ordered", i - 1)["h"])
                        | (w["h"] == F.get("_ordered", i + 1)["h"]))
    placed = ordered.withColumn("_starts", F.array_sort(F.transform(repeated, lambda w: w["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(REPEAT_WINDOW))).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n)
    counted = placed.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_windows", "_ordered", "_starts")
    return counted.withColumn("base_failed", (F.col("n_words") < 10)
                              | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def ngram_buckets(rows: DataFrame, text: Column) -> DataFrame:
    """``rows`` with one row per hashed n-gram of ``text``: its words and runs of signs, and pairs of them."""
    pieces = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"), F.lit(0))
    rows = rows.withColumn("_pieces", pieces)
    pairs = F.arrays_zip(F.col("_pieces").alias("a"), F.slice("_pieces", 2, F.size("_pieces")).alias("b"))
    kept = [c for c in rows.columns if c != "_pieces"]
    pairs = rows.select(*kept, F.inline(pairs))
    one, two = pairs.columns[-2:]
    hashes = F.array(F.xxhash64(one), F.xxhash64(F.lit(2), F.col(one), F.coalesce(two, F.lit(""))))
    return (pairs.select(*kept, F.explode(hashes).alias("_hash"))
            .select(*kept, F.pmod("_hash", F.lit(BUCKETS)).cast("int").alias("bucket")))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """(bucket, ratio): log p(trusted) - log p(corpus) in steps of 1 / SCALE, for at most BUCKETS rows.

    The corpus model counts every document, the target model at most ``max_trusted`` of
    the ``trusted`` doc_ids, picked by a hash of the id. One is added to every count.
    """
    picked = (trusted.where("doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("_trusted", F.lit(1)))
    flagged = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left")
    counts = (ngram_buckets(flagged.select("_trusted", "text"), F.col("text")).groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("corpus"), F.count("_trusted").alias("target")))
    counts = cut_lineage(counts)
    totals = counts.agg(F.sum("corpus").alias("all_corpus"), F.sum("target").alias("all_target"))
    share = lambda n, total: (F.col(n) + 1) / (F.col(total) + BUCKETS)
    return (counts.join(F.broadcast(totals))
            .select("bucket", F.round(F.log(share("target", "all_target") / share("corpus", "all_corpus")) * SCALE)
                    .cast("long").alias("ratio")))


def judge_quality(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO,
                  max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """Per document: doc_id, the statistics of ``with_statistics``, mean_ratio and kept.

    A document is kept when it passes the base rules and its mean log likelihood ratio
    per n-gram is at least ``min_ratio``. Texts without n-grams have a null ratio and are
    not kept. Rows that repeat a doc_id are judged on their joint n-grams. Without trusted
    documents every ratio favours no text over another by much, so base rules decide.
    """
    ratios = F.broadcast(bucket_ratios(docs, trusted, max_trusted))
    scores = (ngram_buckets(docs.select("doc_id", "text"), F.col("text")).join(ratios, "bucket")
              .groupBy(F.col("doc_id").alias("_doc_id"))
              .agg(F.sum("ratio").alias("_sum"), F.count(F.lit(1)).alias("_count")))
    judged = (with_statistics(docs.select("doc_id", "text")).drop("text")
              .join(scores, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
              .withColumn("mean_ratio", F.col("_sum") / (F.col("_count") * F.lit(SCALE))).drop("_doc_id", "_sum", "_count"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("mean_ratio") >= min_ratio, F.lit(False)))
