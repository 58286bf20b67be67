"""Exact copies of texts, found by sorting the corpus by content.

Sampled splitters cut the order of contents into ranges of about equal size; each range is
sorted by itself, so equal texts lie next to each other, and each text is compared in full with
the one before it. The order ends in the document's id: a text with very many copies
is cut by splitters like any other stretch, and its parts are added up from the few runs at the
ends of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import stored

# Ranges per shuffle partition, and sampled rows per range.
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 50
# Leading bytes of a text that take part in the order before its digest does.
HEAD_BYTES = 16


def _place(doc_id: str) -> Column:
    """The last part of the order: the id in a fixed width."""
    return F.lpad(F.coalesce(F.hex(doc_id), F.lit("")), 16, "0")


def _splitters(ordered: DataFrame) -> list[str]:
    """Places in the content order that cut it into about equal parts, from a bounded sample."""
    ranges = RANGES_PER_PARTITION * int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = ordered.count()
    sample = ordered.sample(min(1.0, ranges * SAMPLES_PER_RANGE / max(rows, 1)), seed=7)
    places = [r[0] for r in sample.select(F.concat("content", _place("doc_id")).alias("at")).orderBy("at").collect()]
    return sorted({places[i * len(places) // ranges] for i in range(1, ranges)}) if places else []


def _range_of(at: Column, splitters: list[str]) -> Column:
    """How many ``splitters`` are at or before ``at``, by binary search."""
    steps = [2 ** i for i in reversed(range(len(splitters).bit_length()))]
    if not steps:
        return F.lit(0)
    # "~" is behind every digit: the padding is never at or before a place.
    table = F.split(F.lit(",".join(splitters + ["~"] * (2 * steps[0] - 1 - len(splitters)))), ",")
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda low, step: F.when(F.get(table, low + step - 1) <= at, low + step).otherwise(low))


def group_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text)``.

    Texts are equal when they are identical; null counts as empty. ``keep_id`` is the largest
    ``doc_id`` among equal texts, ``group_size`` their number. Of rows repeated with the same id and
    text one is kept. A null id is never the largest one; a group of null ids keeps one row.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256)
    ordered = docs.select("doc_id", text.alias("text"), digest.alias("sha"),
                          F.concat(F.hex(F.substring(F.encode(text, "utf-8"), 1, HEAD_BYTES)), F.lit("."), digest).alias("content"))
    at = F.concat("content", _place("doc_id"))
    in_range = Window.partitionBy("range").orderBy("content", "text", F.desc_nulls_last("doc_id"))
    same_text = F.col("text").eqNullSafe(F.lag("text").over(in_range))
    same_id = F.col("doc_id").eqNullSafe(F.lag("doc_id").over(in_range))
    runs = (ordered.withColumn("range", _range_of(at, _splitters(ordered)))
            .select("doc_id", "sha", "range", same_text.alias("same"), (same_text & same_id).alias("again"),
                    F.sum(F.when(same_text, 0).otherwise(1)).over(in_range).alias("run")))
    of_run, of_range = Window.partitionBy("range", "run"), Window.partitionBy("range")
    found = stored(runs.withColumns({"size": F.count(F.lit(1)).over(of_run), "largest": F.max("doc_id").over(of_run),
                                     "last_run": F.max("run").over(of_range)}), "copies")
    # A text found in several ranges is the first or the last run of each: two rows a range at most.
    ends = (found.where(~F.col("same") & ((F.col("run") == 1) | (F.col("run") == F.col("last_run"))))
            .groupBy("sha").agg(F.sum("size").alias("all_size"), F.max("largest").alias("all_largest")))
    keep = F.coalesce("all_largest", "largest")
    return (found.join(F.broadcast(ends), "sha", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("all_size", "size").alias("group_size"),
                    (F.col("doc_id").eqNullSafe(keep) & ~F.col("again")).alias("kept"), F.col("sha").alias("text_sha256")))
