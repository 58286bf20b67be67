"""Removal of boilerplate lines that many sites share.

The longer a line, the less likely sites share it by chance, and the fewer have to. One
aggregation merges a HyperLogLog sketch of sites per line hash. Lines whose estimate lies
clearly above their threshold are boilerplate; those near it get an exact count of
distinct sites. The document with the smallest id among those holding a
boilerplate line keeps it, so no text is lost from the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.columns import unused
from affinity.session import cut_lineage, small_enough_to_broadcast

# Distinct sites that make a line of one or two words boilerplate.
MIN_SITES = 10
# The same for longer lines, by their least number of words: sentences and passages.
SENTENCE, SENTENCE_SITES = 3, 5
PASSAGE, PASSAGE_SITES = 51, 3
# Among very many sites a line needs at least this share of them.
SITE_SHARE = 0.0001
# Characters that count as a word at least, for scripts without spaces.
WORD_LENGTH = 10
# Size of the sketches: 2**12 registers, a standard error of 1.6 %.
LOG_REGISTERS = 12
# Estimates within this share of the threshold are checked exactly: four standard errors.
NEAR = 0.065


def bare(line: Column) -> Column:
    """A line without its outer white space."""
    return F.btrim(line, F.lit(" \t\r\f\v"))


def sites_needed(line: Column, min_sites: int = MIN_SITES) -> Column:
    """Distinct sites that make ``line`` boilerplate: ``min_sites`` for the shortest lines, never more for longer ones."""
    words = F.greatest(F.regexp_count(line, F.lit(r"\S+")), F.floor(F.length(line) / WORD_LENGTH))
    return (F.when(words >= PASSAGE, min(PASSAGE_SITES, min_sites))
            .when(words >= SENTENCE, min(SENTENCE_SITES, min_sites)).otherwise(min_sites))


def _few(found: DataFrame) -> DataFrame:
    """Lines that were found, marked for broadcast when few, so that the corpus's lines aren't dealt by their hash."""
    return F.broadcast(found) if small_enough_to_broadcast(found) else found


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """(line, keeper) of the line hashes found on at least ``needed`` distinct sites.

    ``lines`` has line (hash), needed, site and doc_id; null sites are not counted.
    ``keeper`` is the smallest doc_id that holds the line.
    """
    spread = (lines.groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"),
                   F.min("doc_id").alias("keeper"), F.min("needed").alias("needed"))
              .where(F.col("sites") >= F.col("needed") * (1 - NEAR)))
    spread = cut_lineage(spread)
    clear = spread.where(F.col("sites") > F.col("needed") * (1 + NEAR)).select("line", "keeper")
    near = spread.where(F.col("sites") <= F.col("needed") * (1 + NEAR)).select("line", "keeper", "needed")
    exact = (lines.select("line", "site").join(_few(near.select("line")), "line", "left_semi").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")))
    return clear.unionByName(near.join(exact, "line").where(F.col("sites") >= F.col("needed")).select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and n_removed_lines.

    ``docs`` needs doc_id, text and the column ``site``. Lines are compared without outer
    white space; blank lines are never boilerplate. A text whose lines all go becomes
    empty, its row stays. Null texts stay null; documents without an id count as holders
    but keep their lines; rows that repeat a doc_id are treated alike. Other columns are
    kept as they are; an own column n_removed_lines is replaced. ``min_sites`` holds for
    lines of one or two words; sentences and passages need fewer sites.
    """
    n_sites = docs.agg(F.approx_count_distinct(site)).first()[0]
    needed = F.greatest(sites_needed(F.col("line"), min_sites), F.lit(int(n_sites * SITE_SHARE)))
    lines = (docs.select("doc_id", F.col(site).cast("string").alias("site"),
                         F.explode(F.split("text", "\n")).alias("line"))
             .select("doc_id", "site", bare(F.col("line")).alias("line")).where("line <> ''")
             .select("doc_id", "site", F.xxhash64("line").alias("line"), needed.alias("needed")))
    found = cut_lineage(boilerplate_lines(lines))
    holder, bad, kept = unused(docs, "holder", "bad", "kept")
    removed = (lines.join(_few(found), "line").where(F.col("doc_id") != F.col("keeper"))
               .groupBy(F.col("doc_id").alias(holder)).agg(F.collect_set("line").alias(bad)))
    split = F.split("text", "\n")
    good = F.filter(split, lambda line: ~F.array_contains(bad, F.xxhash64(bare(line))) | (bare(line) == ""))
    joined = docs.join(removed, F.col("doc_id") == F.col(holder), "left")
    cleaned = joined.withColumn(kept, F.when(F.col(bad).isNotNull(), good))
    return (cleaned.withColumn("n_removed_lines", F.when(F.col(kept).isNull(), 0).otherwise(F.size(split) - F.size(kept)))
            .withColumn("text", F.when(F.col(kept).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop(holder, bad, kept))
