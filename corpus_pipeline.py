"""Prepare a training corpus: from raw documents to token ids, in stages.

Each stage takes (spark, docs, tables_dir), works on all rows that the stage before it
kept, and is written as Parquet before the next one reads it. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import bpe, jaccard, lines, mixing, queries, toxicity
from affinity.session import cut_lineage, fresh_path
from affinity.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.5 or more."""
    scored = toxicity.score_toxicity(docs, read_table(spark, tables_dir, "labels").select("doc_id", "toxic"))
    return scored.where("score < 0.5").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that many sources share; n_chars follows the text."""
    cleaned = lines.remove_boilerplate(docs)
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = jaccard.near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    copies = cut_lineage(copies)
    # Texts that are no copies stay where they are.
    unsure, others = jaccard.near_ids(docs, copies)
    return others.select(docs.columns).union(unsure.join(copies, "doc_id", "left_anti").select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics come closer to equal shares."""
    return mixing.mix_sources(docs).where("sampled").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return bpe.encode(docs, queries.tokenizer_file(queries.BYTE_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
