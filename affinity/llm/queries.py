"""Named queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import (bpe, copies, jaccard, lexical, lines, manifest, mixing, neighbours, quality, token_counts, toxicity,
                          warc)
from affinity.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by text statistics and its likeness to documents labelled good."""
    trusted = read_table(spark, tables, "labels").where("quality = 1")
    return quality.judge_quality(read_table(spark, tables, "documents"), trusted)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Drawing probability and verdict of every document under flattened source, language and topic shares."""
    mixed = mixing.mix_sources(read_table(spark, tables, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def boilerplate_free_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that many sources share: three for long passages, ten for single words."""
    cleaned = lines.remove_boilerplate(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 on three-word shingles."""
    return jaccard.near_duplicates(read_table(spark, tables, "documents"), words=3, percent=90)


def bpe_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    path = tokenizer_file(BYTE_VOCABULARY)
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(documents, path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC files and list their captures, read back in URL and time order."""
    return warc.archive_pages(read_table(spark, tables, "pages"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the ids are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = read_table(spark, tables, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(read_table(spark, tables, "documents").select("doc_id", "text"), labelled)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file(PIECE_VOCABULARY))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vec_id, among all vectors."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return lexical.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), 20)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    return copies.group_copies(read_table(spark, tables, "documents"))


def manifest_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Proof of every document in a manifest by language, checked against a copy in which every third text was lower-cased."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, tables, "documents").select(columns)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    fields = [manifest.field(F.col(c)) for c in columns]
    received = manifest.digest(*fields[:-1], manifest.field(F.translate("text", upper, upper.lower())))
    leaves = docs.select("doc_id", "lang", manifest.digest(*fields).alias("leaf"), F.when(altered, received).alias("received"))
    proved = manifest.prove(leaves, "lang", "doc_id", "leaf")
    folded = manifest.fold(F.col("path"), F.coalesce("received", "leaf"))
    return (proved.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
