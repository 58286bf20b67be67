"""Mixing sources to target weights by iterative proportional fitting.

Token totals per cell (source, language, topic) are raked to target shares of each
of the three marginals, never beyond what a cell holds. A cell's fitted share of its
tokens is the probability with which each of its documents is drawn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.columns import unused
from affinity.session import cut_lineage, small_enough_to_broadcast, stored

DIMENSIONS = ("source", "lang", "topic")
# Up to this many cells are raked on the driver, more of them in Spark.
DRIVER_CELLS = 500_000
# Exponents that flatten observed shares: 1 keeps them, 0 makes them equal.
TEMPERATURES = {"source": 0.7, "lang": 0.7, "topic": 1.0}
NONE = "(none)"
# Topics learned where none are given, least number of words of texts that they are learned from, and hashed words.
TOPICS = 12
TOPIC_WORDS = 20
TOPIC_FEATURES = 512


def _words(text: Column) -> Column:
    """Lower-cased words of a text, for hashing into counts: a split at single spaces needs no pattern matching."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), " ")


def count_words(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the hashed word counts of each text, and the name of their column."""
    words, counts = unused(docs, "words", "word_counts")
    hashing = HashingTF(inputCol=words, outputCol=counts, numFeatures=TOPIC_FEATURES)
    return hashing.transform(docs.withColumn(words, _words(F.col("text")))).drop(words), counts


def learn_topics(docs: DataFrame, n_topics: int = TOPICS, seed: int = 17, counts: str | None = None) -> PipelineModel | None:
    """Topics as clusters of hashed word counts of equal length, from all texts of ``docs(text)`` with ``TOPIC_WORDS`` words.

    ``counts`` names the column of ``count_words`` where there is one. None when fewer than
    ten texts a topic use different words: too few to tell topics apart.
    """
    if counts is None:
        docs, counts = count_words(docs)
    texts = docs.where(F.size(_words(F.col("text"))) >= TOPIC_WORDS)
    kinds = texts.select(F.xxhash64(F.array_sort(F.array_distinct(_words(F.col("text"))))).alias("kind"))
    enough = 10 * n_topics
    # The first texts mostly show that there are enough kinds; only if they don't, all are looked at.
    if all(some.distinct().count() < enough for some in (kinds.limit(5 * enough), kinds)):
        return None
    even = Normalizer(inputCol=counts, outputCol="even")
    clusters = KMeans(featuresCol="even", predictionCol="cluster", k=n_topics, seed=seed, maxIter=10)
    return Pipeline(stages=[even, clusters]).fit(texts.select(counts))


def assign_topics(docs: DataFrame, model: PipelineModel | None, counts: str | None = None) -> DataFrame:
    """``docs`` with ``topic``, the cluster nearest to each text; null for texts without words, and without a model.

    ``counts`` names the column of ``count_words`` where there is one; it is left out of the result.
    """
    if model is None:
        return docs.withColumn("topic", F.lit(None).cast("string")).drop(*filter(None, [counts]))
    if counts is None:
        docs, counts = count_words(docs)
    even, cluster = unused(docs, "even", "cluster")
    scaled, clusters = (stage.copy() for stage in model.stages)
    scaled.setInputCol(counts).setOutputCol(even)
    clusters.setFeaturesCol(even).setPredictionCol(cluster)
    topic = F.when(F.col("text").rlike(r"\S"), F.concat(F.lit("topic "), F.col(cluster)))
    return clusters.transform(scaled.transform(docs)).withColumn("topic", topic).drop(counts, even, cluster)


def tempered_shares(tokens: pd.Series, temperature: float) -> pd.Series:
    """Target shares that flatten the observed ones: proportional to tokens ** temperature."""
    raised = tokens.astype(float) ** temperature
    return raised / raised.sum()


def rake(cells: pd.DataFrame, targets: dict[str, pd.Series], keep: float, rounds: int = 500,
         tolerance: float = 1e-6) -> np.ndarray:
    """Share of each cell's ``tokens`` to draw, so that drawn tokens meet every target share.

    Iterative proportional fitting from ``keep`` of each cell, where a cell never gives
    more than it has. Targets that the supply cannot meet are met as far as it goes.
    """
    supply = cells["tokens"].to_numpy(float)
    total = keep * supply.sum()
    codes = {d: pd.Categorical(cells[d], categories=t.index).codes for d, t in targets.items()}
    fitted = keep * supply
    for _ in range(rounds):
        before = fitted
        for dimension, target in targets.items():
            held = np.bincount(codes[dimension], fitted, minlength=len(target))
            factor = total * target.to_numpy() / np.where(held > 0, held, 1)
            fitted = np.minimum(fitted * factor[codes[dimension]], supply)
        if np.abs(fitted - before).max() <= tolerance * max(total, 1):
            break
    return np.divide(fitted, supply, out=np.ones_like(fitted), where=supply > 0)


def rake_frame(cells: DataFrame, targets: dict[str, dict[str, float]], temperatures: dict[str, float], keep: float,
               rounds: int = 500, tolerance: float = 1e-6) -> DataFrame:
    """The dimensions of ``cells`` and the probability ``rake`` gives each, worked out in Spark for any number of cells."""
    spark = cells.sparkSession
    total = keep * cells.agg(F.sum("tokens")).first()[0]
    for d in DIMENSIONS:
        if targets.get(d):
            aims = spark.createDataFrame([(v, float(share)) for v, share in targets[d].items()], f"{d} string, aim double")
        else:
            raised = cells.groupBy(d).agg(F.pow(F.sum("tokens"), F.lit(temperatures[d])).alias("aim"))
            aims = raised.withColumn("aim", F.try_divide("aim", F.lit(raised.agg(F.sum("aim")).first()[0])))
        cells = cells.join(aims.withColumnRenamed("aim", f"{d}_aim"), d, "left").fillna(0.0, f"{d}_aim")
    cells = cut_lineage(cells.withColumn("fitted", keep * F.col("tokens")))
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("fitted"))
        for d in DIMENSIONS:
            factors = cells.groupBy(d).agg(
                F.coalesce(F.try_divide(total * F.first(f"{d}_aim"), F.sum("fitted")), F.lit(0.0)).alias("factor"))
            cells = (cells.join(factors, d)
                     .withColumn("fitted", F.least(F.col("fitted") * F.col("factor"), F.col("tokens"))).drop("factor"))
        cells = cut_lineage(cells)
        if cells.agg(F.max(F.abs(F.col("fitted") - F.col("before")))).first()[0] <= tolerance * max(total, 1):
            break
    return cells.select(*DIMENSIONS, F.coalesce(F.try_divide("fitted", "tokens"), F.lit(1.0)).alias("probability"))


def mix_sources(docs: DataFrame, keep: float = 0.9, temperatures: dict[str, float] = TEMPERATURES,
                targets: dict[str, dict[str, float]] | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with n_tokens, topic, probability and sampled.

    ``docs`` needs doc_id, text, source and lang; a column topic is used as given, otherwise topics are learned from
    the texts. About ``keep`` of all tokens (words) are drawn. ``targets`` gives shares per value of source, lang or
    topic, and a value that it leaves out is not drawn; targets that match no document are an error. By default the
    observed shares are flattened by their temperature. A document is drawn when a hash of its id, uniform on 0 to 1, lies
    below its cell's probability, so a rerun draws the same ones and repeated ids share their fate. Null sources,
    languages and topics form a value of their own, texts without words hold no tokens and are always drawn, and a null
    doc_id is hashed like any other. Own columns n_tokens, probability and sampled are replaced.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = docs.drop("probability", "sampled")
    if "topic" in docs.columns:
        sized = sized.withColumn("n_tokens", words)
    else:
        # Every step of learning, the totals and the verdicts need the counts: writing them costs less than counting again.
        counted, counts = count_words(sized.withColumn("topic", F.lit(None).cast("string")).withColumn("n_tokens", words))
        counted = stored(counted, "documents-with-word-counts")
        sized = assign_topics(counted, learn_topics(counted, counts=counts), counts)
    totals = sized.groupBy(*(F.coalesce(F.col(d).cast("string"), F.lit(NONE)).alias(d) for d in DIMENSIONS)).agg(
        F.sum("n_tokens").alias("tokens")).persist()
    for d, given in (targets or {}).items():
        if given and not totals.isEmpty() and totals.where(F.col(d).isin([v for v, share in given.items() if share > 0])).isEmpty():
            totals.unpersist()
            raise ValueError(f"no document has a {d} with a target")
    if small_enough_to_broadcast(totals, DRIVER_CELLS):
        cells, aims = totals.toPandas(), {}
        for d in DIMENSIONS:
            given = (targets or {}).get(d)
            aims[d] = (pd.Series(given, dtype=float).reindex(sorted({*given, *cells[d]}), fill_value=0.0) if given
                       else tempered_shares(cells.groupby(d)["tokens"].sum(), temperatures[d]))
        cells["probability"] = rake(cells, aims, keep) if len(cells) else 0.0
        rates = F.broadcast(docs.sparkSession.createDataFrame(
            [(*row[:3], float(row[3])) for row in cells[[*DIMENSIONS, "probability"]].itertuples(index=False)],
            "source string, lang string, topic string, probability double"))
    else:
        rates = rake_frame(totals, targets or {}, temperatures, keep)
    totals.unpersist()
    helpers = dict(zip(DIMENSIONS, unused(sized, *(f"{d}_of_cell" for d in DIMENSIONS))))
    matched = F.lit(True)
    for d, helper in helpers.items():
        matched = matched & (F.coalesce(F.col(d).cast("string"), F.lit(NONE)) == F.col(helper))
    uniform = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return (sized.join(rates.withColumnsRenamed(helpers), matched).drop(*helpers.values())
            .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(1.0))
            .withColumn("sampled", uniform < F.col("probability")))
