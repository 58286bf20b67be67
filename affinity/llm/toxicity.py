"""Toxicity scores from class-conditional Kneser-Ney models of expressions.

An expression is a word, read letter by letter from its start, so that inflected and
compound forms share the evidence of their stem. Two models, one of toxic and one of
ordinary labelled texts, predict each letter from all letters before it. What a class has
not seen is left to shared back-off counts: in how many distinct words of *all* documents
a beginning goes on with that letter.

A text is scored by comparing its log-likelihoods as a toxic and as an ordinary text,
normalised by length. Even a toxic text speaks mostly like any other: read as toxic, each
of its words comes from the ordinary model or, at a cost, from the toxic one, whichever
makes it likelier. Read as ordinary, all words come from the ordinary model.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import cut_lineage, small_enough_to_broadcast

# Longer runs of letters are read as several expressions of this many.
LETTERS = 12
EXPRESSION = re.compile(r"[^\W\d_]{1,%d}" % LETTERS)
# What the shared counts receive of each count. Words of one or two texts leave them everything.
DISCOUNT = 2.5
# Up to this many beginnings are weighed on the driver, more of them in Spark.
DRIVER_BEGINNINGS = 500_000
# Log-likelihoods that a word of the toxic model may cost; the one that calibrates best is used.
COSTS = (2.0, 3.0, 4.0, 5.0)
# Words added to the length of every text, so that one word alone does not decide.
EXTRA_WORDS = 20
# Labelled rows used to fit the two class models and the calibration.
MAX_LABELLED = 50_000
# Calibration bins per unit of evidence.
BINS = 50
# Distinct words that a task holds at once.
CHUNK = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def expressions(text: str | None) -> list[str]:
    """The words of the whole text in lower case, cut into pieces of at most ``LETTERS``."""
    return EXPRESSION.findall((text or "").lower())


def beginnings(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every beginning of each word, and which of them exist.

    The first beginning is the empty one, with hash 0; the last one includes an end mark.
    """
    points = np.array(words, dtype=f"U{LETTERS + 1}").view(np.uint32).reshape(-1, LETTERS + 1)
    hashes, running = np.zeros((len(points), LETTERS + 2), np.uint64), np.zeros(len(points), np.uint64)
    for place in range(LETTERS + 1):
        mixed = (running ^ (points[:, place] + np.uint64(1))) * _MIX
        running = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        running ^= running >> np.uint64(32)
        hashes[:, place + 1] = running
    exists = np.ones(hashes.shape, bool)
    exists[:, 2:] = points[:, :-1] > 0
    return hashes, exists


def _find(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each hash in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(hashes.shape, np.int64), np.zeros(hashes.shape, bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per beginning of (text, toxic) rows: how many words it has in toxic and in ordinary texts, each counted once a text."""
    counts = Counter(), Counter()

    def report() -> pa.RecordBatch:
        words = list(counts[0].keys() | counts[1].keys())
        hashes, exists = beginnings(words)
        before = np.concatenate([hashes[:, :1], hashes[:, :-1]], axis=1)
        places = np.broadcast_to(np.arange(LETTERS + 2), hashes.shape)
        found, first, inverse = np.unique(hashes[exists], return_index=True, return_inverse=True)
        sums = [np.bincount(inverse, np.broadcast_to(np.array([c[w] for w in words])[:, None], hashes.shape)[exists])
                .astype(np.int64) for c in (counts[1], counts[0])]
        columns = [found.view(np.int64), before[exists][first].view(np.int64), places[exists][first], *sums]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          names=["beginning", "before", "place", "n_toxic", "n_ordinary"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            counts[toxic.as_py() > 0].update(set(expressions(text.as_py())))
            if len(counts[0]) + len(counts[1]) >= CHUNK:
                yield report()
    if counts[0] or counts[1]:
        yield report()


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: set[str] = set()
    for batch in batches:
        for text in batch.column(0):
            held.update(expressions(text.as_py()))
            if len(held) >= CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string())], names=["word"])
                held = set()
    yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string())], names=["word"])


def _count_words(known):
    """Number of distinct words per known beginning."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(known.value), np.int64)
        for batch in batches:
            if batch.num_rows:
                hashes, exists = beginnings(batch.column(0).to_pylist())
                at, found = _find(known.value, hashes[exists])
                totals += np.bincount(at[found], minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["at", "n_words"])

    return count


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of distinct words per beginning, whether known or not."""
    for batch in batches:
        if batch.num_rows:
            hashes, exists = beginnings(batch.column(0).to_pylist())
            found, n_words = np.unique(hashes[exists], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n_words.astype(np.int64))],
                                             names=["beginning", "n_words"])


def log_ratios(before: np.ndarray, place: np.ndarray, classes: list[tuple[np.ndarray, np.ndarray]],
               n_words: np.ndarray) -> np.ndarray:
    """log p(toxic) - log p(ordinary), at least the lowest cost, of words whose longest known beginning is each of these.

    How such a word goes on says nothing for either class, so unseen forms keep the evidence of their stem.
    ``before`` is the index of the beginning one letter shorter. ``classes`` has, for toxic
    and ordinary texts, each beginning's count and the discounted counts of all that go on
    from it. ``n_words`` are the shared counts.
    """
    n_words = np.maximum(n_words, 1)
    shared, step = n_words / n_words[before], np.zeros(len(before))
    for (counts, passed_on), sign in zip(classes, (1, -1)):
        seen = np.maximum(counts, 1)
        left = np.where(counts > 0, 1 - passed_on / seen, 1.0)
        step += sign * np.log(np.maximum(counts - DISCOUNT, 0) / seen[before] + left[before] * shared)
    ratios = np.zeros(len(before))
    for at in range(1, LETTERS + 2):
        here = np.flatnonzero(place == at)
        ratios[here] = ratios[before[here]] + step[here]
    return np.maximum(ratios, COSTS[0])


def log_ratios_in_spark(table: DataFrame, words: DataFrame) -> DataFrame:
    """(beginning, ratio) as ``log_ratios`` gives them, for any number of beginnings; those that say the same as the one before are left out."""
    n_words = words.mapInArrow(_count_beginnings, "beginning long, n_words long").groupBy("beginning").agg(
        F.sum("n_words").alias("n_words"))
    table = cut_lineage(table.join(n_words, "beginning", "left").fillna(1, "n_words"))
    classes = (("n_toxic", 1), ("n_ordinary", -1))
    shorter = table.select(
        F.col("beginning").alias("before"), F.col("n_words").alias("words_before"),
        *(F.greatest(F.col(n), F.lit(1)).alias(f"{n}_seen") for n, _ in classes),
        *(F.when(F.col(n) > 0, 1 - F.col(f"{n}_on") / F.greatest(F.col(n), F.lit(1))).otherwise(1.0).alias(f"{n}_left")
          for n, _ in classes))
    step = sum(sign * F.log(F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / F.col(f"{n}_seen")
                            + F.col(f"{n}_left") * F.col("n_words") / F.col("words_before")) for n, sign in classes)
    # Each path leads from a beginning up to a shorter one, with the sum of its steps. Joining paths end to end
    # doubles their length, until all start at the empty beginning.
    paths = table.where("place > 0").join(shorter, "before").select("beginning", F.col("before").alias("up"), step.alias("total"))
    for _ in range((LETTERS + 1).bit_length()):
        paths = cut_lineage(paths)
        above = paths.select(F.col("beginning").alias("up"), F.col("up").alias("top"), F.col("total").alias("first"))
        longer = paths.where("up <> 0").join(above, "up").select(
            "beginning", F.col("top").alias("up"), (F.col("first") + F.col("total")).alias("total"))
        paths = paths.where("up = 0").unionByName(longer)
    weighed = cut_lineage(table.join(paths.drop("up"), "beginning", "left").select(
        "beginning", "before", F.greatest(F.coalesce("total", F.lit(0.0)), F.lit(COSTS[0])).alias("ratio")))
    ratios_before = weighed.select(F.col("beginning").alias("before"), F.col("ratio").alias("ratio_before"))
    return (weighed.join(ratios_before, "before").where((F.col("ratio") != F.col("ratio_before")) | (F.col("beginning") == 0))
            .select("beginning", "ratio"))


def fit_ratios(docs: DataFrame, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of beginnings and the log ratios of words that go no further: classes from ``labelled`` (text, toxic), the rest from ``docs``.

    A beginning that says the same as the one before it is left out.
    """
    spark = docs.sparkSession
    # Where both classes discount a beginning to nothing, the shared counts decide alone, as for one never seen.
    counted = cut_lineage(
        labelled.select("text", "toxic")
        .mapInArrow(_count_labelled, "beginning long, before long, place long, n_toxic long, n_ordinary long")
        .groupBy("beginning").agg(F.min("before").alias("before"), F.min("place").alias("place"),
                                  F.sum("n_toxic").alias("n_toxic"), F.sum("n_ordinary").alias("n_ordinary"))
        .where(F.greatest("n_toxic", "n_ordinary") > DISCOUNT))
    discounted = {f"{n}_on": F.sum(F.greatest(F.col(n) - DISCOUNT, F.lit(0.0))) for n in ("n_toxic", "n_ordinary")}
    passed_on = (counted.where("place > 0").groupBy(F.col("before").alias("beginning"))
                 .agg(*(total.alias(name) for name, total in discounted.items())))
    table = counted.join(passed_on, "beginning", "left").fillna(0.0)
    words = docs.select("text").mapInArrow(_distinct_words, "word string").distinct()
    if not small_enough_to_broadcast(counted, DRIVER_BEGINNINGS):
        weighed = log_ratios_in_spark(table, words).toArrow().to_pandas()
        known = weighed["beginning"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(known)
        return known[order], weighed["ratio"].to_numpy(float)[order]
    table = table.toArrow().to_pandas()
    table["beginning"] = table["beginning"].to_numpy(np.int64).view(np.uint64)
    table = table.sort_values("beginning")
    known = table["beginning"].to_numpy()
    before, _ = _find(known, table["before"].to_numpy(np.int64).view(np.uint64))

    shared = (words.mapInArrow(_count_words(spark.sparkContext.broadcast(known)), "at long, n_words long")
              .groupBy("at").agg(F.sum("n_words").alias("n_words")).toArrow().to_pandas())
    n_words = np.zeros(len(known), np.int64)
    n_words[shared["at"].to_numpy(np.int64)] = shared["n_words"].to_numpy(np.int64)
    classes = [(table[n].to_numpy(), table[f"{n}_on"].to_numpy()) for n in ("n_toxic", "n_ordinary")]
    ratios = log_ratios(before, table["place"].to_numpy(), classes, n_words)
    telling = (ratios != ratios[before]) | (known == 0)
    return known[telling], ratios[telling]


def word_ratios(words: list[str], known: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The log ratio of each word, by its longest known beginning; 0 without any."""
    if not len(known):
        return np.zeros(len(words))
    hashes, exists = beginnings(words)
    at, found = _find(known, hashes)
    found &= exists
    longest = found.shape[1] - 1 - found[:, ::-1].argmax(axis=1)
    return np.where(found.any(axis=1), ratios[at[np.arange(len(words)), longest]], 0.0)


def _evidence_column(spark, known: np.ndarray, ratios: np.ndarray, costs: tuple[float, ...]):
    """Per cost, the difference of a text's two log-likelihoods over the square root of its length."""
    shared = spark.sparkContext.broadcast((known, ratios))

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Ratios beyond the lowest cost (else 0) of words met before, so that common words are looked up once.
        weights: dict[str, float] = {}

        def compare(text: str | None) -> list[float]:
            words, telling = expressions(text), []
            for start in range(0, len(words), CHUNK):
                part = words[start:start + CHUNK]
                new = list({w for w in part if w not in weights})
                if new:
                    found = word_ratios(new, *shared.value)
                    weights.update(zip(new, np.where(found > costs[0], found, 0.0).tolist()))
                telling += filter(None, map(weights.__getitem__, part))
                if len(weights) > 5 * CHUNK:
                    weights.clear()
            return [sum(ratio - cost for ratio in telling if ratio > cost) / (len(words) + EXTRA_WORDS) ** 0.5 for cost in costs]

        for texts in batches:
            yield pd.Series([compare(t) for t in texts], dtype=object)

    return evidence


def fit_logistic(x: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-feature logistic curve over binned counts (Newton steps, slight ridge)."""
    if not positive.sum() or not negative.sum():
        return 10.0, -5.0
    theta, features = np.array([1.0, -1.0]), np.stack([x, np.ones_like(x)])
    weight = positive + negative
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(theta @ features, -30, 30)))
        gradient = features @ (positive - weight * p) - 1e-2 * theta
        hessian = (features * (weight * p * (1 - p))) @ features.T + 1e-2 * np.eye(2)
        step = np.clip(np.linalg.solve(hessian, gradient), -5, 5)
        theta = theta + step
        if np.abs(step).max() < 1e-8:
            break
    return float(theta[0]), float(theta[1])


def calibrate(bins: pd.DataFrame) -> tuple[float, float, float]:
    """The cost with the least log loss, and slope and offset of its curve, from (cost, bin, positive, negative)."""
    fits = []
    for at, cost in enumerate(COSTS):
        own = bins[bins["cost"] == at]
        x, positive, negative = own["bin"].to_numpy() / BINS, own["positive"].to_numpy(), own["negative"].to_numpy()
        slope, offset = fit_logistic(x, positive, negative)
        margin = slope * x + offset
        loss = positive @ np.logaddexp(0, -margin) + negative @ np.logaddexp(0, margin)
        fits.append((float(loss), cost, slope, offset))
    return min(fits)[1:]


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with ``score``, the calibrated probability (0 to 1) that a text is toxic.

    ``docs`` needs doc_id and text; ``labelled`` has (doc_id, toxic 0/1), of which at
    most ``max_labelled`` rows, picked by a hash of the id, train the model: four
    fifths of them the class counts, the rest the calibration. The shared back-off
    counts cover every document.

    Null and empty texts are scored as an empty text. Repeated rows are scored
    alike. Labels that are null, or whose document is missing, are not used; without
    both classes a fixed curve stands in for the calibration. Other columns are
    kept; an own column ``score`` is replaced.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id")
    sample = (labelled.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(order, "doc_id").limit(max_labelled)
              .withColumn("calibrates", F.pmod(order, F.lit(5)) == 0))
    texts = docs.select("doc_id", "text")
    train = texts.join(F.broadcast(sample.where("not calibrates")), "doc_id")
    known, ratios = fit_ratios(texts, train)

    compared = texts.join(F.broadcast(sample.where("calibrates")), "doc_id").select(
        "toxic", F.posexplode(_evidence_column(spark, known, ratios, COSTS)("text")).alias("cost", "evidence"))
    bins = (compared.groupBy("cost", F.round(F.col("evidence") * BINS).cast("long").alias("bin"))
            .agg(F.sum("toxic").alias("positive"), F.sum(1 - F.col("toxic")).alias("negative"))
            .toPandas().astype("float64"))
    cost, slope, offset = calibrate(bins)
    return docs.withColumn("score", sigmoid(_evidence_column(spark, known, ratios, (cost,))("text")[0] * slope + offset))


def sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))
