"""Operators on texts against brute force and the tokenizer libraries. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from conftest import rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from affinity.llm import bpe, jaccard, lines, mixing, quality, token_counts, toxicity
from affinity.llm.components import connected_components

ODD = [None, "", " ", "\n\n", "a", "x " * 3000, "<|endoftext|> <s>hi</s>", "Ünï çødé 日本語 😀", "tab\tand\x1cseparator ½",
       "aaaaaaaaaaaaa", "don't  we'll\n end", "▁ x ▁"]
SCHEMA = "doc_id long, text string, source string, lang string, ids string, score string, n_tokens string"


def documents(spark, texts):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", None, "own", "own", "own") for i, t in enumerate(texts)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    picker = random.Random(seed)
    return [picker.choice("red green blue black white grey amber olive coral ivory".split()) + str(picker.randrange(40))
            for _ in range(n)]


def test_bpe_equals_the_library_and_round_trips(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + [" ".join(prose(1, 300))]
    done = bpe.decode(bpe.encode(documents(spark, texts), path), path).orderBy("doc_id").collect()
    assert [r["ids"] for r in done] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r["decoded"] for r in done] == [t or "" for t in texts]


def test_token_counts_equal_the_library(spark):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ODD + [" ".join(prose(2, 300))]
    done = token_counts.count_tokens(documents(spark, texts), path, limit=100).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in done] == [len(library.encode(t or "")) for t in texts]
    assert [r["n_bytes"] for r in done] == [len((t or "").encode()) for t in texts]
    assert [r["over_limit"] for r in done] == [r["n_tokens"] > 100 for r in done]


def shingles(text, n):
    words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_duplicates_against_all_pairs(spark, words, percent):
    texts = list(ODD)
    for group in range(4):
        base = prose(group, 60 + 40 * group)
        for copy in range(14):
            edited, picker = list(base), random.Random(copy)
            for _ in range(copy % 6):
                edited[picker.randrange(len(edited))] = f"new{picker.randrange(9)}"
            texts.append(" ".join(edited))
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    done = {r["doc_id"]: r for r in jaccard.near_duplicates(documents(spark, texts), words, percent).collect()}
    assert [done[i]["component_id"] for i in range(len(texts))] == group
    assert [done[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_long_candidate_lists_are_compared_in_blocks(spark, monkeypatch):
    texts = [" ".join(prose(5, 80) + [f"end{i}"]) for i in range(40)]
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    done = jaccard.near_duplicates(documents(spark, texts), 3, 90)
    assert {r["component_id"] for r in done.collect()} == {0}


def test_shingle_sets_are_not_shuffled_to_drop_repeated_ids(spark):
    docs = documents(spark, ["a b c d", "a b c d e"])
    sets = jaccard.sets_of(docs.unionByName(docs), docs.select("doc_id"), 3)
    assert sorted((r["doc_id"], len(r["shingles"])) for r in sets.collect()) == [(0, 2), (1, 3)]
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("MapInArrow")]


def test_near_copies_are_linked_without_comparing_all_pairs(spark):
    docs = documents(spark, [" ".join(prose(6, 80) + [f"end{i}"]) for i in range(30)])
    signatures = docs.select("doc_id", "text").mapInArrow(
        jaccard._signatures(3, 90, spark.sparkContext.broadcast((np.empty(0, np.uint64), np.empty(0, np.int64)))),
        "doc_id long, n_shingles long, key_a long, key_b long, matches int, prefix array<long>, bins binary")
    links = jaccard.similar_pairs(docs, signatures, 3, 90)
    assert links.count() == 29
    assert {r["component"] for r in connected_components(links).collect()} == {0}


def test_documents_without_a_listed_id_are_not_moved(spark):
    docs = documents(spark, ["a", "b", "c"])
    listed, others = jaccard.near_ids(docs, docs.where("doc_id = 1").select("doc_id"))
    assert ([r["text"] for r in listed.collect()], [r["text"] for r in others.orderBy("doc_id").collect()]) == (["b"], ["a", "c"])
    assert "SortMergeJoin" not in others._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (95, 95)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_boilerplate_is_kept_by_its_first_holder_only(spark):
    data = [(i, f"own line {i}\n shared by all \nshared by few {i % 2}\n", f"site{i % 5}") for i in range(10)]
    data += [(20, None, "site1"), (21, "", None), (None, "shared by all", "site2")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string").withColumn("_bad", F.lit(1)).drop("_bad")
    done = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in lines.remove_boilerplate(docs, min_sites=5).collect()}
    assert done[0] == (data[0][1], 0) and done[20] == (None, 0) and done[21] == ("", 0)
    assert done[None] == ("shared by all", 0)
    assert all(done[i] == (f"own line {i}\n", 2) or done[i] == (f"own line {i}\nshared by few {i % 2}\n", 1) for i in range(1, 10))


def test_longer_lines_are_boilerplate_on_fewer_sites(spark):
    passage = " ".join(prose(3, 51))
    shared = {"Home": 10, "Next page": 9, "All rights reserved.": 5, "Some rights reserved.": 4, passage: 3, passage + " x": 2,
              "著作権はすべて当社に帰属します。無断で転載することはできません。": 5}
    data = [(i, "\n".join([f"own{i}"] + [line for line, sites in shared.items() if i < sites]), f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    left = {r["text"] for r in lines.remove_boilerplate(docs).where("doc_id = 1").collect()}
    assert left == {"\n".join(["own1", "Next page", "Some rights reserved.", passage + " x"])}


def test_quality_statistics_and_verdicts(spark):
    repeated = "one two three four five six one two three four five seven eight"
    texts = ODD + [repeated, "a b\na b\n\na b\nc"] + [re.sub(r"\d", "", " ".join(prose(i, 50))) for i in range(8)] + ["@@ %% ## " * 5 + " ".join(prose(9, 3))]
    docs = documents(spark, texts)
    trusted = spark.createDataFrame([(i,) for i in range(14, 20)], "doc_id long")
    done = {r["doc_id"]: r for r in quality.judge_quality(docs, trusted).collect()}
    assert len(done) == len(texts)
    assert (done[12]["n_words"], done[12]["n_repeat_words"]) == (13, 10) and done[12]["base_failed"]
    assert (done[13]["n_dup_lines"], done[5]["n_repeat_words"], done[0]["n_words"]) == (2, 3000, 0)
    assert all(done[i]["kept"] for i in range(14, 22)) and not done[22]["kept"] and not done[0]["kept"]


def test_mixing_meets_reachable_targets(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("five words in this text").alias("text"),
        F.when(F.col("id") % 4 > 0, "big").otherwise("small").alias("source"), F.lit(None).cast("string").alias("lang"))
    mixed = mixing.mix_sources(docs, keep=0.4, targets={"source": {"big": 0.5, "small": 0.5}})
    rates = dict(map(tuple, mixed.select("source", F.round("probability", 3)).distinct().collect()))
    assert rates == {"big": pytest.approx(0.267, abs=0.002), "small": pytest.approx(0.8, abs=0.002)}
    drawn = mixed.where("sampled").groupBy("source").count().collect()
    assert all(abs(r["count"] - 800) < 100 for r in drawn)


def test_every_source_has_a_target_of_its_own(spark):
    docs = spark.range(512 + 10240).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 512, F.repeat(F.lit("w "), 100)).otherwise("w w w w w").alias("text"),
        F.concat(F.lit("site"), "id").alias("source"), F.lit("en").alias("lang"))
    rates = mixing.mix_sources(docs).select("n_tokens", F.round("probability", 2)).distinct().collect()
    assert sorted(map(tuple, rates)) == [(5, 1.0), (100, 0.69)]
    named = mixing.mix_sources(docs, keep=0.00001, targets={"source": {"site9000": 1.0}}).where("probability > 0")
    assert [r["doc_id"] for r in named.collect()] == [9000]


@pytest.mark.parametrize("targets", [None, {"source": {"s0": 0.5, "s1": 0.5}, "topic": {"prose": 0.9, "legal": 0.1}}])
def test_mixing_in_spark_equals_mixing_on_the_driver(spark, monkeypatch, targets):
    docs = documents(spark, ODD + [" ".join(prose(i, 10 + i)) + " License" * (i % 4 == 0) for i in range(40)])
    docs = docs.withColumn("topic", F.when(F.col("text").contains("License"), "legal").otherwise("prose"))
    on_driver = rows(mixing.mix_sources(docs, 0.5, targets=targets), "doc_id", F.round("probability", 4), "sampled")
    monkeypatch.setattr(mixing, "DRIVER_CELLS", 0)
    assert rows(mixing.mix_sources(docs, 0.5, targets=targets), "doc_id", F.round("probability", 4), "sampled") == on_driver


def test_given_topics_meet_their_targets(spark):
    topics = ["sport", "law", "law", None]
    docs = spark.createDataFrame([(i, "x " * 9, "s", "en", topics[i % 4], 1) for i in range(2000)] + [(9999, " \n", "s", "en", "art", 1)],
                                 "doc_id long, text string, source string, lang string, topic string, _source int")
    mixed = mixing.mix_sources(docs, 0.4, targets={"topic": {"sport": 0.5, "law": 0.5}})
    rates = dict(map(tuple, mixed.select("topic", F.round("probability", 3)).distinct().collect()))
    assert rates == {"sport": 0.8, "law": 0.4, None: 0.0, "art": 1.0} and "_source" in mixed.columns
    assert mixed.where("doc_id = 9999 and sampled").count() == 1
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, targets={"topic": {"sports": 1.0}})


def test_topics_follow_the_words(spark):
    """Made-up texts from three vocabularies fall into topics that never mix them."""
    rng = random.Random(3)
    kinds = [[f"{kind}{i}" for i in range(30)] for kind in ("ball", "court", "oven")]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(kinds[i % 3], k=40))) for i in range(300)] + [(999, " ")], "doc_id long, text string")
    placed = mixing.assign_topics(docs, mixing.learn_topics(docs, n_topics=8))
    found = {(r["doc_id"] % 3, r["topic"]) for r in placed.where("doc_id < 999").collect()}
    assert len(found) == len({topic for _, topic in found}) > 2
    assert placed.where("doc_id = 999").first()["topic"] is None


def test_topics_are_learned_from_all_texts(spark):
    """Made-up texts of 20 numbers each."""
    numbers = F.transform(F.sequence(F.lit(1), F.lit(20)), lambda n: F.pmod(F.xxhash64("id", n), F.lit(50)))
    docs = spark.range(25_000).select(F.array_join(numbers.cast("array<string>"), " ").alias("text"))
    clusters = mixing.learn_topics(docs, n_topics=2).stages[-1]
    assert sum(clusters.summary.clusterSizes) == 25_000


def test_boilerplate_against_plain_counting(spark):
    """Made-up lines of all lengths on any number of sites, in a table whose columns clash with helper names."""
    rng = random.Random(12)
    pool = [" ".join(prose(i, rng.choice([1, 2, 3, 8, 60]))) for i in range(40)]
    data = [(i, "\n".join(rng.choices(pool, k=rng.randrange(6))) + f"\nown {i}", f"site{rng.randrange(14)}", 1, 2, 3, 4, 5)
            for i in range(120)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, _bad int, _doc_id int, bad int, holder int, kept int")
    sites, first = {}, {}
    for i, text, site, *_ in data:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
            first.setdefault(line.strip(), i)

    def stays(i, line):
        n = len(line.split())
        least = 3 if n >= 51 else 5 if max(n, len(line) // 10) >= 3 else 10
        return not line.strip() or len(sites[line]) < least or first[line] == i

    expected = [(i, "\n".join(line for line in text.split("\n") if stays(i, line))) for i, text, *_ in data]
    done = lines.remove_boilerplate(docs)
    assert done.columns == docs.columns + ["n_removed_lines"]
    assert rows(done, "doc_id", "text") == sorted(expected, key=repr) and expected != [d[:2] for d in data]


def test_toxicity_finds_held_out_insults(spark):
    texts = [" ".join(prose(i, 60) + (["you", "zonk" + "aeiou"[i % 5], "now"] if i % 4 == 0 else [])) for i in range(400)]
    docs = documents(spark, texts + ODD)
    labelled = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5000, 0)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 97


def test_toxicity_knows_stems_in_forms_never_labelled(spark):
    # "grublo" is an insult made up for this test; no two texts have the same form of it.
    endings = ["".join(e) for e in itertools.product("aeiou", "klmnr", "aeiou")]
    picker = random.Random(5)
    words = ["".join(picker.choices("ba de fi go lu ma ne pi so tu ra ke".split(), k=picker.randint(1, 3))) for _ in range(7000)]
    texts = [" ".join(words[50 * i:50 * i + 50] + [("grublo" if i % 2 else "tavemi") + end]) for i, end in enumerate(endings)]
    labelled = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents(spark, texts), labelled).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(100, len(texts)))


def test_toxicity_weighed_in_spark_equals_the_driver(spark, monkeypatch):
    # "zonk" is an insult made up for this test.
    texts = [" ".join(prose(i, 40) + ["zonk" + "aeiou"[i % 5]] * (i % 3 == 0)) for i in range(150)]
    docs = documents(spark, texts)
    labelled = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    on_driver = rows(toxicity.score_toxicity(docs, labelled), "doc_id", F.round("score", 6))
    monkeypatch.setattr(toxicity, "DRIVER_BEGINNINGS", 10)
    assert rows(toxicity.score_toxicity(docs, labelled), "doc_id", F.round("score", 6)) == on_driver
    assert len({score for _, score in on_driver}) > 1


def test_empty_tables(spark):
    docs, labels = documents(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, toxic int")
    path = tokenizer("byte_bpe_50k.json")
    for result in (bpe.decode(bpe.encode(docs, path), path), lines.remove_boilerplate(docs), mixing.mix_sources(docs),
                   jaccard.near_duplicates(docs), quality.judge_quality(docs, labels), toxicity.score_toxicity(docs, labels),
                   token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"))):
        assert rows(result) == []


def test_shingle_hash_ignores_case_and_white_space():
    one, two = (jaccard.shingle_set(t, 3) for t in ("A b\n\tC d", "a B c D"))
    assert (one == two).all() and len(one) == 2
    assert hashlib.sha256(one.tobytes()).digest() == hashlib.sha256(two.tobytes()).digest()
