"""Exact copies, Merkle proofs and ranked search against plain-Python versions on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
from conftest import rows

from affinity.llm import copies, lexical, manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies in groups of any size, long shared beginnings, nulls, odd characters, clashing columns."""
    rng = random.Random(4)
    texts = [None, "", " ", "same", "Same", "same ", "é🙂 x", "long " * 5000, "long " * 5000 + "end", "A b,a B-c"]
    picked = [rng.choice(texts) for _ in range(300)] + ["hot"] * 400 + [f"shared beginning of texts {i // 2}" for i in range(200)]
    records = [(i * 7 - 900, t, rng.choice(["en", "de", None, "zz"]), "x", 1) for i, t in enumerate(picked)]
    rng.shuffle(records)
    return spark.createDataFrame(records, "doc_id long, text string, lang string, range string, rank int").repartition(5)


def test_copies_keep_the_largest_id(docs):
    groups = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        groups.setdefault(text or "", []).append(doc_id)
    expected = [(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids]
    assert rows(copies.group_copies(docs)) == sorted(expected, key=repr)


def test_copies_of_repeated_rows_and_missing_ids(spark):
    odd = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, None)], "doc_id long, text string")
    found = rows(copies.group_copies(odd), "doc_id", "keep_id", "group_size", "kept")
    assert found == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False),
                            (2, 2, 1, True)], key=repr)
    assert copies.group_copies(odd.limit(0)).count() == 0


def grow(level):
    """All levels of a tree, leaves first."""
    levels = [level]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i:i + 8])) for i in range(0, len(last), 8)])
    return levels


def beside(levels, place):
    out = ""
    for level in levels[:-1]:
        run = level[place // 8 * 8:place // 8 * 8 + 8]
        del run[place % 8]
        out, place = out + "".join(run), place // 8
    return out


@pytest.mark.parametrize("langs", [["en", "de", None, "zz"], ["en"], ["zz"]])
def test_proofs_lead_to_the_root(docs, langs):
    chosen = docs.where(F.coalesce("lang", F.lit("none")).isin([lang or "none" for lang in langs]))
    if langs == ["zz"]:
        chosen = chosen.orderBy("doc_id").limit(1)
    leaves = chosen.withColumn("leaf", manifest.digest(manifest.field(F.col("doc_id")), manifest.field(F.col("text"))))

    def said(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    by_lang = {}
    for doc_id, text, lang in chosen.select("doc_id", "text", "lang").collect():
        by_lang.setdefault(lang, []).append((doc_id, sha(said(doc_id) + said(text))))
    names = sorted(by_lang, key=lambda lang: (lang is not None, lang))
    trees = {lang: grow([leaf for _, leaf in sorted(by_lang[lang])]) for lang in names}
    top = grow([trees[lang][-1][0] for lang in names])
    expected = [(doc_id, leaf, trees[lang][-1][0], top[-1][0], beside(trees[lang], i) + beside(top, names.index(lang)), top[-1][0])
                for lang in names for i, (doc_id, leaf) in enumerate(sorted(by_lang[lang]))]
    proved = manifest.prove(leaves, "lang", "doc_id", "leaf")
    assert proved.columns == leaves.columns + ["subroot", "root", "path"]
    path = F.col("path")
    assert rows(proved.select("doc_id", "leaf", "subroot", "root", manifest.siblings(path), manifest.fold(path, F.col("leaf")))) == sorted(expected, key=repr)
    wrong = manifest.fold(path, F.sha2("leaf", 256))
    assert proved.where(wrong == F.col("root")).count() == 0


def test_no_rows_have_no_proofs(spark):
    assert manifest.prove(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "lang", "doc_id", "leaf").count() == 0


def ranked(documents, items, k):
    def terms(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = [(d, Counter(terms(t))) for d, t in documents]
    held = [(d, c) for d, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for item, text in items:
        scores = []
        for d, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            score = 0
            for term in terms(text):
                df = sum(term in other for _, other in held)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(11)
    words = ["the", "a", "b2", "Ünder", "fox", "FOX", "dog", "x", "日本", "and"] + [f"w{i}" for i in range(30)]

    def text(most):
        return " ,-".join(rng.choice(words) for _ in range(rng.randrange(most)))

    documents = [(i * 3, text(40)) for i in range(250)] + [(1, None), (2, " "), (4, "the fox"), (5, "The Fox!"), (7, "the " * 3000)]
    items = [(i, text(12)) for i in range(20)] + [(30, None), (31, "unseen"), (32, "fox fox fox the"), (33, "fox fox the dog")]
    found = lexical.search(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items + items[:3], "item_id long, text string"), 5)
    assert rows(found) == ranked(documents, items, 5)
    monkeypatch.setattr(lexical, "QUERIES_PER_PASS", 7)
    again = lexical.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 5)
    assert rows(again) == ranked(documents, items, 5)


def test_search_without_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert lexical.search(nothing, items, 5).count() == 0
    assert lexical.search(nothing, items.limit(0), 5).count() == 0


def test_shared_sets_add_up_to_the_queries():
    rng = random.Random(2)
    queries = [Counter(rng.choices(range(25), k=rng.randrange(15))) for _ in range(40)]
    sets, parts = lexical.share_terms(queries)
    free = 1 + max(t for q in queries for t in q)

    def terms(number):
        return Counter([number]) if number < free else terms(sets[number - free][0]) + terms(sets[number - free][1])

    assert sets and [sum(map(terms, p), Counter()) for p in parts] == queries
    assert sum(map(len, parts)) < sum(q.total() for q in queries) / 2
