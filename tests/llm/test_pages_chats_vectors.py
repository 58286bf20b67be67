"""WARC archives, chat formatting and neighbour search. All rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
from conftest import rows
from pyspark.sql import functions as F

from affinity.llm import chat, neighbours, warc


def test_loser_tree_merges_sorted_runs():
    picker = random.Random(3)
    for width in range(8):
        runs = [sorted(picker.randrange(20) for _ in range(picker.randrange(9))) for _ in range(width)]
        assert list(warc.merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_archives_round_trip(spark, tmp_path):
    # Payloads that hold record separators and headers must not mislead the reader.
    html = ["<p>é</p>", None, "", "x\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n", "<p>é</p>", "<p>é</p>", "y" * 50_000]
    pages = spark.createDataFrame([(i, f"https://B.example.com/{i % 2} z#top", h, "own") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, record_type string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.warc_records(pages), path, archive_records=2)
    index = warc.read_index(spark, path)
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in index.collect()]
    assert keys == sorted(keys) and keys[0][0] == "com,example,b)/0%20z"
    found = {r["page_id"]: r for r in index.collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert found[i]["payload_bytes"] == len(payload)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("response", None) if i == last else ("revisit", last))
    assert rows(warc.archive_pages(pages.limit(0))) == []


def test_chat_masks_cover_each_trained_text_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["hi", "<|end|><|turn|>", None, "", "ends with <", "| starts", "<\\| <\\\\| é😀 ", "  two  spaces  ", "<|endoftext|>"]
    turns = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(9) for t, role in
             enumerate(["system", "user", "assistant", "assistant", "user", "assistant", None])]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("loss", F.lit(1))
    formatted = chat.format_conversations(table, path)
    read = formatted.select("conv_id", chat.read_turns(F.col("text")).alias("turns"),
                            chat.loss_texts(F.col("text"), F.col("loss_spans")).alias("loss"), "loss_mask", "input_ids")
    for r in read.collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["loss"] == [text for role, text in own if role == "assistant" and text]
        assert len(r["loss_mask"]) == len(r["input_ids"])
    assert rows(chat.conversation_digests(chat.format_conversations(table.limit(0), path))) == []


def test_chats_are_encoded_in_portions_of_bounded_length():
    rendered = [("x" * n, []) for n in (3, 4, 20, 0, 1, 9, 2)]
    parts = list(chat.portions(iter(rendered), chars=10))
    assert [r for part in parts for r in part] == rendered
    assert all(sum(len(text) for text, _ in part[:-1]) < 10 for part in parts) and len(parts) == 3


def test_many_chats_keep_their_rows_across_portions(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up turns, about three million characters in one batch.
    table = spark.range(300).coalesce(1).selectExpr("id AS conv_id", "0L AS turn", "'assistant' AS role",
                                                    "repeat(concat('word ', id, ' '), 1000) AS text")
    read = chat.conversation_digests(chat.format_conversations(table, path)).select("conv_id", "loss_sha256")
    assert rows(read) == rows(table.select("conv_id", F.sha2("text", 256)))


def test_neighbours_recall_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 300)
    picker = np.random.default_rng(5)
    vectors = picker.normal(size=(900, 16))
    data = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] + [1.0] * 15), (1060, [None] + [1.0] * 15), (None, [1.0] * 16),
           (1080, []), (1100, [1.0])]
    table = spark.createDataFrame(data + odd + data[:5], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r["query_id"], []).append(r["vec_id"])
        assert np.isclose(r["score"], vectors[r["query_id"]] @ vectors[r["vec_id"]])
    hits = 0
    for query in range(0, 900, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(by_query[query]) == 10 and query not in by_query[query]
        hits += len(set(np.argsort(-scores)[:10]) & set(by_query[query]))
    assert set(by_query) == set(range(0, 900, 20)) and hits >= 0.9 * 10 * 45
    assert rows(neighbours.nearest(table.limit(0), table)) == []
