from __future__ import annotations

import datetime as dt

from conftest import rows
from affinity.operators import receipts as rc

T = dt.datetime(2026, 3, 1, 12, 0, 0)


def h(hours: float) -> dt.datetime:
    return T + dt.timedelta(hours=hours)


def members(spark, ids):
    return spark.createDataFrame([(i, f"m{i}", "active") for i in ids], "member_id bigint, handle string, status string")


def events_frame(spark, data):
    # Made-up change events: (event_id, event_time, user, friend, action, arrival).
    return spark.createDataFrame(
        [(e, t, u, f, a, "web", i) for e, t, u, f, a, i in data],
        "event_id bigint, event_time timestamp, user_id bigint, friend_id bigint, action string, "
        "client string, ingested_at timestamp")


def receipts_frame(spark, data):
    # Made-up till receipts: (receipt_id, store, checkout hour, upload hour, items).
    return spark.createDataFrame(
        [(r, s, None, h(c), h(i), "pos", 100, items) for r, s, c, i, items in data],
        "receipt_id bigint, store_id int, card_id bigint, checkout_at timestamp, ingested_at timestamp, "
        "channel string, total_cents bigint, items array<string>")


def test_first_arrival_and_quarantine(spark):
    data = [(1, 1, 0, 1, ["a", "b"]), (1, 1, 0, 5, ["a", "X"]), (1, 1, 0, 1, ["a", "b"]),
            (2, 1, 0, 60, ["a", None]), (3, 2, 10, 9, []), (4, 2, 0, 1, None), (5, 2, 0, 1, ["A", "b"])]
    products = spark.createDataFrame([("a",), ("b",)], "item string")
    r = receipts_frame(spark, data)
    stored = {x["receipt_id"]: x["items"] for x in rc.first_arrivals(r).collect()}
    assert stored == {1: ["a", "b"], 2: ["a", None], 3: [], 4: None, 5: ["A", "b"]}
    got = rows(rc.receipt_quarantine(r, products))
    assert got == sorted([(2, "null_item"), (2, "late"), (3, "no_items"), (3, "early"), (4, "no_items"),
                          (5, "unknown_item")], key=repr)
    assert rows(rc.receipt_baskets(r)) == sorted([(("a", "b"),), (("a",),), (("A", "b"),)], key=repr)


def test_suggestions_need_only_the_best_rules_of_an_item(spark):
    import random
    draw = random.Random(3)
    names = [f"i{n:02d}" for n in range(30)]
    # Made-up rules with many equal confidences.
    rules = {(a, c): draw.randrange(1, 6) / 10 for a in names for c in names if draw.random() < 0.7}
    baskets = {r: draw.sample(names, draw.randrange(1, 12)) for r in range(60)}
    got = rows(rc.suggest_items(
        spark.createDataFrame(list(baskets.items()), "receipt_id bigint, items array<string>"),
        spark.createDataFrame([([a], c, n) for (a, c), n in rules.items()],
                              "antecedent array<string>, consequent string, confidence double"), 3))
    expected = []
    for r, items in baskets.items():
        best = {}
        for (a, c), n in rules.items():
            if a in items and c not in items:
                best[c] = max(best.get(c, 0), n)
        ranked = sorted(best.items(), key=lambda e: (-e[1], e[0]))[:3]
        expected += [(r, place, c, n) for place, (c, n) in enumerate(ranked, 1)]
    assert got == sorted(expected, key=repr)


def test_suggestions_match_brute_force(spark):
    rules = spark.createDataFrame([(["a"], "b", 0.9), (["a"], "c", 0.5), (["b"], "c", 0.7), (["c"], "d", 0.7),
                                   (["b"], "a", 0.2)], "antecedent array<string>, consequent string, confidence double")
    receipts = spark.createDataFrame([(1, ["a", "a"]), (2, ["a", "b"]), (3, ["d"]), (4, ["a", "b", "c"])],
                                     "receipt_id bigint, items array<string>")
    got = rows(rc.suggest_items(receipts, rules, 3))
    assert got == sorted([(1, 1, "b", 0.9), (1, 2, "c", 0.5), (2, 1, "c", 0.7), (4, 1, "d", 0.7)], key=repr)
