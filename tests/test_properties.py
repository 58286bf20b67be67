"""Generated inputs checked against plain-Python enumerations of the definitions."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from affinity.operators import baskets as ops
from affinity.operators import graph

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.integers(min_value=-3, max_value=12)
adjacency_rows = st.lists(st.tuples(ids, st.lists(ids, min_size=1, max_size=8)), min_size=1, max_size=12)
items = st.sampled_from(["a", "b", "c", "d", "B", "é", "x,y"])
basket_rows = st.lists(st.lists(items, min_size=1, max_size=7), min_size=1, max_size=25)


def expected_recommendations(rows, k=10):
    counts, bars = Counter(), set()
    for owner, friends in rows:
        for f in friends:
            bars.add((f, owner))
        for i, j in itertools.permutations(range(len(friends)), 2):
            counts[(friends[i], friends[j])] += 1
    per_user = defaultdict(list)
    for (u, c), n in counts.items():
        if (u, c) not in bars:
            per_user[u].append((-n, c))
    return {u: [c for _, c in sorted(cands)[:k]] for u, cands in per_user.items()}


@SETTINGS
@given(adjacency_rows)
def test_recommendations_match_enumeration(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, friends array<bigint>")
    got = {r["user_id"]: list(r["recommendations"]) for r in graph.recommend_friends(df, 10).collect()}
    assert got == expected_recommendations(rows)


def expected_mining(baskets, min_support):
    sorted_baskets = [sorted(b) for b in baskets]
    counts = Counter(x for b in sorted_baskets for x in b)
    frequent = {x for x, n in counts.items() if n >= min_support}
    pairs = Counter()
    for b in sorted_baskets:
        f = [x for x in b if x in frequent]
        pairs.update((f[i], f[j]) for i, j in itertools.combinations(range(len(f)), 2))
    fp = {p: n for p, n in pairs.items() if n >= min_support}
    triples = Counter()
    for b in sorted_baskets:
        f = [x for x in b if x in frequent]
        for i, j, k in itertools.combinations(range(len(f)), 3):
            if {(f[i], f[j]), (f[i], f[k]), (f[j], f[k])} <= fp.keys():
                triples[(f[i], f[j], f[k])] += 1
    ft = {t: n for t, n in triples.items() if n >= min_support}
    rules = {}
    for (a, b), n in fp.items():
        rules[f"{a} -> {b}"] = n / counts[a]
        rules[f"{b} -> {a}"] = n / counts[b]
    return counts, fp, ft, rules


@SETTINGS
@given(basket_rows, st.integers(min_value=1, max_value=4))
def test_mining_matches_enumeration(spark, baskets, min_support):
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    mined = ops.mine_rules(df, min_support, 20)
    counts, fp, ft, rules = expected_mining(baskets, min_support)
    assert {r[0]: r[1] for r in mined.item_counts.collect()} == dict(counts)
    assert {(r[0], r[1]): r[2] for r in mined.frequent_pairs.collect()} == fp
    assert {(r[0], r[1], r[2]): r[3] for r in mined.frequent_triples.collect()} == ft
    assert {r["rule"]: r["confidence"] for r in mined.pair_rules.collect()} == rules
    top = [r["rule"] for r in mined.top_pair_rules.orderBy("rank").collect()]
    assert top == [rule for rule, _ in sorted(rules.items(), key=lambda kv: (-kv[1], kv[0].encode()))][:20]
    mined.unpersist()
