from __future__ import annotations

import itertools
from collections import Counter

import pytest
from conftest import rows
from pyspark.sql import functions as F

from affinity.operators import baskets as ops

F6 = ["a b c", "a b c d", "b a", "a c", "b d", "e"]


def make(spark, lines):
    return spark.createDataFrame([(line.split(),) for line in lines], "items array<string>")


def rules_in_order(df):
    return [(r["rule"], round(r["confidence"], 12)) for r in df.orderBy("rank").collect()]


def test_f6_levels(spark):
    b = make(spark, F6)
    m = ops.mine_rules(b, min_support=2, n=20)
    assert rows(m.item_counts) == [("a", 4), ("b", 4), ("c", 3), ("d", 2), ("e", 1)]
    assert rows(m.frequent_items) == [("a", 4), ("b", 4), ("c", 3), ("d", 2)]
    item_baskets = ops.frequent_item_baskets(ops.with_basket_ids(b), m.frequent_items)
    assert ops.candidate_pairs(item_baskets).count() == 12
    assert rows(m.frequent_pairs) == [("a", "b", 3), ("a", "c", 3), ("b", "c", 2), ("b", "d", 2)]
    assert rows(ops.candidate_triples(item_baskets, m.frequent_pairs)) == [("a", "b", "c"), ("a", "b", "c")]
    assert rows(m.frequent_triples) == [("a", "b", "c", 2)]
    assert rules_in_order(m.top_pair_rules) == [
        ("c -> a", 1.0), ("d -> b", 1.0), ("a -> b", 0.75), ("a -> c", 0.75), ("b -> a", 0.75),
        ("c -> b", round(2 / 3, 12)), ("b -> c", 0.5), ("b -> d", 0.5)]
    assert rules_in_order(m.top_triple_rules) == [
        ("(b,c)->a", 1.0), ("(a,b)->c", round(2 / 3, 12)), ("(a,c)->b", round(2 / 3, 12))]
    m.unpersist()


def test_repeats_f7(spark):
    m = ops.mine_rules(make(spark, ["a b b", "a b b"]), min_support=2)
    assert sorted(rules_in_order(m.top_pair_rules)) == [("a -> b", 2.0), ("b -> a", 1.0), ("b -> b", 0.5)]
    assert sorted(rules_in_order(m.top_triple_rules)) == [("(a,b)->b", 0.5), ("(b,b)->a", 1.0)]


def test_pruning_changes_result_f8(spark):
    m = ops.mine_rules(make(spark, ["a b b b"]), min_support=3)
    assert rows(m.frequent_pairs) == [("b", "b", 3)]


def brute_force(lines, min_support):
    """Occurrence counting with the A-Priori pruning, by enumeration."""
    baskets = [sorted(line.split()) for line in lines]
    items = Counter(x for b in baskets for x in b)
    fi = {x for x, c in items.items() if c >= min_support}
    pairs = Counter()
    for b in baskets:
        f = [x for x in b if x in fi]
        for i, j in itertools.combinations(range(len(f)), 2):
            pairs[(f[i], f[j])] += 1
    fp = {p: c for p, c in pairs.items() if c >= min_support}
    triples = Counter()
    for b in baskets:
        f = [x for x in b if x in fi]
        for i, j, k in itertools.combinations(range(len(f)), 3):
            if (f[i], f[j]) in fp and (f[i], f[k]) in fp and (f[j], f[k]) in fp:
                triples[(f[i], f[j], f[k])] += 1
    ft = {t: c for t, c in triples.items() if c >= min_support}
    return fp, ft


def test_matches_brute_force_with_odd_baskets(spark):
    # Made-up baskets with repeats, long baskets and a non-ASCII item.
    lines = []
    for n in range(300):
        lines.append(" ".join(["x", "y", "z", "w"][: 1 + n % 4] + ["y"] * (n % 3) + [f"i{n % 7}", "é"][: 1 + n % 2]))
    lines += ["x y z w i1 i2 i3 i4 " * 6]
    fp, ft = brute_force(lines, 20)
    m = ops.mine_rules(make(spark, lines), min_support=20)
    assert {(r[0], r[1]): r[2] for r in m.frequent_pairs.collect()} == fp
    assert {(r[0], r[1], r[2]): r[3] for r in m.frequent_triples.collect()} == ft


def test_grouped_mining_equals_per_group(spark):
    lines = F6 * 3
    b = spark.createDataFrame([(i % 2, line.split()) for i, line in enumerate(lines)], "g int, items array<string>")
    grouped = ops.mine_rules(b, min_support=2, by=["g"])
    for g in (0, 1):
        alone = ops.mine_rules(b.where(F.col("g") == g).select("items"), min_support=2)
        assert rows(grouped.top_pair_rules.where(F.col("g") == g).drop("g")) == rows(alone.top_pair_rules)


def test_invalid_parameters(spark):
    b = make(spark, F6)
    with pytest.raises(ValueError):
        ops.mine_rules(b, min_support=0)
    with pytest.raises(ValueError):
        ops.top_rules(ops.mine_rules(b, 2).pair_rules, 0)


def test_triple_paths_agree(spark):
    # Made-up baskets with repeats; the in-row path (broadcast pairs) and the
    # position-join path must give the same occurrences.
    lines = ["a b b c d", "a b c c", "b c d d d", "a a b c d"] * 10
    b = make(spark, lines)
    items = ops.frequent_items(ops.item_counts(b), 5)
    ib = ops.frequent_item_baskets(ops.with_basket_ids(b), items)
    pairs = ops.frequent_pairs(ib, 5)
    in_row = ops._triples_in_row(ib, pairs, [])
    joined = ops.extend_occurrences(ops.keep_frequent(ops.pair_occurrences(ib), ops._pairs_as_itemsets(pairs, []), []), 3)
    assert rows(in_row, "basket_id", "pos", "itemset") == rows(joined, "basket_id", "pos", "itemset")


def test_combinations_are_counted_right_beyond_what_is_held_at_once(monkeypatch):
    import numpy as np
    from affinity.operators import combinations
    monkeypatch.setattr(combinations, "HELD", 50)
    picker = np.random.default_rng(5)
    sizes, expected, tally = picker.integers(0, 12, 300), Counter(), combinations.Tally()
    for n in sizes:
        row = np.sort(picker.integers(0, 9, n))
        expected.update(int(a) << 32 | int(b) for a, b in itertools.combinations(row, 2))
        for numbers in combinations.later_pairs(row, np.full(n, n)):
            tally.add(numbers)
    numbers, counts = tally.at_least(100)
    assert dict(zip(numbers.tolist(), counts.tolist())) == {k: n for k, n in expected.items() if n >= 100}


def test_triples_are_counted_without_a_row_per_triple(spark):
    b = make(spark, [" ".join(f"i{k:02d}" for k in range(n, n + 40)) for n in range(3)])
    ib = ops.frequent_item_baskets(ops.with_basket_ids(b), ops.item_counts(b))
    pairs = ops.frequent_pairs(ib, 3)
    triples = ops.frequent_triples(ib, pairs, 3)
    assert triples.count() == 38 * 37 * 36 // 6
    # No grouping by a whole triple: its candidates would all be written to disk.
    assert "keys=[itemset" not in triples._jdf.queryExecution().toString()


def test_pairs_and_triples_from_baskets_dealt_once(spark):
    b = make(spark, ["a b b c d", "a b c c", "b c d d d", "a a b c d", "a e"] * 10)
    ib = ops.frequent_item_baskets(ops.with_basket_ids(b), ops.item_counts(b))
    pairs, triples = ops.frequent_pairs_and_triples(ib, 20)
    assert rows(pairs) == rows(ops.frequent_pairs(ib, 20)) and rows(triples) == rows(ops.frequent_triples(ib, pairs, 20))
    assert rows(pairs) == sorted((a, c, n) for (a, c), n in Counter(
        p for line in ["abbcd", "abcc", "bcddd", "aabcd", "ae"] * 10 for p in itertools.combinations(line, 2)).items() if n >= 20)
