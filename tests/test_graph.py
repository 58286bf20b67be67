from __future__ import annotations

import itertools
from collections import Counter

from conftest import rows
from pyspark.sql import functions as F

from affinity.operators import graph

# Lists of a small symmetric graph with ties (user: friends).
F1 = {1: [2, 3], 2: [1, 4, 9], 3: [1, 4, 10], 4: [2, 3], 9: [2], 10: [3], 20: [21], 21: [20]}


def adj(spark, lists):
    data = lists.items() if isinstance(lists, dict) else lists
    return spark.createDataFrame([(u, f) for u, f in data], "user_id bigint, friends array<bigint>")


def ranked(df, score="mutual_friends"):
    out = {}
    for r in df.orderBy("user_id", "rank").collect():
        out.setdefault(r["user_id"], []).append((r["candidate_id"], r[score]))
    return out


def test_top_candidates_f1(spark):
    top = graph.top_candidates(graph.friend_candidates(adj(spark, F1)))
    assert ranked(top) == {1: [(4, 2), (9, 1), (10, 1)], 2: [(3, 2)], 3: [(2, 2)],
                           4: [(1, 2), (9, 1), (10, 1)], 9: [(1, 1), (4, 1)], 10: [(1, 1), (4, 1)]}


def test_top_candidates_with_known_f1(spark):
    top = graph.top_candidates_with_known(adj(spark, F1))
    assert ranked(top, "score") == {
        1: [(4, 2), (9, 1), (10, 1), (3, -1), (2, -1)], 2: [(3, 2), (9, -1), (4, -1), (1, -1)],
        3: [(2, 2), (4, -1), (10, -1), (1, -1)], 4: [(1, 2), (9, 1), (10, 1), (3, -1), (2, -1)],
        9: [(4, 1), (1, 1), (2, -1)], 10: [(4, 1), (1, 1), (3, -1)], 20: [(21, -1)], 21: [(20, -1)]}


def test_one_way_edges(spark):
    top = graph.top_candidates(graph.friend_candidates(adj(spark, {1: [2, 3], 2: [3]})))
    assert rows(top, "user_id", "candidate_id", "mutual_friends") == [(2, 3, 1)]


def test_repeated_ids_count_by_position(spark):
    top = graph.top_candidates(graph.friend_candidates(adj(spark, {1: [2, 2, 3]})))
    assert ranked(top) == {2: [(2, 2), (3, 2)], 3: [(2, 2)]}


def test_cut_at_ten(spark):
    g = adj(spark, {0: list(range(1, 13))})
    top = ranked(graph.top_candidates(graph.friend_candidates(g)))
    assert [c for c, _ in top[1]] == list(range(2, 12)) and 0 not in top
    heap = ranked(graph.top_candidates_with_known(g), "score")
    assert [c for c, _ in heap[1]] == [9, 8, 7, 6, 5, 4, 3, 2, 12, 11]


def test_negative_ids_are_ordinary(spark):
    top = ranked(graph.top_candidates(graph.friend_candidates(adj(spark, {5: [1, -12, 3]}))))
    assert top[1] == [(-12, 1), (3, 1)]


def brute_counts(lists):
    c = Counter()
    for _, friends in lists:
        for i, j in itertools.permutations(range(len(friends)), 2):
            c[(friends[i], friends[j])] += 1
    return c


def test_blocked_expansion_matches_brute_force(spark):
    # Made-up hub lists long enough to be cut into several blocks.
    hub = [(7, [(i * 37) % 700 for i in range(700)]), (8, list(range(300)) + list(range(50))), (9, [1, 2])]
    got = {(r[0], r[1]): r[2] for r in graph.mutual_friend_counts(adj(spark, hub)).collect()}
    assert got == dict(brute_counts(hub))
    assert graph.two_hop_pairs(adj(spark, hub)).count() == sum(len(f) * (len(f) - 1) for _, f in hub)


def test_symmetric_graph_laws(spark):
    g = adj(spark, F1)
    counts = {(r[0], r[1]): r[2] for r in graph.mutual_friend_counts(g).collect()}
    assert all(counts[(b, a)] == n for (a, b), n in counts.items())
    for r in graph.friend_candidates(g).collect():
        assert r["user_id"] != r["candidate_id"]
        assert r["candidate_id"] not in F1.get(r["user_id"], [])


def test_result_independent_of_partitions_and_order(spark):
    g = adj(spark, F1)
    base = rows(graph.recommend_friends(g))
    shuffled = adj(spark, list(reversed(list(F1.items())))).repartition(7)
    assert rows(graph.recommend_friends(shuffled)) == base


def test_recommend_for_users_matches_full(spark):
    g = adj(spark, F1)
    users = spark.createDataFrame([(1,), (9,), (9,), (77,)], "user_id bigint")
    full = graph.recommend_friends(g).where(F.col("user_id").isin(1, 9))
    assert rows(graph.recommend_for_users(g, users)) == rows(full)


def test_distinct_graph_ignores_repeats(spark):
    once = graph.recommend_friends(graph.distinct_adjacency(adj(spark, F1)))
    twice = adj(spark, list(F1.items()) + [(1, [2, 2, 3, 1])])
    assert rows(graph.recommend_friends(graph.distinct_adjacency(twice))) == rows(once)


def test_keep_members(spark):
    g = adj(spark, {1: [2, 3, 2, 4], 5: [1], 6: [7]})
    members = spark.createDataFrame([(1,), (2,), (4,), (6,)], "user_id bigint")
    assert rows(graph.keep_members(g, members)) == [(1, (2, 2, 4))]


def test_degree_stats(spark):
    g = adj(spark, [(1, [2, 2, 3]), (1, [4]), (2, [1])])
    got = {r[0]: tuple(r[1:]) for r in graph.degree_stats(g).collect()}
    assert got == {1: (2, 4, 3, 1, 6), 2: (1, 1, 1, 1, 0), 3: (0, 0, 0, 1, 0), 4: (0, 0, 0, 1, 0)}


def test_approx_candidate_counts_close(spark):
    g = adj(spark, [(u, [(u * 7 + i * 13) % 400 for i in range(60)]) for u in range(40)])
    exact = {r[0]: r[1] for r in graph.candidate_counts(graph.friend_candidates(g)).collect()}
    est = {r[0]: r[1] for r in graph.approx_candidate_counts(g).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[u] - exact[u]) <= 0.05 * exact[u] for u in exact)


def test_sampled_recommendations_exact_when_short(spark):
    g = adj(spark, F1)
    sampled = graph.sampled_recommendations(g, max_list=100).select("user_id", "recommendations")
    assert rows(sampled) == rows(graph.recommend_friends(g))


def test_salted_links_match_lists(spark):
    # Made-up graph with one owner of 900 distinct friends, cut into buckets.
    lists = {1: list(range(100, 1000)), 2: [100, 101, 5], 3: [100, 2], 100: [1, 2]}
    g = adj(spark, lists)
    links = spark.createDataFrame([(u, f) for u, fs in lists.items() for f in fs], "user_id bigint, friend_id bigint")
    assert rows(graph.recommend_from_links(links)) == rows(graph.recommend_friends(g))
    users = spark.createDataFrame([(100,), (2,), (5,)], "user_id bigint")
    assert rows(graph.recommend_from_links(links, users=users)) == rows(graph.recommend_for_users(g, users))
    assert graph.shared_owner_pairs(links).count() == sum(len(f) * (len(f) - 1) for f in lists.values())


def test_single_pass_links_and_counts(spark):
    # Made-up lists: a long one cut into blocks, an owner listing itself, repeats.
    lists = [(7, [(i * 37) % 700 for i in range(700)]), (3, [3, 4, 4]), (4, [3]), (5, [9])]
    g = adj(spark, lists)
    plc = graph.pair_link_counts(g)
    assert rows(plc.where("linked").select("user_id", "candidate_id")) == rows(graph.known_links(g))
    counts = {(r[0], r[1]): r[2] for r in plc.where("mutual_friends > 0").collect()}
    assert counts == dict(brute_counts(lists))


def test_sampled_recommendations_thin_hubs(spark):
    # Made-up graph: a 3,000-id hub list over a ring of short lists.
    hub = (0, list(range(1, 3001)))
    ring = [(i, [i % 3000 + 1, (i + 1) % 3000 + 1]) for i in range(3001, 3200)]
    g = adj(spark, [hub] + ring)
    out = graph.sampled_recommendations(g, max_list=300)
    assert out.count() > 0
    assert all(len(r["recommendations"]) <= 10 for r in out.collect())
