"""Approximate and sampled queries against their exact counterparts on real tables."""

from __future__ import annotations

import os

from affinity.plans import baskets, friends


def test_candidate_estimates_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r["user_id"]: r["candidates"] for r in friends.candidate_counts(spark, folder).collect()}
    estimate = {r["user_id"]: r["candidates_estimate"] for r in friends.approx_candidate_counts(spark, folder).collect()}
    assert estimate.keys() == exact.keys()
    assert all(abs(estimate[u] - exact[u]) <= 0.05 * exact[u] for u in exact)


def test_sampled_pairs_are_exact_frequent_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r[0], r[1]): r[2] for r in baskets.frequent_pairs(spark, folder).collect()}
    sampled = {(r[0], r[1]): r[2] for r in baskets.sampled_frequent_pairs(spark, folder).collect()}
    assert sampled.items() <= exact.items()
    assert len(sampled) >= 0.9 * len(exact)


def test_item_and_pair_estimates_meet_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    counts = {r["item"]: r["support"] for r in baskets.item_counts(spark, folder).collect()}
    est = {r["item"]: r["support_estimate"] for r in baskets.approx_item_counts(spark, folder).collect()}
    assert {i for i, n in counts.items() if n >= 100} <= est.keys()
    assert all(counts[i] >= 90 and abs(est[i] - counts[i]) <= 0.02 * counts[i] for i in est)
