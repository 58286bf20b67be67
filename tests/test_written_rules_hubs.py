"""Rule lines against the ranked rules, and friend lists long enough to be thinned."""

from __future__ import annotations

import os

import pytest

from affinity.plans import baskets, friends


def test_rule_lines_hold_the_ranked_rules(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = baskets.rule_lines(spark, folder).collect()
    for kind, ranked in (("pair", baskets.top_pair_rules), ("triple", baskets.top_triple_rules)):
        written = {r["rank"]: r["line"].split("\t") for r in lines if r["kind"] == kind}
        expected = {r["rank"]: r for r in ranked(spark, folder).collect()}
        assert written.keys() == expected.keys() and expected
        assert all(rule == expected[rank]["rule"] and float(confidence) == expected[rank]["confidence"]
                   for rank, (rule, confidence) in written.items())


def test_long_lists_are_thinned_and_their_paths_weigh_more(spark, tmp_path):
    # Made up: one list of 1,200 members and one of three, who are in no other list.
    lines = ["1\t" + ",".join(map(str, range(1000, 2200))), "2\t11,12,13"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(str(tmp_path / "adjacency_lines.parquet"))
    done = {r["user_id"]: r for r in friends.hub_sampled_recommendations(spark, str(tmp_path)).collect()}
    assert list(done[11]["recommendations"]) == [12, 13] and list(done[11]["scores"]) == [1.0, 1.0]
    thinned = [r for user, r in done.items() if user >= 1000]
    assert 930 <= len(thinned) <= 1070
    assert all(score == pytest.approx(1.2 ** 2) for r in thinned for score in r["scores"])
