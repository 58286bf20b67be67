"""Physical plan checks on the parts that decide scaling."""

from __future__ import annotations

import os

from affinity.plans import baskets, friends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_group_limit_and_no_python(spark, data_root):
    text = plan(friends.top_candidates(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text


def test_expansion_is_spread_before_generation(spark, data_root):
    text = plan(friends.two_hop_pairs(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning" in text.lower()
    assert text.index("Generate") < text.index("Exchange") or "REPARTITION_BY_NUM" in text


def test_scans_read_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = friends.recommendation_cards(spark, folder)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "city" not in text and "joined_at" not in text


def test_triples_join_on_basket_positions(spark, data_root):
    text = plan(baskets.candidate_triples(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_friend_job_scans_its_input_once(spark, data_root):
    text = plan(friends.recommend_friends(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("FileScan parquet") == 1
    assert "LeftAnti" not in text
