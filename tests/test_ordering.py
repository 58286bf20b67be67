from __future__ import annotations

import random

from pyspark.sql import functions as F

from affinity.operators.ordering import with_positions


def test_positions_follow_global_order(spark):
    # Made-up keys in random order, spread over many partitions.
    keys = [f"k{n:05d}" for n in range(3000)] + ["Ω", "é", "\U0001F600", "A"]
    random.Random(3).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "item string").repartition(13)
    got = [(r["position"], r["item"]) for r in with_positions(df, [F.col("item")]).orderBy("position").collect()]
    expected = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == list(enumerate(expected, start=1))
