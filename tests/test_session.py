from __future__ import annotations

from affinity.session import checked_broadcast, fresh_path, work_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(checked_broadcast(small, max_rows=100), "k"))
        assert "SortMergeJoin" in _plan(big.join(checked_broadcast(small, max_rows=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_work_folder_comes_from_the_session(spark):
    folder = work_dir(spark)
    assert folder == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(folder)
