from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from affinity.streaming import receipts

T = dt.datetime(2026, 3, 1)


def write_batches(spark, df, path, n):
    """Split ``df`` into ``n`` Parquet files, written in order, one per batch."""
    # Receipts are cut by upload time, so re-sends come in later files than the first upload.
    parts = df.withColumn("_b", F.col("event_id") % n if "event_id" in df.columns
                          else F.ntile(n).over(Window.orderBy("ingested_at")) - 1)
    for b in range(n):
        parts.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{path}/{b:03d}")
    return [f"{path}/{b:03d}" for b in range(n)]


def staged(spark, df, tmp_path, n):
    """A folder that receives the batch files one by one, as a live feed would."""
    src = tmp_path / "src"
    folders = write_batches(spark, df, str(src), n)
    feed = tmp_path / "feed"
    feed.mkdir()
    files = []
    for i, folder in enumerate(folders):
        part = [p for p in spark.sparkContext._jvm.java.io.File(folder).list() if p.endswith(".parquet")][0]
        files.append((f"{folder}/{part}", str(feed / f"{i:03d}.parquet")))
    return feed, files


def link_events(spark):
    # Made-up change events over six members, with late, repeated and bad rows.
    data, eid = [], 0
    for step in range(60):
        u, f = 1 + step % 6, 1 + (step * 5 + 1) % 6
        action = "remove" if step % 7 == 3 else "add"
        eid += 1
        data.append((eid, T + dt.timedelta(hours=(step * 13) % 40), u, f, action, None, T + dt.timedelta(hours=step)))
    data.append((eid + 1, T, 1, 99, "add", "ios", T + dt.timedelta(hours=70)))
    return spark.createDataFrame(data, "event_id bigint, event_time timestamp, user_id bigint, friend_id bigint, "
                                       "action string, client string, ingested_at timestamp")


def members(spark):
    return spark.createDataFrame([(i, "active") for i in range(1, 7)], "member_id bigint, status string")


def receipt_rows(spark):
    # Made-up receipts: repeated uploads, re-sends, late uploads, null items.
    data = []
    for r in range(240):
        items = ["a", "b", "c", "a"][: 1 + r % 4] + (["d"] if r % 5 == 0 else []) + ([None] if r % 11 == 0 else [])
        checkout = T + dt.timedelta(hours=r)
        upload = checkout + dt.timedelta(hours=60 if r % 13 == 0 else 1)
        data.append((r, 1 + r % 3, None, checkout, upload, "pos", 10, items))
        if r % 4 == 0:
            data.append((r, 1 + r % 3, None, checkout, upload + dt.timedelta(hours=2), "pos", 10, ["zz"]))
    return spark.createDataFrame(data, "receipt_id bigint, store_id int, card_id bigint, checkout_at timestamp, "
                                       "ingested_at timestamp, channel string, total_cents bigint, items array<string>")


def test_final_days_keep_their_counts_in_any_time_zone(spark, tmp_path):
    df = receipt_rows(spark)
    found = []
    for zone in ("UTC", "Pacific/Auckland"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        totals = receipts.ReceiptTotals.at(spark, str(tmp_path / zone.replace("/", "-")))
        totals.merge(df.where("receipt_id >= 5"), 0, tables=frozenset({"daily"}))
        counted = rows(totals.daily.read())
        # Made up: uploads of the first day that are read long after it became final.
        totals.merge(df.where("receipt_id < 5"), 1, tables=frozenset({"daily"}))
        assert rows(totals.daily.read()) == counted
        found.append(counted)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
