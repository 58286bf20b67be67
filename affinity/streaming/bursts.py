"""Bursts of added friends, found on the stream of friend-list changes.

Adds of one member form a burst as long as each comes less than ``GAP`` after the one before.
An add counts when it arrives at most ``LATEST`` after it was made; later ones go to a table of
their own. The watermark follows arrival times, which no wrong device clock can push ahead: once
it is ``LATEST + GAP`` behind a burst's end, no add that counts can reach the burst any more, so it is
written and forgotten. Bursts still open when the stream ends are read from its state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from affinity.operators.events import normalized_action
from affinity.streaming.links import dedup_events_to_table

HOUR = 3_600_000_000
GAP = 6 * HOUR
LATEST = 24 * HOUR
# Files may be read in another order than their events arrived, by up to this time.
DISORDER = "1 day"

BURST_SCHEMA = "user_id long, started_at long, ended_at long, adds long"
# Adds that can still grow into a burst: times in microseconds, and their event ids.
STATE_SCHEMA = "times array<long>, event_ids array<long>"


def bursts(times: list[int]) -> list[list[int]]:
    """Ascending times, cut where a gap is too long."""
    runs: list[list[int]] = []
    for time in times:
        if runs and time < runs[-1][-1] + GAP:
            runs[-1].append(time)
        else:
            runs.append([time])
    return runs


def _rows(user_id: int, runs: list[list[int]], least: int) -> pd.DataFrame:
    return pd.DataFrame([(user_id, r[0], r[-1], len(r)) for r in runs if len(r) >= least],
                        columns=["user_id", "started_at", "ended_at", "adds"]).astype("int64")


def _follow(least: int):
    def follow(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """One member's new adds, or the time at which an open burst has to be closed."""
        times, event_ids = state.get if state.exists else ([], [])
        adds = dict(zip(event_ids, times))
        for frame in frames:
            adds.update(zip(frame["event_id"].tolist(), frame["at"].tolist()))
        now = state.getCurrentWatermarkMs() * 1000
        runs = bursts(sorted(adds.values()))
        open_runs = [r for r in runs if r[-1] + GAP + LATEST > now]
        if open_runs:
            still = {time for r in open_runs for time in r}
            kept = [(time, i) for i, time in adds.items() if time in still]
            state.update(([time for time, _ in kept], [i for _, i in kept]))
            # A millisecond more, as the timeout is rounded down.
            state.setTimeoutTimestamp((min(r[-1] for r in open_runs) + GAP + LATEST) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield _rows(key[0], [r for r in runs if r[-1] + GAP + LATEST <= now], least)

    return follow


def _open_bursts(least: int):
    def unfinished(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for user_id, times in zip(frame["user_id"], frame["times"]):
                yield _rows(user_id, bursts(sorted(times)), least)

    return unfinished


def find_bursts(events: DataFrame, base: str, least: int = 3) -> tuple[DataFrame, DataFrame]:
    """Run the stream to its end; returns the bursts of ``least`` or more adds, and the late adds.

    Bursts are ``(user_id, started_at, ended_at, adds)``, late adds the events as they arrived. Redelivered events count
    once. Output and state are kept under ``base``, so a later run goes on where this one ended.
    """
    spark = events.sparkSession
    adds = events.where(normalized_action(F.col("action")) == "add")
    late = F.unix_micros("ingested_at") - F.unix_micros("event_time") > LATEST
    late_adds = dedup_events_to_table(adds.where(late), f"{base}/late", f"{base}/late-checkpoint")
    followed = (adds.where(~late).select("user_id", "event_id", F.unix_micros("event_time").alias("at"), "ingested_at")
                .withWatermark("ingested_at", DISORDER).groupBy("user_id")
                .applyInPandasWithState(_follow(least), BURST_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))
    query = (followed.writeStream.format("parquet").option("path", f"{base}/bursts")
             .option("checkpointLocation", f"{base}/checkpoint").outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    state = spark.read.format("statestore").load(f"{base}/checkpoint")
    unfinished = (state.select("key.user_id", F.col("value.groupState.times").alias("times"))
                  .mapInPandas(_open_bursts(least), BURST_SCHEMA))
    found = spark.read.schema(BURST_SCHEMA).parquet(f"{base}/bursts").unionByName(unfinished)
    return found.withColumns({c: F.timestamp_micros(c) for c in ("started_at", "ended_at")}), late_adds
