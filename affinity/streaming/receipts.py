"""Streaming item, pair and daily counts over the receipt feed.

Each micro-batch is reduced to first arrivals: the earliest upload of each
receipt in the batch, minus receipts already seen (an append-only log of
receipt ids, one folder per batch). New receipts then add their item and pair
occurrences to snapshot tables (see :mod:`affinity.streaming.tables`).
Pairs are counted for all items, so an item that becomes frequent late still
has every earlier pair; the item pruning is applied when the tables are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import baskets as ops
from affinity.operators import receipts as rc
from affinity.streaming.tables import BatchLog, KeyedTable, SnapshotTable, run_to_completion

LEDGER_SCHEMA = "receipt_id bigint, ingested_at timestamp"
ITEM_SCHEMA = "item string, support bigint"
PAIR_SCHEMA = "item_a string, item_b string, support bigint"
DAILY_SCHEMA = "day date, item string, support bigint"
FINAL_DAYS_SCHEMA = "day date, support bigint"
# Microseconds of a day.
DAY = 86_400_000_000
ALL_TABLES = frozenset({"items", "pairs", "daily", "top_rules"})
RULE_SCHEMA = ("rule string, antecedent array<string>, consequent string, support bigint, confidence double, "
               "rank bigint")


def _add_counts(table: KeyedTable, batch_id: int, increments: DataFrame, keys: list[str]) -> None:
    """Add a batch's counts to the buckets of ``table`` that hold their keys."""
    table.update(batch_id, increments, lambda previous: previous.unionByName(increments).groupBy(*keys)
                 .agg(F.sum("support").cast("bigint").alias("support")))


def utc_day(at: Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / DAY).cast("int"))


def is_final(day: Column, latest: int | None) -> Column:
    """Whether uploads have passed the end of ``day`` by 48 hours; ``latest`` is the last upload in epoch microseconds."""
    return F.lit(latest) > (F.unix_date(day).cast("long") + 3) * DAY if latest is not None else F.lit(False)


def all_pairs(baskets: DataFrame) -> DataFrame:
    """``(item_a, item_b)`` for every position pair of each sorted basket."""
    sorted_baskets = baskets.select(F.array_sort("items").alias("items"))
    return (sorted_baskets.select("items", F.posexplode("items").alias("i", "item_a"))
            .select("item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1))
                    .alias("item_b")))


def frequent_pairs_from_totals(items: DataFrame, pairs: DataFrame, min_support: int) -> DataFrame:
    """Pairs of frequent items reaching ``min_support``, from running totals."""
    frequent = items.where(F.col("support") >= min_support).select("item")
    return (pairs.where(F.col("support") >= min_support)
            .join(frequent.withColumnRenamed("item", "item_a"), "item_a", "left_semi")
            .join(frequent.withColumnRenamed("item", "item_b"), "item_b", "left_semi")
            .select("item_a", "item_b", "support"))


@dataclass
class ReceiptTotals:
    """The durable tables one receipt stream maintains."""

    ledger: BatchLog
    items: KeyedTable
    pairs: KeyedTable
    daily: KeyedTable
    final_days: SnapshotTable
    uploads: BatchLog
    top_rules: SnapshotTable

    @classmethod
    def at(cls, spark: SparkSession, base: str) -> "ReceiptTotals":
        return cls(BatchLog(spark, f"{base}/ledger", LEDGER_SCHEMA),
                   KeyedTable(spark, f"{base}/items", ITEM_SCHEMA, "item"),
                   KeyedTable(spark, f"{base}/pairs", PAIR_SCHEMA, "item_a"),
                   KeyedTable(spark, f"{base}/daily", DAILY_SCHEMA, "day"),
                   SnapshotTable(spark, f"{base}/final_days", FINAL_DAYS_SCHEMA),
                   BatchLog(spark, f"{base}/uploads", "latest bigint"),
                   SnapshotTable(spark, f"{base}/top_rules", RULE_SCHEMA))

    def merge(self, batch: DataFrame, batch_id: int, min_support: int = 100, n: int = 20,
              tables: frozenset[str] = ALL_TABLES) -> None:
        """Merge one batch of uploads; idempotent for a given ``batch_id``.

        ``tables`` names the totals to maintain (``items``, ``pairs``, ``daily``,
        ``top_rules``); the ledger of seen receipts is always kept. Days that were
        final before this batch keep their counts.
        """
        first = rc.first_arrivals(batch).persist(StorageLevel.MEMORY_AND_DISK)
        low, high = first.agg(F.min("receipt_id"), F.max("receipt_id")).first()
        # Only ledger rows inside the batch's id range can match; the range is
        # pushed to the Parquet scan, whose statistics skip files of other ids.
        seen = (self.ledger.read(before=batch_id).select("receipt_id")
                .where(F.col("receipt_id").between(low, high)) if low is not None
                else self.ledger.read(before=batch_id).select("receipt_id"))
        new = first.join(seen, "receipt_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        self.ledger.append(batch_id, new.select("receipt_id", "ingested_at"))
        items = F.filter("items", lambda x: x.isNotNull())
        baskets = (new.select("checkout_at", "ingested_at", items.alias("items"))
                   .where(F.col("items").isNotNull() & (F.size("items") > 0)))
        if "items" in tables or "top_rules" in tables:
            increments = ops.item_counts(baskets)
            _add_counts(self.items, batch_id, increments, ["item"])
        if "pairs" in tables or "top_rules" in tables:
            pair_inc = all_pairs(baskets).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
            _add_counts(self.pairs, batch_id, pair_inc, ["item_a", "item_b"])
        if "daily" in tables:
            on_time = baskets.where(~rc.is_late(F.col("checkout_at"), F.col("ingested_at")))
            before = self.uploads.read(before=batch_id).agg(F.max("latest")).first()[0]
            self.uploads.append(batch_id, batch.agg(F.max(F.unix_micros("ingested_at")).alias("latest")))
            by_day = on_time.select(utc_day(F.col("checkout_at")).alias("day"), "items")
            day_inc = ops.item_counts(by_day.where(~is_final(F.col("day"), before)), ["day"])
            _add_counts(self.daily, batch_id, day_inc, ["day", "item"])
            latest = self.uploads.read().agg(F.max("latest")).first()[0]
            self.final_days.commit(batch_id, self.daily.read().where(is_final(F.col("day"), latest))
                                   .groupBy("day").agg(F.sum("support").alias("support")))
        if "top_rules" in tables:
            items = self.items.read()
            freq_pairs = frequent_pairs_from_totals(items, self.pairs.read(), min_support)
            rules = ops.pair_rules(freq_pairs, items.where(F.col("support") >= min_support))
            self.top_rules.commit(batch_id, ops.top_rules(rules, n))
        new.unpersist()
        first.unpersist()


def maintain_receipt_totals(spark: SparkSession, receipts: DataFrame, base: str,
                            min_support: int = 100, n: int = 20,
                            tables: frozenset[str] = ALL_TABLES) -> ReceiptTotals:
    """Run a receipt stream to the end, updating the named totals after every batch."""
    totals = ReceiptTotals.at(spark, base)

    def process(batch: DataFrame, batch_id: int) -> None:
        totals.merge(batch, batch_id, min_support, n, tables)

    run_to_completion(receipts, process, f"{base}/checkpoint")
    return totals
