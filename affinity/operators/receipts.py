"""Till receipts: first-arrival de-duplication, checks and basket extraction.

A receipt may be uploaded more than once; rows equal in ``(receipt_id,
ingested_at)`` are copies, and the stored row of a receipt is its earliest
arrival. Items are kept byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.graph import persisted
from affinity.session import checked_broadcast

RECEIPT_COLUMNS = ["receipt_id", "store_id", "card_id", "checkout_at", "ingested_at", "channel",
                   "total_cents", "items"]


def first_arrivals(receipts: DataFrame) -> DataFrame:
    """One row per ``receipt_id``: the earliest ``ingested_at``.

    ``row_number() = 1`` runs as a window group limit before the shuffle, so
    re-sends are dropped map-side and each receipt id crosses the network once
    per task.
    """
    w = Window.partitionBy("receipt_id").orderBy("ingested_at")
    return (receipts.select(*RECEIPT_COLUMNS).withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1).drop("_n"))


def is_late(checkout_at, ingested_at):
    """Uploaded more than 48 hours after the sale."""
    return ingested_at > checkout_at + F.expr("INTERVAL 48 HOURS")


def receipt_quarantine(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """``(receipt_id, reason)`` for each rule a stored receipt breaks."""
    stored = first_arrivals(receipts)
    row_reasons = F.array(
        F.when(F.col("items").isNull() | (F.size("items") == 0), F.lit("no_items")),
        F.when(F.exists("items", lambda x: x.isNull()), F.lit("null_item")),
        F.when(is_late(F.col("checkout_at"), F.col("ingested_at")), F.lit("late")),
        F.when(F.col("ingested_at") < F.col("checkout_at"), F.lit("early")))
    per_row = (stored.select("receipt_id", F.explode(F.filter(row_reasons, lambda r: r.isNotNull()))
                             .alias("reason")))
    known = checked_broadcast(products.select("item"))
    unknown = (stored.select("receipt_id", F.explode("items").alias("item"))
               .where(F.col("item").isNotNull())
               .join(known, "item", "left_anti")
               .select("receipt_id", F.lit("unknown_item").alias("reason"))
               .distinct())
    return per_row.unionByName(unknown)


def receipt_items(receipts: DataFrame) -> DataFrame:
    """Stored receipts with null elements removed from ``items``."""
    return first_arrivals(receipts).withColumn("items", F.filter("items", lambda x: x.isNotNull()))


def receipt_baskets(receipts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Baskets of the stored receipts: non-null items in stored order.

    Receipts whose items are null or left empty give no basket. ``keep`` names
    extra columns to carry (a store, a sale time).
    """
    cols = list(keep or [])
    return (receipt_items(receipts).where(F.col("items").isNotNull() & (F.size("items") > 0))
            .select(*cols, "items"))


def suggest_items(receipt_rows: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` suggestions per receipt from one-item rules.

    ``receipt_rows`` is ``(receipt_id, items)``; ``rules`` are pair rules
    ``(antecedent array<string>, consequent, confidence)``. A suggestion is a
    consequent the receipt lacks of a rule whose antecedent it holds, scored by
    the best such rule. Each receipt carries its own item list through the
    (broadcast when proven small) rule lookup, so the "lacks" test is in-row.
    A receipt of h items lacks at least ``k`` of the best h + ``k`` consequents of
    an item, so rules ranked below these are not joined.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    by_item = Window.partitionBy("item").orderBy(F.desc("confidence"), "consequent")
    lookup = checked_broadcast(rules.select(F.col("antecedent")[0].alias("item"), "consequent", "confidence")
                               .withColumn("place", F.row_number().over(by_item)))
    held = receipt_rows.select("receipt_id", F.array_distinct("items").alias("items"))
    matched = (held.select("receipt_id", "items", F.explode("items").alias("item"))
               .join(lookup, "item").where(F.col("place") <= F.size("items") + k)
               .where(~F.array_contains(F.col("items"), F.col("consequent"))))
    best = (matched.groupBy("receipt_id", F.col("consequent").alias("item"))
            .agg(F.max("confidence").alias("confidence")))
    w = Window.partitionBy("receipt_id").orderBy(F.desc("confidence"), F.asc("item"))
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("receipt_id", F.col("rank").cast("bigint").alias("rank"), "item", "confidence"))


def hide_last_item(receipts: DataFrame) -> DataFrame:
    """``(receipt_id, items, hidden)``: stored receipts of two or more distinct items, with
    every occurrence of their last one taken out."""
    return (receipt_items(receipts).where(F.size(F.array_distinct("items")) >= 2)
            .withColumn("hidden", F.element_at("items", -1))
            .select("receipt_id", F.array_remove("items", F.col("hidden")).alias("items"), "hidden"))


def suggestion_hit_rate(receipts: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """``(rank, suggested, hits, hit_rate)``: how often the rules suggest the hidden item of a receipt."""
    tested = persisted(hide_last_item(receipts))
    suggested = suggest_items(tested.select("receipt_id", "items"), rules, k)
    hit = F.col("item") == F.col("hidden")
    return (suggested.join(tested.select("receipt_id", "hidden"), "receipt_id").groupBy("rank")
            .agg(F.count(F.lit(1)).alias("suggested"), F.count_if(hit).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("suggested")))


def next_visit_rules(receipts: DataFrame, min_support: int) -> DataFrame:
    """``(item, next_item, support, confidence, lift)``: what card holders buy on the visit after buying an item.

    A visit is a stored receipt with a card and an item, taken as a set of items; each
    visit and the same card's next one (by time of sale, then receipt) form a pair.
    Items in fewer than ``min_support`` first visits are left out before items are paired.
    """
    visits = (receipt_baskets(receipts, ["card_id", "checkout_at", "receipt_id"]).where(F.col("card_id").isNotNull())
              .withColumn("items", F.array_distinct("items")))
    by_card = Window.partitionBy("card_id").orderBy("checkout_at", "receipt_id")
    pairs = persisted(visits.select("items", F.lead("items").over(by_card).alias("next_items"))
                      .where(F.col("next_items").isNotNull()))

    def visits_with(items: str, item: str, count: str) -> DataFrame:
        return (pairs.select(F.explode(items).alias(item)).groupBy(item).agg(F.count(F.lit(1)).alias(count))
                .where(F.col(count) >= min_support))

    confidence = F.col("support") / F.col("before")
    return (pairs.select("next_items", F.explode("items").alias("item"))
            .join(checked_broadcast(visits_with("items", "item", "before")), "item")
            .select("item", "before", F.explode("next_items").alias("next_item"))
            .groupBy("item", "before", "next_item").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_support)
            .join(visits_with("next_items", "next_item", "after"), "next_item")
            .select("item", "next_item", "support", confidence.alias("confidence"),
                    (confidence / (F.col("after") / F.lit(pairs.count()))).alias("lift")))
