"""Visit sequences against plain enumeration, and shoppers shared by very large stores, on made-up receipts."""

from __future__ import annotations

import datetime as dt
import random

from conftest import rows
from pyspark.sql import functions as F

from affinity.operators import stores

VISIT = "card_id bigint, visit int, items array<string>"


def held_by(visits):
    """Every item sequence that one card's visits hold."""
    found = set()

    def extend(sequence, after):
        for i in range(after, len(visits)):
            for item in visits[i]:
                found.add((*sequence, item))
                extend((*sequence, item), i + 1)

    extend((), 0)
    return found


def test_shared_shoppers_within_bounds(spark):
    """Three stores with more cards than a sketch holds, a small one, guests and repeated uploads."""
    at = dt.datetime(2026, 1, 1)
    spans = {1: (0, 200_000), 2: (190_000, 330_000), 3: (0, 90_000), 4: (199_990, 200_010)}
    parts = [spark.range(low, high).select(F.lit(store).alias("store_id"), F.col("id").alias("card_id")) for store, (low, high) in spans.items()]
    visits = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).unionByName(
        parts[3].withColumn("card_id", F.lit(None).cast("long")))
    receipts = visits.select(F.monotonically_increasing_id().alias("receipt_id"), "store_id", "card_id", F.lit(at).alias("checkout_at"),
                             F.lit(at).alias("ingested_at"), F.lit("pos").alias("channel"), F.lit(1).alias("total_cents"),
                             F.array(F.lit("milk")).alias("items"))
    found = {(a, b): n for a, b, n in stores.shared_shoppers(receipts.unionByName(receipts.limit(1000))).collect()}
    assert set(found) == {(a, b) for a in spans for b in spans if a < b}
    for (a, b), n in found.items():
        cards = [set(range(*spans[s])) for s in (a, b)]
        exact = len(cards[0] & cards[1])
        assert n >= 0 and abs(n - exact) <= max(0.1 * exact, 0.005 * len(cards[0] | cards[1]))
