"""Sales by store: item support over all combinations of its dimensions, and shoppers that stores share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.receipts import first_arrivals
from affinity.session import checked_broadcast, stored

DAY = 86_400_000_000
# Log2 of the card hashes a sketch keeps, 8 bytes each. Up to so many cards it is exact.
SKETCH_SIZE = 16
# Sketches of more stores than this, of up to 512 KB each, are not broadcast.
BROADCAST_STORES = 500


def utc_month(at: Column) -> Column:
    """Calendar month in UTC as ``YYYY-MM``, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_micros(at) / DAY).cast("int")), "yyyy-MM")


def support_cube(receipts: DataFrame, products: DataFrame, min_support: int) -> DataFrame:
    """``(store_id, month, department, category, support, receipts)`` of every cell reaching ``min_support``.

    A cell fixes any of the four; null stands for all values. A receipt can lie in several
    categories but has one store and one month. So receipts are counted once for each choice of
    product columns, while stores and months are totals of these counts: nothing is
    counted distinctly, and rows are multiplied only after they have been added up.
    """
    catalogue = checked_broadcast(products.select("item", "department", "category"))
    lines = (first_arrivals(receipts).select("receipt_id", "store_id", utc_month(F.col("checkout_at")).alias("month"),
                                             F.explode("items").alias("item"))
             .join(catalogue, "item").groupBy("receipt_id", "store_id", "month", "department", "category")
             .agg(F.count(F.lit(1)).alias("n")))
    by_product = None
    for fixed in (["department", "category"], ["department"], ["category"], []):
        per_receipt = lines.groupBy("receipt_id", "store_id", "month", *fixed).agg(F.sum("n").alias("n"))
        cells = per_receipt.groupBy("store_id", "month", *fixed).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"))
        cells = cells.withColumns({c: F.lit(None).cast("string") for c in ("department", "category") if c not in fixed}
                                  | {"choice": F.lit(len(fixed) * 2 + ("category" in fixed))})
        by_product = cells if by_product is None else by_product.unionByName(cells)
    totals = (by_product.groupingSets([["store_id", "month", "department", "category", "choice"],
                                       ["store_id", "department", "category", "choice"],
                                       ["month", "department", "category", "choice"], ["department", "category", "choice"]],
                                      "store_id", "month", "department", "category", "choice")
              .agg(F.sum("n").alias("support"), F.sum("k").alias("receipts")))
    return totals.where(F.col("support") >= min_support).drop("choice")


def shared_shoppers(receipts: DataFrame) -> DataFrame:
    """``(store_a, store_b, shared_estimate)``: card holders that both stores have seen, for every two stores.

    Each store's cards are kept as a sketch of the smallest hashes; two sketches are
    intersected without looking at receipts again. Estimates are exact while both stores
    together have at most 65,536 cards.
    """
    cards = first_arrivals(receipts).where(F.col("card_id").isNotNull())
    stores = stored(cards.groupBy("store_id").agg(F.theta_sketch_agg("card_id", F.lit(SKETCH_SIZE)).alias("cards")), "store-cards")
    first = stores.repartition("store_id").select(F.col("store_id").alias("store_a"), F.col("cards").alias("cards_a"))
    second = stores.select(F.col("store_id").alias("store_b"), F.col("cards").alias("cards_b"))
    if stores.count() <= BROADCAST_STORES:
        second = F.broadcast(second)
    shared = F.theta_sketch_estimate(F.theta_intersection("cards_a", "cards_b"))
    return (first.join(second, F.col("store_a") < F.col("store_b"))
            .select("store_a", "store_b", shared.cast("double").alias("shared_estimate")))
