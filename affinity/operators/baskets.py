"""Market-basket operators: A-Priori by occurrence, and rule ranking.

Input is a basket frame with an ``items array<string>`` column and, optionally,
grouping columns (``by``) such as a store or a month; every count is then kept
per group. Support counts occurrences, not baskets: ``a b b`` adds 2 to
``(a, b)`` and 1 to ``(b, b)``. Items are compared byte for byte and each basket
is sorted in code-point order, so itemsets are ascending tuples.

Level k is built from level k-1 on *positions* inside each basket: a k-tuple of
positions qualifies when each of its (k-1)-position sub-tuples is an occurrence
of a frequent (k-1)-itemset. Joins between levels are keyed on the basket and
positions, so a popular itemset never becomes a hot join key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.combinations import frequent_combinations
from affinity.session import checked_broadcast, small_enough_to_broadcast

DEFAULT_MIN_SUPPORT = 100
DEFAULT_TOP_N = 20


def _check(value: int, name: str) -> None:
    if value < 1:
        raise ValueError(f"{name} must be at least 1")


def _cols(by: Sequence[str]) -> list[str]:
    return list(by)


def with_basket_ids(baskets: DataFrame) -> DataFrame:
    """Give every basket row an id (unique, stable for a given input split)."""
    return baskets.withColumn("basket_id", F.monotonically_increasing_id())


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., item, support)``: occurrences of each item, repeats included."""
    return (baskets
            .select(*_cols(by), F.explode("items").alias("item"))
            .where(F.col("item").isNotNull())
            .groupBy(*_cols(by), "item")
            .agg(F.count(F.lit(1)).alias("support")))


def frequent_items(counts: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Items whose support reaches ``min_support`` (absolute, inclusive)."""
    _check(min_support, "min_support")
    return counts.where(F.col("support") >= min_support)


def frequent_item_baskets(baskets: DataFrame, items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per basket, its occurrences of frequent items sorted in code-point order.

    ``baskets`` must carry ``basket_id``. Occurrences are filtered by a semi join
    (broadcast when the frequent items are proven few) and regrouped by basket;
    baskets left with fewer than two items cannot hold a pair and are dropped.
    """
    keys = _cols(by) + ["item"]
    occurrences = (baskets
                   .select("basket_id", *_cols(by), F.explode("items").alias("item"))
                   .where(F.col("item").isNotNull()))
    kept = occurrences.join(checked_broadcast(items.select(*keys)), keys, "left_semi")
    return (kept.groupBy("basket_id", *_cols(by))
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .where(F.size("items") >= 2))


def pair_occurrences(item_baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every position pair i < j of each (sorted) basket.

    Output ``(basket_id, by..., pos array<int>, itemset array<string>)``. Only the
    pairs with i < j are generated: ``slice`` hands position i the items after it.
    """
    return (item_baskets
            .select("basket_id", *_cols(by), "items", F.posexplode("items").alias("i", "a"))
            .select("basket_id", *_cols(by), "i", "a",
                    F.posexplode(F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1))
                    .alias("d", "b"))
            .select("basket_id", *_cols(by),
                    F.array(F.col("i"), F.col("i") + F.col("d") + 1).alias("pos"),
                    F.array("a", "b").alias("itemset")))


def _without(arr: Column, index: int, length: int) -> Column:
    """``arr`` with its element at 0-based ``index`` removed."""
    return F.concat(F.slice(arr, 1, index), F.slice(arr, index + 2, length))


def extend_occurrences(occurrences: DataFrame, level: int, by: Sequence[str] = ()) -> DataFrame:
    """Candidate occurrences of size ``level`` from frequent ones of ``level - 1``.

    Two occurrences sharing their first ``level - 2`` positions in a basket are
    joined (classic prefix join, here on positions); the other ``level - 2``
    sub-tuples are then checked with semi joins. Every key holds the basket id,
    so work per key is bounded by the basket, never by an item's popularity.
    """
    k = level
    prev = occurrences.select("basket_id", *_cols(by), "pos", "itemset")
    left = prev.select("basket_id", *_cols(by), F.slice("pos", 1, k - 2).alias("prefix"),
                       "pos", "itemset")
    right = prev.select("basket_id", F.slice("pos", 1, k - 2).alias("prefix"),
                        F.element_at("pos", -1).alias("last_pos"),
                        F.element_at("itemset", -1).alias("last_item"))
    cand = (left.join(right, ["basket_id", "prefix"])
            .where(F.element_at("pos", -1) < F.col("last_pos"))
            .select("basket_id", *_cols(by),
                    F.concat("pos", F.array("last_pos")).alias("pos"),
                    F.concat("itemset", F.array("last_item")).alias("itemset")))
    subs = prev.select("basket_id", F.col("pos").alias("sub"))
    for t in range(k - 2):
        cand = (cand.withColumn("sub", _without(F.col("pos"), t, k))
                .join(subs, ["basket_id", "sub"], "left_semi")
                .drop("sub"))
    return cand


def count_itemsets(occurrences: DataFrame, min_support: int, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., itemset, support)`` for itemsets with at least ``min_support`` occurrences."""
    _check(min_support, "min_support")
    return (occurrences.groupBy(*_cols(by), "itemset")
            .agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_support))


def keep_frequent(occurrences: DataFrame, frequent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences whose itemset is frequent."""
    keys = _cols(by) + ["itemset"]
    return occurrences.join(checked_broadcast(frequent.select(*keys)), keys, "left_semi")


def _split_itemset(df: DataFrame, names: Sequence[str], by: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*_cols(by), *[F.col("itemset")[i].alias(n) for i, n in enumerate(names)], *keep)


# ---------------------------------------------------------------------------
# Pair and triple operators, in the shape of the basket job's three passes.
# ---------------------------------------------------------------------------

def candidate_pairs(item_baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., item_a, item_b)`` for each position pair of frequent items."""
    return _split_itemset(pair_occurrences(item_baskets, by), ["item_a", "item_b"], by)


def frequent_pairs(item_baskets: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                   by: Sequence[str] = ()) -> DataFrame:
    """``(by..., item_a, item_b, support)`` for pairs at or above ``min_support``."""
    _check(min_support, "min_support")
    counted = frequent_combinations(item_baskets, [2], min_support, by)
    return _split_itemset(counted, ["item_a", "item_b"], by, ["support"])


def _pairs_as_itemsets(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    return pairs.select(*_cols(by), F.array("item_a", "item_b").alias("itemset"), "support")


def _triples_in_row(item_baskets: DataFrame, pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Triples generated inside each basket row, checked against broadcast pairs.

    Each frequent position pair (i, j) is extended by every k > j of the same
    row, and the sub-pairs (j, k) and (i, k) are probed in the broadcast pair
    table: no shuffle at all. Only used when the frequent pairs are few.
    """
    keys = _cols(by)
    ab = F.broadcast(pairs.select(*keys, F.col("item_a").alias("a"), F.col("item_b").alias("b")))
    bc = F.broadcast(pairs.select(*keys, F.col("item_a").alias("b"), F.col("item_b").alias("c")))
    ac = F.broadcast(pairs.select(*keys, F.col("item_a").alias("a"), F.col("item_b").alias("c")))

    def after(p: str) -> Column:
        return F.slice("items", F.col(p) + 2, F.size("items") - F.col(p) - 1)

    first = (item_baskets
             .select("basket_id", *keys, "items", F.posexplode("items").alias("i", "a"))
             .select("basket_id", *keys, "items", "i", "a", F.posexplode(after("i")).alias("d", "b"))
             .withColumn("j", F.col("i") + F.col("d") + 1)
             .join(ab, keys + ["a", "b"], "left_semi"))
    third = (first.select("basket_id", *keys, "i", "j", "a", "b", F.posexplode(after("j")).alias("e", "c"))
             .join(bc, keys + ["b", "c"], "left_semi")
             .join(ac, keys + ["a", "c"], "left_semi"))
    return third.select("basket_id", *keys,
                        F.array("i", "j", F.col("j") + F.col("e") + 1).alias("pos"),
                        F.array("a", "b", "c").alias("itemset"))


def triple_candidates(item_baskets: DataFrame, pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Position triples whose three sub-pairs are frequent, as occurrences.

    With a proven-small pair table the triples are built in-row against the
    broadcast pairs; otherwise frequent pair occurrences are joined on
    (basket, positions), which never makes a popular pair a hot key.
    """
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    if small_enough_to_broadcast(pairs):
        return _triples_in_row(item_baskets, pairs, by)
    occ2 = keep_frequent(pair_occurrences(item_baskets, by), _pairs_as_itemsets(pairs, by), by)
    return extend_occurrences(occ2, 3, by)


def candidate_triples(item_baskets: DataFrame, pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., item_a, item_b, item_c)`` per qualifying position triple."""
    return _split_itemset(triple_candidates(item_baskets, pairs, by), ["item_a", "item_b", "item_c"], by)


def frequent_triples(item_baskets: DataFrame, pairs: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                     by: Sequence[str] = ()) -> DataFrame:
    """``(by..., item_a, item_b, item_c, support)`` at or above ``min_support``, all three sub-pairs being in ``pairs``.

    All occurrences of a triple have the same sub-pairs, so these are looked up
    once per frequent triple and not at each occurrence.
    """
    _check(min_support, "min_support")
    return _with_known_pairs(frequent_combinations(item_baskets, [3], min_support, by), pairs, by)


def frequent_pairs_and_triples(item_baskets: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT,
                               by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """What ``frequent_pairs`` and ``frequent_triples`` give, from baskets that are dealt out once for both."""
    _check(min_support, "min_support")
    counted = frequent_combinations(item_baskets, [2, 3], min_support, by).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = _split_itemset(counted.where(F.size("itemset") == 2), ["item_a", "item_b"], by, ["support"])
    return pairs, _with_known_pairs(counted.where(F.size("itemset") == 3), pairs, by)


def _with_known_pairs(counted: DataFrame, pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., item_a, item_b, item_c, support)`` of the triples whose three sub-pairs are in ``pairs``."""
    names = ["item_a", "item_b", "item_c"]
    triples = _split_itemset(counted, names, by, ["support"])
    known = checked_broadcast(pairs.select(*_cols(by), "item_a", "item_b"))
    for first, second in (("item_a", "item_b"), ("item_b", "item_c"), ("item_a", "item_c")):
        triples = triples.join(known.select(*_cols(by), F.col("item_a").alias(first), F.col("item_b").alias(second)),
                               [*_cols(by), first, second], "left_semi")
    return triples.select(*_cols(by), *names, "support")


# ---------------------------------------------------------------------------
# Rules.
# ---------------------------------------------------------------------------

RULE_COLUMNS = ["rule", "antecedent", "consequent", "support", "confidence"]


def pair_rule_text(antecedent: Column, consequent: Column) -> Column:
    """``"a -> b"``: spaces around the arrow."""
    return F.concat(antecedent, F.lit(" -> "), consequent)


def triple_rule_text(first: Column, second: Column, consequent: Column) -> Column:
    """``"(a,b)->c"``: parentheses, comma, arrow, no spaces."""
    return F.concat(F.lit("("), first, F.lit(","), second, F.lit(")->"), consequent)


def set_rule_text(antecedent: Column, consequent: Column) -> Column:
    """Rule text for any size: pairs as ``x -> z``, larger as ``(x,y,...)->z``."""
    return F.when(F.size(antecedent) == 1, pair_rule_text(antecedent[0], consequent)).otherwise(
        F.concat(F.lit("("), F.array_join(antecedent, ","), F.lit(")->"), consequent))


def pair_rules(pairs: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both one-item rules of every pair: confidence = pair support / antecedent support.

    A pair ``(x, x)`` gives one rule. ``counts`` holds the item supports (the
    frequent items suffice, as every paired item is frequent).
    """
    sides = F.array_distinct(F.array(
        F.struct(F.col("item_a").alias("ante"), F.col("item_b").alias("cons")),
        F.struct(F.col("item_b").alias("ante"), F.col("item_a").alias("cons"))))
    keyed = pairs.select(*_cols(by), "support", F.inline(sides))
    ante = counts.select(*_cols(by), F.col("item").alias("ante"), F.col("support").alias("ante_support"))
    return (keyed.join(ante, _cols(by) + ["ante"])
            .select(*_cols(by),
                    pair_rule_text(F.col("ante"), F.col("cons")).alias("rule"),
                    F.array("ante").alias("antecedent"),
                    F.col("cons").alias("consequent"),
                    "support",
                    (F.col("support") / F.col("ante_support")).alias("confidence")))


def _collapse_rule_text(rules: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per rule text (texts can coincide when items hold commas).

    The row with the highest confidence, then support, then antecedent, wins.
    """
    best = F.max(F.struct("confidence", "support", "antecedent", "consequent")).alias("best")
    return (rules.groupBy(*_cols(by), "rule").agg(best)
            .select(*_cols(by), "rule", "best.antecedent", "best.consequent", "best.support", "best.confidence"))


def triple_rules(triples: DataFrame, pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(a,b)->c``, ``(a,c)->b`` and ``(b,c)->a`` per triple.

    Confidence = triple support / antecedent pair support. Equal rule texts
    collapse, so ``(a, b, b)`` gives ``(a,b)->b`` and ``(b,b)->a`` once each.
    """
    specs = F.array_distinct(F.array(
        F.struct(F.col("item_a").alias("x"), F.col("item_b").alias("y"), F.col("item_c").alias("z")),
        F.struct(F.col("item_a").alias("x"), F.col("item_c").alias("y"), F.col("item_b").alias("z")),
        F.struct(F.col("item_b").alias("x"), F.col("item_c").alias("y"), F.col("item_a").alias("z"))))
    keyed = triples.select(*_cols(by), "support", F.inline(specs))
    ante = pairs.select(*_cols(by), F.col("item_a").alias("x"), F.col("item_b").alias("y"),
                        F.col("support").alias("ante_support"))
    rules = (keyed.join(ante, _cols(by) + ["x", "y"])
             .select(*_cols(by),
                     triple_rule_text(F.col("x"), F.col("y"), F.col("z")).alias("rule"),
                     F.array("x", "y").alias("antecedent"),
                     F.col("z").alias("consequent"),
                     "support",
                     (F.col("support") / F.col("ante_support")).alias("confidence")))
    return _collapse_rule_text(rules, by)


def top_rules(rules: DataFrame, n: int = DEFAULT_TOP_N, by: Sequence[str] = ()) -> DataFrame:
    """Best ``n`` rules (per group): confidence descending, then rule text ascending.

    Without groups this is a bounded top-n (``TakeOrderedAndProject``) and only
    the n kept rows are numbered; with groups a window group limit keeps at most
    n rows per group on each side of the shuffle.
    """
    _check(n, "n")
    order = [F.desc("confidence"), F.asc("rule")]
    cols = _cols(by) + RULE_COLUMNS
    if by:
        w = Window.partitionBy(*_cols(by)).orderBy(*order)
        return (rules.select(*cols).withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("bigint")))
    kept = rules.select(*cols).orderBy(*order).limit(n)
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_pair_rules(rules: DataFrame, n: int = DEFAULT_TOP_N, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` most confident pair rules (ties by rule text)."""
    return top_rules(rules, n, by)


def top_triple_rules(rules: DataFrame, n: int = DEFAULT_TOP_N, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` most confident triple rules (ties by rule text)."""
    return top_rules(rules, n, by)


# ---------------------------------------------------------------------------
# The whole basket job.
# ---------------------------------------------------------------------------

@dataclass
class MinedRules:
    """Results of :func:`mine_rules`; call :meth:`unpersist` when done."""

    item_counts: DataFrame
    frequent_items: DataFrame
    frequent_pairs: DataFrame
    frequent_triples: DataFrame
    pair_rules: DataFrame
    triple_rules: DataFrame
    top_pair_rules: DataFrame
    top_triple_rules: DataFrame
    _cached: tuple[DataFrame, ...] = ()

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()


def mine_rules(baskets: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT, n: int = DEFAULT_TOP_N,
               by: Sequence[str] = ()) -> MinedRules:
    """Three-level A-Priori with rule ranking, sharing intermediate results.

    The item counts, the frequent-item baskets and the frequent pairs are each
    used by several later steps, so they are persisted (memory, spilling to
    disk); everything else stays one lazy plan.
    """
    _check(min_support, "min_support")
    _check(n, "n")
    level = StorageLevel.MEMORY_AND_DISK
    counts = item_counts(baskets, by).persist(level)
    items = frequent_items(counts, min_support).persist(level)
    item_baskets = frequent_item_baskets(with_basket_ids(baskets), items, by).persist(level)
    pairs, triples = (found.persist(level) for found in frequent_pairs_and_triples(item_baskets, min_support, by))
    p_rules = pair_rules(pairs, items, by)
    t_rules = triple_rules(triples, pairs, by)
    top_pairs = top_pair_rules(p_rules, n, by).persist(level)
    top_triples = top_triple_rules(t_rules, n, by).persist(level)
    return MinedRules(counts, items, pairs, triples, p_rules, t_rules, top_pairs, top_triples,
                      (counts, items, item_baskets, pairs, triples, top_pairs, top_triples))
