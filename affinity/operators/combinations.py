"""Counting the combinations of items that baskets hold, without a row per combination.

Items are numbered from the rarest to the most frequent. Each place of a basket
sends the items after it to the task that counts for the item in that place, so
what is shuffled grows with the pairs of places, four bytes each, and an item
that is in most baskets has few items after it. Pairs and triples are counted by
occurrence; sets of any size are found by intersecting the baskets of their items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.ordering import with_positions
from affinity.session import checked_broadcast

# Pairs held before they are counted: 32 MB.
HELD = 4_000_000
# Sets of items that are handed on at once.
SETS = 50_000


def later_pairs(values: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Every pair of a value and a later one of its row, as one number each; value i lies in the row that ends at ``ends[i]``."""
    at = np.arange(len(values))
    step = 1
    while len(at := at[at + step < ends[at]]):
        yield values[at] << 32 | values[at + step]
        step += 1


class Tally:
    """How often each number was added. Holds the different numbers and at most about ``HELD`` uncounted ones."""

    def __init__(self) -> None:
        self.held: list[np.ndarray] = []
        self.n_held = 0
        self.counted = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    def add(self, numbers: np.ndarray) -> None:
        self.held.append(numbers)
        self.n_held += len(numbers)
        if self.n_held >= HELD:
            self._count()
            if sum(len(n) for n, _ in self.counted[1:]) > len(self.counted[0][0]):
                self._merge()

    def _count(self) -> None:
        if self.held:
            self.counted.append(np.unique(np.concatenate(self.held), return_counts=True))
            self.held, self.n_held = [], 0

    def _merge(self) -> None:
        if len(self.counted) > 2 or len(self.counted[0][0]):
            numbers, counts = (np.concatenate(c) for c in zip(*self.counted))
            order = np.argsort(numbers)
            numbers = numbers[order]
            starts = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
            self.counted = [(numbers[starts], np.add.reduceat(counts[order], starts))]
        else:
            self.counted = self.counted[-1:]

    def at_least(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        self._count()
        self._merge()
        numbers, counts = self.counted[0]
        return numbers[counts >= n], counts[counts >= n]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first item, later items of all rows, their number per row) of each run of rows that have the same first item."""
    for batch in batches:
        firsts, later = batch.column("first").to_numpy(), batch.column("later")
        lengths = later.value_lengths().to_numpy()
        values, stops = later.flatten().to_numpy(), np.cumsum(lengths)
        cuts = [0, *(np.flatnonzero(firsts[1:] != firsts[:-1]) + 1), len(firsts)] if len(firsts) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(firsts[a]), values[stops[a] - lengths[a]:stops[b - 1]], lengths[a:b]


def _counter(sizes: Sequence[int], min_support: int):
    def frequent(first: int, size: int, tally: Tally) -> pa.RecordBatch:
        numbers, counts = tally.at_least(min_support)
        ids = [np.full(len(numbers), first), *([numbers] if size == 2 else [numbers >> 32, numbers & 0xFFFFFFFF])]
        columns = [pa.array(i, pa.int64()) for i in ids] + [pa.nulls(len(numbers), pa.int64())] * (3 - size)
        return pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=["id0", "id1", "id2", "support"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts the rows of one first item after another, as they come sorted."""
        for first, runs in groupby(_runs(batches), key=lambda run: run[0]):
            tallies = {size: Tally() for size in sizes}
            for _, values, lengths in runs:
                own = values.astype(np.int64)
                for size, tally in tallies.items():
                    for numbers in [own] if size == 2 else later_pairs(own, np.repeat(np.cumsum(lengths), lengths)):
                        tally.add(numbers)
            for size, tally in tallies.items():
                yield frequent(first, size, tally)

    return count


def basket_bits(runs: Iterator[tuple[np.ndarray, np.ndarray]], min_support: int) -> tuple[np.ndarray, np.ndarray]:
    """Items that ``min_support`` rows hold, and per item one bit for each row; ``runs`` has the items of all rows and their number per row."""
    parts = []
    for values, lengths in runs:
        items, place = np.unique(values, return_inverse=True)
        held = np.zeros((len(items), -(-len(lengths) // 64) * 64), bool)
        held[place, np.repeat(np.arange(len(lengths)), lengths)] = True
        parts.append((items, np.packbits(held, axis=1).view(np.uint64)))
    items, place = np.unique(np.concatenate([part for part, _ in parts]), return_inverse=True)
    support = np.bincount(place, np.concatenate([np.bitwise_count(bits).sum(1) for _, bits in parts]))
    items = items[support >= min_support]
    joined = np.zeros((len(items), sum(bits.shape[1] for _, bits in parts)), np.uint64)
    end = 0
    for part, bits in parts:
        start, end = end, end + bits.shape[1]
        often = np.isin(part, items)
        joined[np.searchsorted(items, part[often]), start:end] = bits[often]
    return items, joined


def longer_sets(held: list[int], items: np.ndarray, bits: np.ndarray, min_support: int,
                most: float) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """(items in common, last items, supports) of all frequent sets that have ``held``, two or more of ``items`` and at most ``most`` items.

    ``bits`` tells the rows with ``held`` and each item. Only words with a bit of the
    next item are looked at further, so rare sets cost little however many rows there are.
    """
    if len(held) + 2 > most:
        return
    for i in range(len(items) - 1):
        words = np.flatnonzero(bits[i])
        both = bits[i + 1:, words] & bits[i, words]
        support = np.bitwise_count(both).sum(1, dtype=np.int64)
        often = support >= min_support
        if often.any():
            common, last = [*held, int(items[i])], items[i + 1:][often]
            yield common, last, support[often]
            yield from longer_sets(common, last, both[often], min_support, most)


def _set_finder(min_support: int, most: float):
    def packed(found: list[tuple[list[int], np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = [[*common, item] for common, last, _ in found for item in last.tolist()]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(np.concatenate([f[2] for f in found]), pa.int64())],
                                          names=["ids", "support"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds the sets of one first item after another, as they come sorted."""
        found, n_found = [], 0
        for first, runs in groupby(_runs(batches), key=lambda run: run[0]):
            items, bits = basket_bits((run[1:] for run in runs), min_support)
            if not len(items):
                continue
            pairs = [first], items, np.bitwise_count(bits).sum(1, dtype=np.int64)
            for sets in chain([pairs], longer_sets([first], items, bits, min_support, most)):
                found.append(sets)
                n_found += len(sets[1])
                if n_found >= SETS:
                    yield packed(found)
                    found, n_found = [], 0
        if found:
            yield packed(found)

    return find


def _by_first_item(item_baskets: DataFrame, least: int, by: Sequence[str], work: Callable, schema: str) -> tuple[DataFrame, DataFrame]:
    """What ``work`` makes of the rows ``(first, later)`` of numbered items, ``least`` later ones or more, and the numbers ``(by..., item, id)``."""
    item_baskets = item_baskets.persist(StorageLevel.MEMORY_AND_DISK)
    places = item_baskets.select("basket_id", *by, F.explode("items").alias("item"))
    counts = places.groupBy(*by, "item").agg(F.count(F.lit(1)).alias("n"))
    ids = checked_broadcast(with_positions(counts, ["n", *by, "item"], "id").select(*by, "item", F.col("id").cast("int").alias("id")))
    numbered = (places.join(ids, [*by, "item"]).groupBy("basket_id", *by)
                .agg(F.array_sort(F.collect_list("id")).alias("ids")))
    later = (numbered.select("ids", F.posexplode("ids").alias("place", "first"))
             .select("first", F.slice("ids", F.col("place") + 2, F.size("ids")).alias("later"))
             .where(F.size("later") >= least))
    tasks = int(item_baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return later.repartition(tasks, "first").sortWithinPartitions("first").mapInArrow(work, schema), ids


def frequent_combinations(item_baskets: DataFrame, sizes: Sequence[int], min_support: int, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., itemset, support)`` of all combinations of 2 places, 3 places or both, with at least ``min_support`` occurrences."""
    found, ids = _by_first_item(item_baskets, min(sizes) - 1, by, _counter(sizes, min_support),
                                "id0 long, id1 long, id2 long, support long")
    for i in range(max(sizes)):
        names = ids.select(*(by if i == 0 else ()), F.col("id").cast("long").alias(f"id{i}"), F.col("item").alias(f"item{i}"))
        found = found.join(names, f"id{i}", "inner" if i < min(sizes) else "left")
    items = F.array_compact(F.array(*(f"item{i}" for i in range(max(sizes)))))
    return found.select(*by, F.array_sort(items).alias("itemset"), "support")


def frequent_sets(item_baskets: DataFrame, min_support: int, max_size: int | None = None) -> DataFrame:
    """``(itemset, support)`` of all sets of two or more items that ``min_support`` baskets hold; no basket may repeat an item.

    One task finds all sets with the same rarest item. A table of bits takes at most one bit
    for each place of all baskets, as an item has no more rows than any that comes after it.
    """
    found, ids = _by_first_item(item_baskets, 1, (), _set_finder(min_support, max_size or np.inf), "ids array<int>, support long")
    # Numbers run from 1 without a gap, so an item is found by its place.
    names = ids.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "item"))), lambda known: known["item"]).alias("names"))
    named = F.transform("ids", lambda i: F.element_at("names", i))
    return found.crossJoin(F.broadcast(names)).select(F.array_sort(named).alias("itemset"), "support")
