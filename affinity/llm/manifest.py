"""A Merkle manifest of a data set: one root digest, and for every row a proof that leads to it.

Rows are leaves of one tree per group, and the groups' roots are the leaves of a last tree.
Proofs come from pointer jumping: every inner node starts with the digests beside it and a
pointer to its parent; joining the nodes with themselves appends the segment of the node
pointed at and takes over its pointer, so distances double until all pointers have
reached the root. Leaves take the finished path of their parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.ordering import with_positions
from affinity.session import checked_broadcast, stored

FANOUT = 8
# Levels of the tree over the groups are numbered from here.
TOP = 100
# Paths are a few kilobytes long: more nodes than this are not broadcast.
BROADCAST_PATHS = 10_000


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that no two rows read alike; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def fold(path: Column, leaf: Column) -> Column:
    """The root that a leaf digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def _beside(children: str) -> Column:
    """The digests left and right of the child at ``place``, as one step of a path."""
    digests = F.transform(children, lambda c: c["digest"])
    left = F.array_join(F.slice(digests, 1, F.col("place")), "")
    right = F.array_join(F.slice(digests, F.col("place") + 2, FANOUT), "")
    return F.array(F.struct(left.alias("before"), right.alias("after")))


def _parents(nodes: DataFrame, level: int, height: int, *carried: str) -> DataFrame:
    """One node per ``FANOUT`` consecutive nodes ``(tree, size, place, level, first, digest)`` of a tree.

    ``size`` is the number of nodes of the tree at this height; ``(level, first)`` names a node.
    """
    child = F.struct("place", "digest", "level", "first", *carried)
    in_place = F.array_sort(F.collect_list(child), lambda a, b: (a["place"] - b["place"]).cast("int"))
    return (nodes.where(F.col("size") > 1).groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("at"))
            .agg(in_place.alias("children"))
            .select("tree", F.ceil(F.col("size") / FANOUT).alias("size"), F.col("at").alias("place"),
                    F.lit(level).alias("level"), (F.col("tree") + F.col("at") * FANOUT ** height).alias("first"),
                    F.sha2(F.array_join(F.transform("children", lambda c: c["digest"]), ""), 256).alias("digest"), "children"))


def _grow(nodes: DataFrame, largest: int, level: int, height: int) -> tuple[DataFrame, list[DataFrame]]:
    """The trees' root nodes, and the links from children to parents level by level."""
    columns = ["tree", "size", "place", "level", "first", "digest"]
    roots, links = nodes.where(F.col("size") == 1).select(columns), []
    while largest > 1:
        level, height, largest = level + 1, height + 1, -(-largest // FANOUT)
        nodes = stored(_parents(nodes, level, height), "manifest-level")
        links.append(nodes.select(F.col("level").alias("up_level"), F.col("first").alias("up_first"), "children",
                                  F.posexplode("children").alias("place", "child"))
                     .select("child.level", "child.first", "up_level", "up_first", _beside("children").alias("path")))
        roots = roots.unionByName(nodes.where(F.col("size") == 1).select(columns))
    return roots, links


def _paths(links: DataFrame, root: tuple[int, int]) -> DataFrame:
    """``(level, first, path)``: links whose pointers have been doubled up to the root."""
    def settle(df: DataFrame) -> DataFrame:
        at_root = (F.col("up_level") == root[0]) & (F.col("up_first") == root[1])
        return stored(df.withColumn("up_level", F.when(~at_root, F.col("up_level"))), "manifest-paths")

    links = settle(links)
    while not links.where("up_level is not null").isEmpty():
        ahead = links.select(F.col("level").alias("up_level"), F.col("first").alias("up_first"),
                             F.col("path").alias("further"), F.col("up_level").alias("next_level"),
                             F.col("up_first").alias("next_first"))
        if links.count() <= BROADCAST_PATHS:
            ahead = F.broadcast(ahead)
        jumped = (links.where("up_level is not null").join(ahead, ["up_level", "up_first"])
                  .select("level", "first", F.col("next_level").alias("up_level"), F.col("next_first").alias("up_first"),
                          F.concat("path", "further").alias("path")))
        links = settle(links.where("up_level is null").unionByName(jumped))
    return links.select("level", "first", "path")


def prove(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the siblings from the leaf up to the root.

    ``leaf`` names the column with each row's digest, ``group`` the one whose values have a tree
    each (null comes first), ``order`` the one that orders the leaves of a tree; rows equal
    in it are ordered by their digest. Every ``FANOUT`` consecutive nodes have a parent, the
    last ones of a level maybe fewer; a single leaf is its tree's root. An empty table gives an empty result.
    """
    kept = stored(rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                              F.col(leaf).alias("digest")), "manifest-leaves")
    placed = with_positions(kept, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), "digest"])
    trees = placed.groupBy("group").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    trees = checked_broadcast(trees.withColumnRenamed("group", "of_group"))
    leaves = (placed.join(trees, F.col("group").eqNullSafe(F.col("of_group")))
              .select("tree", "size", (F.col("position") - F.col("tree")).alias("place"), F.lit(0).alias("level"),
                      F.col("position").alias("first"), "digest", "row"))
    largest = trees.agg(F.max("size")).first()[0] or 0
    families = stored(_parents(leaves, 1, 1, "row"), "manifest-families")
    single = leaves.where(F.col("size") == 1)
    lowest = families.drop("children").unionByName(single.drop("row"))
    roots, links = _grow(lowest, -(-largest // FANOUT), 1, 1)

    roots = stored(roots, "manifest-subroots")
    n_trees = roots.count()
    subroots = with_positions(roots.select("tree", "level", "first", "digest"), ["tree"]).select(
        F.lit(1).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("size"), (F.col("position") - 1).alias("place"),
        "level", "first", "digest")
    top, top_links = _grow(subroots, n_trees, TOP, 0)
    root = top.first()
    if root is None:
        return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in ("subroot", "root")],
                           F.lit(None).cast("array<struct<before:string,after:string>>").alias("path"))
    all_links = links + top_links
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    members = (families.select("tree", "level", "first", "children", F.posexplode("children").alias("place", "child"))
               .select("tree", "level", "first", "child.row", _beside("children").alias("own"))
               .unionByName(single.select("tree", "level", "first", "row", nothing.alias("own"))))
    if all_links:
        union = all_links[0]
        for more in all_links[1:]:
            union = union.unionByName(more)
        members = members.join(_paths(union, (root["level"], root["first"])), ["level", "first"], "left")
    else:
        members = members.withColumn("path", nothing)
    return (members.join(checked_broadcast(roots.select("tree", F.col("digest").alias("subroot"))), "tree")
            .select("row.*", "subroot", F.lit(root["digest"]).alias("root"),
                    F.concat("own", F.coalesce("path", nothing)).alias("path")))
