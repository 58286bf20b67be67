"""Friend communities: groups with more links inside than chance would give (modularity).

Members move to the neighbouring community that raises modularity most; when few still
move, each community becomes one node of a smaller graph and the moves start again there.
All members of a round decide at once, from the state before it. To keep neighbours from
swapping for ever, a hash picks the half that may move in each round. Gains are whole
numbers and ties go to the present, then to the smallest community, so a rerun gives
the same communities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.session import BROADCAST_MAX_ROWS, stored

# Every round is written and read again: joined size estimates that outlive a checkpoint
# would grow without end over the rounds.
TABLE = "communities"
MAX_LEVELS = 10
MAX_ROUNDS = 10
# A level ends when fewer than this share of its nodes moved in two rounds running.
STILL = 0.02
# Levels end when one adds less than this to the modularity, which is at most 1.
MIN_GAIN = 1e-4


def friendship_weights(adjacency: DataFrame) -> DataFrame:
    """``(node, other, weight)`` in both directions: 2 where both people list each other, else 1."""
    links = (adjacency.select(F.col("user_id").alias("node"), F.explode("friends").alias("other"))
             .where(F.col("node") != F.col("other")).distinct())
    both_ways = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return both_ways.groupBy("node", "other").agg(F.count(F.lit(1)).alias("weight"))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast when ``rows``, a bound of its row count, is small."""
    return F.broadcast(df) if rows <= BROADCAST_MAX_ROWS else df


def _choose(edges: DataFrame, nodes: DataFrame, n_nodes: int, total: int, turn: int) -> DataFrame:
    """One round: ``nodes(node, weight, community)`` with each node's choice, and where it was before.

    Joining a community adds (weight towards it) - (weight of the node) * (weight of the
    community without the node) / total to the modularity, up to a constant factor.
    """
    def whole(number: Column) -> Column:
        return number.cast("decimal(19,0)")

    present = nodes.select("node", F.col("weight").alias("own"), F.col("community").alias("before"))
    sizes = nodes.groupBy("community").agg(F.sum("weight").alias("size"))
    towards = (edges.join(_small(nodes.select(F.col("node").alias("other"), "community"), n_nodes), "other")
               .select("node", "community", "weight")
               .unionByName(nodes.select("node", "community", F.lit(0).cast("long").alias("weight")))
               .groupBy("node", "community").agg(F.sum("weight").alias("towards")))
    stays = F.col("community") == F.col("before")
    others = F.when(stays, F.col("size") - F.col("own")).otherwise(F.col("size"))
    gain = whole(F.col("towards")) * whole(F.lit(total)) - whole(F.col("own")) * whole(others)
    best = F.max_by("community", F.struct(gain, stays, -F.col("community")))
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return (towards.join(_small(sizes, n_nodes), "community").join(_small(present, n_nodes), "node")
            .groupBy("node", "own", "before").agg(best.alias("best"))
            .select("node", F.col("own").alias("weight"),
                    F.when(may_move, F.col("best")).otherwise(F.col("before")).alias("community"), "before"))


def _settle(edges: DataFrame, nodes: DataFrame, n_nodes: int, total: int) -> DataFrame:
    """Rounds of moves from single nodes until hardly any node moves."""
    placed = nodes.withColumn("community", F.col("node"))
    calm = 0
    for turn in range(MAX_ROUNDS):
        placed = stored(_choose(edges, placed, n_nodes, total, turn), TABLE)
        moved = placed.where(F.col("community") != F.col("before")).count()
        calm = calm + 1 if moved <= STILL * n_nodes else 0
        if calm == 2:
            break
    return placed.select("node", "weight", "community")


def modularity(edges: DataFrame, nodes: DataFrame, total: int) -> float:
    """Share of link weight inside communities, less what chance would put there."""
    sizes = nodes.groupBy("community").agg((F.sum("weight") / F.lit(total)).alias("share"))
    across = edges.agg(F.sum("weight")).first()[0] or 0
    return 1 - across / total - sizes.agg(F.sum(F.col("share") * F.col("share"))).first()[0]


def friend_communities(adjacency: DataFrame) -> DataFrame:
    """``(user_id, community_id, members)``: every owner and listed id in exactly one community.

    ``community_id`` is the smallest id in the community, ``members`` its size. Ids linked
    with nobody are alone. Repeated lines, repeated ids and their order change nothing.
    """
    edges = stored(friendship_weights(adjacency), TABLE)
    nodes = stored(edges.groupBy("node").agg(F.sum("weight").alias("weight")), TABLE)
    total = nodes.agg(F.sum("weight")).first()[0]
    everyone = adjacency.select("user_id").unionByName(adjacency.select(F.explode("friends").alias("user_id"))).distinct()
    found = nodes.select(F.col("node").alias("user_id"), "node")
    reached = -1.0
    for _ in range(MAX_LEVELS if total else 0):
        n_nodes = nodes.count()
        settled = _settle(edges, nodes, n_nodes, total)
        into = _small(settled.select("node", "community"), n_nodes)
        merged = stored(
            edges.join(into, "node").drop("node").withColumnRenamed("community", "node")
            .join(into.withColumnsRenamed({"node": "other", "community": "target"}), "other")
            .where(F.col("node") != F.col("target"))
            .groupBy("node", F.col("target").alias("other")).agg(F.sum("weight").alias("weight")), TABLE)
        quality = modularity(merged, settled, total)
        if quality < reached + MIN_GAIN:
            break
        reached = quality
        found = stored(found.join(into, "node").select("user_id", F.col("community").alias("node")), TABLE)
        edges, nodes = merged, stored(settled.groupBy(F.col("community").alias("node"))
                                      .agg(F.sum("weight").alias("weight")), TABLE)
    groups = found.groupBy("node").agg(F.min("user_id").alias("community_id"), F.count(F.lit(1)).alias("members"))
    return (everyone.join(found.join(groups, "node"), "user_id", "left")
            .select("user_id", F.coalesce("community_id", "user_id").alias("community_id"),
                    F.coalesce("members", F.lit(1)).alias("members")))
