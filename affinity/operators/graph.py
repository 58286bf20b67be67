"""Friend-graph operators: two-hop counting, link bars and per-user top-k.

Input is an adjacency frame ``(user_id bigint, friends array<bigint>)`` with one
row per friend-list line. ``mutual_friends(u, c)`` counts the placings of ``u``
and ``c`` at different positions of one list (positions, not values, so repeats
count), and ``c`` is barred for ``u`` exactly when some row owned by ``c`` lists
``u``. Links are never made symmetric.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import checked_broadcast

DEFAULT_K = 10

# A list of d ids is cut into about sqrt(d)/8 blocks per side, so a block pair
# yields ~(8 sqrt d)^2 = 64 d pairs and the d^2 pairs of a hub list spread over
# ~d/64 tasks. Lists up to 64 ids stay in one block.
def _blocks_per_side() -> Column:
    return F.greatest(F.lit(1), F.ceil(F.sqrt(F.size("friends")) / 8)).cast("int")


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")


def known_links(adjacency: DataFrame) -> DataFrame:
    """``(user_id = listed friend, candidate_id = owner)``, one row per pair."""
    return (adjacency
            .select(F.explode("friends").alias("user_id"), F.col("user_id").alias("candidate_id"))
            .distinct())


def _expansion_partitions(adjacency: DataFrame) -> int:
    return int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _spread_blocks(adjacency: DataFrame, min_size: int) -> DataFrame:
    """Block pairs of every list, hash-spread over a fixed number of tasks.

    A list of d ids is cut into nb ~ sqrt(d)/8 blocks; each of the nb^2 block
    pairs becomes one row ``(owner, left, right, diagonal)``. The repartition has
    an explicit partition count, so adaptive execution does not merge the
    (small) block rows back into a few tasks before they expand.
    """
    nb = _blocks_per_side()
    block_len = F.ceil(F.size("friends") / nb).cast("int")
    blocks = (adjacency
              .where(F.size("friends") >= min_size)
              .select("user_id", "friends", nb.alias("nb"), block_len.alias("bl"),
                      F.xxhash64("user_id", "friends").alias("row_hash"))
              .withColumn("bi", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
              .withColumn("bj", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
              .select(F.col("user_id").alias("owner"),
                      F.slice("friends", F.col("bi") * F.col("bl") + 1, F.col("bl")).alias("left"),
                      F.slice("friends", F.col("bj") * F.col("bl") + 1, F.col("bl")).alias("right"),
                      (F.col("bi") == F.col("bj")).alias("diagonal"),
                      F.xxhash64("row_hash", "bi", "bj").alias("spread")))
    return blocks.repartition(_expansion_partitions(adjacency), "spread").drop("spread")


def two_hop_pairs(adjacency: DataFrame) -> DataFrame:
    """Every ordered pair of different positions within one friend list.

    A list of d ids gives exactly d(d-1) rows ``(user_id = friends[i],
    candidate_id = friends[j])``; repeats are the result. Long lists are cut into
    blocks and the block pairs are spread over tasks before expansion, so one
    hub list never expands inside a single task.
    """
    return (_spread_blocks(adjacency, 2)
            .select("right", "diagonal", F.posexplode("left").alias("i", "user_id"))
            .select("i", "user_id", "diagonal", F.posexplode("right").alias("j", "candidate_id"))
            .where(~F.col("diagonal") | (F.col("i") != F.col("j")))
            .select("user_id", "candidate_id"))


def pair_link_counts(adjacency: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, candidate_id, mutual_friends, linked)`` from a single scan.

    One generator emits both the two-hop pairs (weight 1) and the links
    ``(listed friend, owner)`` (weight 0, flagged): every diagonal block pair
    appends its owner to the right-hand block, so each listed position meets
    the owner exactly once. One aggregation keyed by the pair, partial on the
    map side, then gives the shared-friend count and whether the pair is
    barred, with no second scan and no separate anti join. ``users`` (distinct
    ``user_id``) restricts the listed ids before they are paired.
    """
    blocks = _spread_blocks(adjacency, 1)
    right = F.when(F.col("diagonal"), F.concat("right", F.array("owner"))).otherwise(F.col("right"))
    listed = blocks.select(right.alias("right"), F.size("right").alias("n_right"), "diagonal",
                           F.posexplode("left").alias("i", "user_id"))
    if users is not None:
        listed = listed.join(checked_broadcast(users), "user_id", "left_semi")
    rows = (listed
            .select("i", "user_id", "diagonal", "n_right", F.posexplode("right").alias("j", "candidate_id")))
    link = F.col("diagonal") & (F.col("j") == F.col("n_right"))
    kept = (rows.where(link | ~F.col("diagonal") | (F.col("i") != F.col("j")))
            .select("user_id", "candidate_id", link.alias("link")))
    return (kept.groupBy("user_id", "candidate_id")
            .agg(F.sum(F.when(F.col("link"), 0).otherwise(1)).cast("bigint").alias("mutual_friends"),
                 F.max("link").alias("linked")))


def mutual_friend_counts(adjacency: DataFrame) -> DataFrame:
    """``(user_id, candidate_id, mutual_friends)`` for every pair seen in a list.

    A grouped count with a map-side partial aggregate; keyed on the pair, so a
    member placed in very many lists still spreads over all reducers.
    """
    return (two_hop_pairs(adjacency)
            .groupBy("user_id", "candidate_id")
            .agg(F.count(F.lit(1)).alias("mutual_friends")))


def friend_candidates(adjacency: DataFrame) -> DataFrame:
    """Mutual-friend counts of the pairs that are not already linked."""
    return (pair_link_counts(adjacency)
            .where((F.col("mutual_friends") > 0) & ~F.col("linked"))
            .select("user_id", "candidate_id", "mutual_friends"))


def top_by_user(rows: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows per ``user_id`` in ``order``, with a bigint ``rank``.

    ``row_number() <= k`` is planned as a window group limit on both sides of
    the shuffle, so at most k rows per user and map task are moved even for a
    user with millions of candidates.
    """
    _check_k(k)
    w = Window.partitionBy("user_id").orderBy(*order)
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("bigint")))


def top_candidates(candidates: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` per user: mutual friends descending, then candidate id ascending."""
    return top_by_user(candidates.select("user_id", "candidate_id", "mutual_friends"),
                       [F.desc("mutual_friends"), F.asc("candidate_id")], k)


def top_candidates_with_known(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Candidates first, then already-linked people scored -1, ``k`` per user.

    Ties fall by the candidate id's decimal text, descending in character order.
    """
    score = F.when(F.col("linked"), F.lit(-1).cast("bigint")).otherwise(F.col("mutual_friends"))
    scored = (pair_link_counts(adjacency)
              .where(F.col("linked") | (F.col("mutual_friends") > 0))
              .select("user_id", "candidate_id", score.alias("score")))
    return top_by_user(scored, [F.desc("score"), F.desc(F.col("candidate_id").cast("string"))], k)


def recommendation_lists(ranked: DataFrame, id_column: str = "candidate_id",
                         out_column: str = "recommendations") -> DataFrame:
    """Fold ranked rows (at most k per user) into one ordered list per user."""
    return (ranked
            .groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", id_column))).alias("_ranked"))
            .select("user_id", F.transform("_ranked", lambda r: r[id_column]).alias(out_column)))


def recommend_friends(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The friend job: ``(user_id, recommendations)`` for users with a candidate."""
    return recommendation_lists(top_candidates(friend_candidates(adjacency), k))


def recommend_for_users(adjacency: DataFrame, users: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Recommendations for the distinct ``user_id`` values of ``users`` only.

    Counts and bars come from the whole graph. The chosen users filter the
    listed ids by a semi join before these are paired, so only their pairs are
    ever made.
    """
    chosen = users.select("user_id").distinct()
    counts = pair_link_counts(adjacency, chosen)
    candidates = (counts.where((F.col("mutual_friends") > 0) & ~F.col("linked"))
                  .select("user_id", "candidate_id", "mutual_friends"))
    return recommendation_lists(top_candidates(candidates, k))


def distinct_adjacency(adjacency: DataFrame) -> DataFrame:
    """The graph as sets: one row per owner, distinct friend ids, self excluded."""
    links = (adjacency.select("user_id", F.explode("friends").alias("friend_id"))
             .where(F.col("user_id") != F.col("friend_id"))
             .distinct())
    return (links.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("friends")))


def keep_members(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose owner is in ``members(user_id)``, with other ids removed.

    Order and repeats of the kept ids stay; rows left with no friend vanish.
    Lists are exploded with their positions, filtered by semi join and put back
    together per row, so no list is shipped whole to a member lookup. The
    member ids are broadcast when proven few, so an id listed everywhere is no
    hot join key.
    """
    ids = checked_broadcast(members.select(F.col("user_id").alias("id")).distinct())
    # Rows are numbered as they are read: a task run again gives them the same numbers.
    rows = (adjacency.withColumn("row_id", F.monotonically_increasing_id())
            .join(checked_broadcast(members.select("user_id").distinct()), "user_id", "left_semi"))
    entries = (rows.select("row_id", "user_id", F.posexplode("friends").alias("pos", "id"))
               .join(ids, "id", "left_semi"))
    return (entries.groupBy("row_id", "user_id")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_kept"))
            .select("user_id", F.transform("_kept", lambda e: e["id"]).alias("friends")))


def candidate_counts(candidates: DataFrame) -> DataFrame:
    """Per user: candidates, total two-hop paths to them and the best score."""
    return (candidates.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.sum("mutual_friends").cast("bigint").alias("paths"),
                 F.max("mutual_friends").alias("top_score")))


def approx_candidate_counts(adjacency: DataFrame) -> DataFrame:
    """Number of people each user could be offered, as ``candidates_estimate``.

    Whether a pair is barred is known only once its rows have met, and by then each
    candidate is one row. Counting these rows costs less than a sketch of them, and
    holds any error bound.
    """
    return (friend_candidates(adjacency).groupBy("user_id")
            .agg(F.count(F.lit(1)).cast("double").alias("candidates_estimate")))


def one_way_links(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Distinct links ``(user_id, friend_id)`` that ``friend_id`` does not return.

    ``friend_has_list`` tells whether the friend owns a list at all, ``offered_rank``
    the place at which the friend job offers the already listed friend to ``user_id``
    (null when not among the first ``k``). Self links are left out.
    """
    links = persisted(adjacency.select("user_id", F.explode("friends").alias("friend_id"))
                      .where(F.col("user_id") != F.col("friend_id")).distinct())
    returned = links.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    owners = adjacency.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("has_list")).distinct()
    offered = top_candidates(friend_candidates(adjacency), k).select(
        "user_id", F.col("candidate_id").alias("friend_id"), F.col("rank").alias("offered_rank"))
    return (links.join(returned, ["user_id", "friend_id"], "left_anti")
            .join(offered, ["user_id", "friend_id"], "left")
            .join(checked_broadcast(owners), "friend_id", "left")
            .select("user_id", "friend_id", F.coalesce("has_list", F.lit(False)).alias("friend_has_list"), "offered_rank"))


def degree_stats(adjacency: DataFrame) -> DataFrame:
    """Per id seen as owner or friend: rows owned, list entries, distinct friends,
    distinct owners listing it and the two-hop paths its rows generate."""
    size = F.size("friends").cast("bigint")
    owned = (adjacency.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("owned_rows"),
                  F.sum(size).alias("list_entries"),
                  F.sum(size * (size - 1)).alias("two_hop_paths")))
    links = adjacency.select("user_id", F.explode("friends").alias("friend_id")).distinct()
    distinct_friends = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_friends"))
    listed_by = (links.groupBy(F.col("friend_id").alias("user_id"))
                 .agg(F.count(F.lit(1)).alias("listed_by")))
    out = (owned.join(distinct_friends, "user_id", "full_outer")
           .join(listed_by, "user_id", "full_outer"))
    cols = ["owned_rows", "list_entries", "distinct_friends", "listed_by", "two_hop_paths"]
    return out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def sampled_recommendations(adjacency: DataFrame, k: int = DEFAULT_K, max_list: int = 1000,
                            seed: int = 17) -> DataFrame:
    """Recommendations with lists longer than ``max_list`` thinned at random.

    Each id of a list of d > max_list ids is kept with probability p = max_list/d
    (a hash of owner, id, position and seed, so reruns agree), and a two-hop path drawn
    from such a list weighs 1/p^2, an unbiased estimate of the exact count. Bars
    come from the full lists. Work per hub list drops from d^2 to ~max_list^2.
    Output ``(user_id, recommendations, scores)``, scores being the estimates.
    """
    _check_k(k)
    d = F.size("friends")
    p = F.least(F.lit(1.0), F.lit(float(max_list)) / d)
    rows = adjacency.select("user_id", "friends", p.alias("p"))
    thinned = rows.select(
        "user_id", "p",
        F.filter("friends", lambda x, i: (F.abs(F.xxhash64(F.col("user_id"), x, i, F.lit(seed)))
                                          % 1_000_000) < F.col("p") * 1_000_000).alias("friends"))
    pairs = (thinned.where(F.size("friends") >= 2)
             .select("p", F.posexplode("friends").alias("i", "user_id"), "friends")
             .select("p", "i", "user_id", F.posexplode("friends").alias("j", "candidate_id"))
             .where(F.col("i") != F.col("j")))
    scores = (pairs.groupBy("user_id", "candidate_id")
              .agg(F.sum(1.0 / (F.col("p") * F.col("p"))).alias("score"))
              .join(known_links(adjacency), ["user_id", "candidate_id"], "left_anti"))
    ranked = top_by_user(scores, [F.desc("score"), F.asc("candidate_id")], k)
    return (ranked.groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "candidate_id", "score"))).alias("_r"))
            .select("user_id",
                    F.transform("_r", lambda r: r["candidate_id"]).alias("recommendations"),
                    F.transform("_r", lambda r: r["score"]).alias("scores")))


def persisted(df: DataFrame) -> DataFrame:
    """``df`` kept in memory, spilling to disk, for frames read several times."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shared_owner_pairs(links: DataFrame) -> DataFrame:
    """``(user_id, candidate_id)`` for every two different friends of one owner.

    ``links`` are distinct ``(user_id = owner, friend_id)`` rows. The pairs come
    from a self-join on the owner that is salted by a hash bucket of the
    friend: an owner of degree d gets about sqrt(d)/8 buckets, each link is
    copied once per bucket of the other side, and the join key
    ``(owner, left bucket, right bucket)`` then holds ~(8 sqrt d)^2 pairs. No
    owner's list is ever gathered into one row or one task.
    """
    degree = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
    nb = F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("d")) / 8)).cast("int")
    salted = (links.join(degree, "user_id")
              .select(F.col("user_id").alias("owner"), "friend_id", nb.alias("nb"))
              .withColumn("b", F.pmod(F.xxhash64("friend_id"), F.col("nb")).cast("int")))
    span = F.sequence(F.lit(0), F.col("nb") - 1)
    left = salted.select("owner", F.col("b").alias("bi"), F.explode(span).alias("bj"),
                         F.col("friend_id").alias("user_id"))
    right = salted.select("owner", F.explode(span).alias("bi"), F.col("b").alias("bj"),
                          F.col("friend_id").alias("candidate_id"))
    return (left.join(right, ["owner", "bi", "bj"])
            .where(F.col("user_id") != F.col("candidate_id"))
            .select("user_id", "candidate_id"))


def recommend_from_links(links: DataFrame, k: int = DEFAULT_K, users: DataFrame | None = None) -> DataFrame:
    """Recommendations on a graph given as distinct links ``(user_id, friend_id)``.

    mutual_friends(u, c) is the number of owners linking to both; c is barred
    for u when c links to u. With ``users``, only those members' lists are
    built, from the owners whose links name one of them. The links feed the
    degree count, both sides of the salted join and the bars, so callers
    should pass them persisted (see :func:`persisted`).
    """
    links = links.select("user_id", "friend_id")
    bars = links.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("candidate_id"))
    if users is not None:
        chosen = users.select("user_id").distinct()
        owners = (links.join(chosen.select(F.col("user_id").alias("friend_id")), "friend_id", "left_semi")
                  .select("user_id").distinct())
        links = links.join(owners, "user_id", "left_semi")
        bars = bars.join(chosen, "user_id", "left_semi")
    pairs = shared_owner_pairs(links)
    if users is not None:
        pairs = pairs.join(chosen, "user_id", "left_semi")
    counts = pairs.groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("mutual_friends"))
    return recommendation_lists(top_candidates(counts.join(bars, ["user_id", "candidate_id"], "left_anti"), k))
