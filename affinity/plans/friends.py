"""Friend-graph queries over a tables folder.

The friend-list export is the ``adjacency_lines`` table (one raw text line per
row); ``members`` holds profiles and ``recommend_requests`` the members for
whom lists were asked. Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import communities, graph, network
from affinity.session import checked_broadcast, fresh_path, stored
from affinity.sources import adjacency as adjacency_text
from affinity.sources import sinks
from affinity.sources.tables import read_lines, read_table

K = 10


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed friend lists ``(user_id, friends)`` of ``adjacency_lines``."""
    return adjacency_text.parse_adjacency(read_lines(spark, tables_dir, "adjacency_lines"))


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list lines parsed into owner and ordered friend ids."""
    return adjacency(spark, tables_dir)


def adjacency_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected or trimmed friend-list line with its reason, written beside the parsed lists."""
    stored(adjacency(spark, tables_dir), "friend-lists")
    return stored(adjacency_text.adjacency_quarantine(read_lines(spark, tables_dir, "adjacency_lines")),
                  "friend-lists-rejected")


def known_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs that must never be offered: (listed friend, owner)."""
    return graph.known_links(adjacency(spark, tables_dir))


def two_hop_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of different places in one friend list."""
    return graph.two_hop_pairs(adjacency(spark, tables_dir))


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-friend counts of every pair seen together in a list."""
    return graph.mutual_friend_counts(adjacency(spark, tables_dir))


def friend_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-friend counts of the pairs not yet linked."""
    return graph.friend_candidates(adjacency(spark, tables_dir))


def top_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best candidates per member."""
    return graph.top_candidates(graph.friend_candidates(adjacency(spark, tables_dir)), K)


def top_candidates_with_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten per member: candidates, then already-linked people scored -1."""
    return graph.top_candidates_with_known(adjacency(spark, tables_dir), K)


def recommend_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten unlinked people per member, by mutual friends."""
    return graph.recommend_friends(adjacency(spark, tables_dir), K)


def _written_lines(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Write ``(user_id, line)`` rows with the text sink and read them back."""
    path = fresh_path(spark, name)
    sinks.write_lines(lines, path)
    back = spark.read.text(path).withColumnRenamed("value", "line")
    owner = F.regexp_extract("line", "^([^ \\t]+)", 1).cast("bigint")
    return back.select(owner.alias("user_id"), "line")


def friend_recs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The friend job: one ``id<TAB><TAB>ids `` line per member, as written."""
    lists = graph.recommend_friends(adjacency(spark, tables_dir), K)
    return _written_lines(spark, sinks.recommendation_lines(lists, "space"), "friend-recs")


def friend_recs_comma_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The friend job in the padded-key, comma-terminated layout, as written."""
    lists = graph.recommend_friends(adjacency(spark, tables_dir), K)
    return _written_lines(spark, sinks.recommendation_lines(lists, "padded_comma"), "friend-recs-comma")


def friend_recs_heap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variant job whose lists keep linked people last, plain layout, as written."""
    ranked = graph.top_candidates_with_known(adjacency(spark, tables_dir), K)
    lists = graph.recommendation_lists(ranked)
    return _written_lines(spark, sinks.recommendation_lines(lists, "plain"), "friend-recs-heap")


def chosen_user_recs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for the members named in ``recommend_requests``, as written."""
    users = read_table(spark, tables_dir, "recommend_requests").select("user_id")
    return stored(graph.recommend_for_users(adjacency(spark, tables_dir), users, K), "chosen-user-recs")


def recommend_friends_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations on the graph taken as sets of distinct links."""
    links = (adjacency(spark, tables_dir).select("user_id", F.explode("friends").alias("friend_id"))
             .where(F.col("user_id") != F.col("friend_id")).distinct())
    return graph.recommend_from_links(graph.persisted(links), K)


def active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id`` of members whose status is exactly ``active``."""
    members = read_table(spark, tables_dir, "members")
    return members.where(F.col("status") == "active").select(F.col("member_id").alias("user_id"))


def recommend_active_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations that neither use nor offer accounts that are not active."""
    kept = graph.keep_members(adjacency(spark, tables_dir), active_members(spark, tables_dir))
    return graph.recommend_friends(kept, K)


def recommendation_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display row per recommendation, with the candidate's handle and name."""
    top = graph.top_candidates(graph.friend_candidates(adjacency(spark, tables_dir)), K)
    members = read_table(spark, tables_dir, "members").select(
        F.col("member_id").alias("candidate_id"), "handle", "display_name")
    return (top.join(checked_broadcast(members), "candidate_id", "left")
            .select("user_id", "rank", "candidate_id", "mutual_friends", "handle", "display_name"))


def friend_degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: rows owned, list sizes, in-degree and two-hop paths."""
    return graph.degree_stats(adjacency(spark, tables_dir))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone's community: people with more friendships among each other than chance would give."""
    return communities.friend_communities(adjacency(spark, tables_dir))


def friend_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of everyone's friends are friends with each other."""
    return network.friend_triangles(adjacency(spark, tables_dir))


def friend_reach_by_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many people each owner reaches over one to four links."""
    return network.reach_by_hops(adjacency(spark, tables_dir), 4)


def member_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often someone who keeps following links comes across each person."""
    return network.influence(adjacency(spark, tables_dir))


def candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: number of candidates, paths to them and the best score."""
    return graph.candidate_counts(graph.friend_candidates(adjacency(spark, tables_dir)))


def approx_candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of each member's number of candidates."""
    return graph.approx_candidate_counts(adjacency(spark, tables_dir))


def one_way_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that only one side lists, and where the friend job offers such a friend again."""
    return graph.one_way_links(graph.persisted(adjacency(spark, tables_dir)), K)


def hub_sampled_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations with hub lists thinned to bound the work they cause."""
    return graph.sampled_recommendations(adjacency(spark, tables_dir), K, max_list=1000)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the same tables, registered as views under
# their names. The tests compare each query with its statement.
# ---------------------------------------------------------------------------

# Parsed friend lists with a row number, and their (row, position, id) entries.
ADJACENCY_CTES = r"""
fields AS (
  SELECT regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM adjacency_lines),
parsed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         list_filter(list_transform(string_split(f[2], ','),
                     lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END),
                     lambda x: x IS NOT NULL) AS friends
  FROM fields WHERE len(f) >= 2),
adj AS (
  SELECT row_number() OVER () AS rid, user_id, friends FROM parsed
  WHERE user_id IS NOT NULL AND len(friends) > 0),
entries AS (
  SELECT rid, user_id AS owner, unnest(friends) AS id, generate_subscripts(friends, 1) AS pos FROM adj),
known AS (
  SELECT DISTINCT id AS user_id, owner AS candidate_id FROM entries),
pairs AS (
  SELECT a.id AS user_id, b.id AS candidate_id
  FROM entries a JOIN entries b ON a.rid = b.rid AND a.pos <> b.pos),
counts AS (
  SELECT user_id, candidate_id, count(*)::BIGINT AS mutual_friends FROM pairs GROUP BY ALL),
candidates AS (
  SELECT c.* FROM counts c ANTI JOIN known k USING (user_id, candidate_id)),
top AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_friends DESC, candidate_id)::BIGINT AS rank
  FROM candidates QUALIFY rank <= 10),
lists AS (
  SELECT user_id, list(candidate_id ORDER BY rank) AS recommendations FROM top GROUP BY user_id)
"""

READ_ADJACENCY_SQL = "WITH " + ADJACENCY_CTES + "SELECT user_id, friends FROM adj"
KNOWN_LINKS_SQL = "WITH " + ADJACENCY_CTES + "SELECT * FROM known"
TWO_HOP_PAIRS_SQL = "WITH " + ADJACENCY_CTES + "SELECT * FROM pairs"
MUTUAL_FRIEND_COUNTS_SQL = "WITH " + ADJACENCY_CTES + "SELECT * FROM counts"
FRIEND_CANDIDATES_SQL = "WITH " + ADJACENCY_CTES + "SELECT * FROM candidates"
TOP_CANDIDATES_SQL = "WITH " + ADJACENCY_CTES + "SELECT user_id, candidate_id, mutual_friends, rank FROM top"
RECOMMEND_FRIENDS_SQL = "WITH " + ADJACENCY_CTES + "SELECT * FROM lists"
FRIEND_RECS_JOB_SQL = ("WITH " + ADJACENCY_CTES + "SELECT user_id, user_id::VARCHAR || chr(9) || chr(9) || "
                       "list_aggregate(list_transform(recommendations, lambda x: x::VARCHAR || ' '), 'string_agg', '') AS line "
                       "FROM lists")
FRIEND_RECS_COMMA_JOB_SQL = ("WITH " + ADJACENCY_CTES + "SELECT user_id, rpad(user_id::VARCHAR, greatest(10, "
                             "length(user_id::VARCHAR))::INTEGER, ' ') || chr(9) || chr(9) || "
                             "list_aggregate(list_transform(recommendations, lambda x: x::VARCHAR || ','), 'string_agg', '') AS line "
                             "FROM lists")
APPROX_CANDIDATE_COUNTS_SQL = ("WITH " + ADJACENCY_CTES + "SELECT user_id, count(*)::DOUBLE AS candidates_estimate "
                               "FROM candidates GROUP BY user_id")
ONE_WAY_LINKS_SQL = "WITH " + ADJACENCY_CTES + r""",
links AS (SELECT DISTINCT owner AS user_id, id AS friend_id FROM entries WHERE owner <> id)
SELECT l.user_id, l.friend_id, l.friend_id IN (SELECT user_id FROM adj) AS friend_has_list, t.rank AS offered_rank
FROM links l LEFT JOIN top t ON t.user_id = l.user_id AND t.candidate_id = l.friend_id
WHERE NOT EXISTS (SELECT 1 FROM links r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
"""
CANDIDATE_COUNTS_SQL = ("WITH " + ADJACENCY_CTES + "SELECT user_id, count(*)::BIGINT AS candidates, "
                        "sum(mutual_friends)::BIGINT AS paths, max(mutual_friends)::BIGINT AS top_score "
                        "FROM candidates GROUP BY user_id")
TOP_CANDIDATES_WITH_KNOWN_SQL = "WITH " + ADJACENCY_CTES + r""",
scored AS (
  SELECT user_id, candidate_id, mutual_friends AS score FROM candidates
  UNION ALL SELECT user_id, candidate_id, -1 FROM known)
SELECT user_id, candidate_id, score::BIGINT AS score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id::VARCHAR DESC)::BIGINT AS rank
FROM scored QUALIFY rank <= 10
"""
CHOSEN_USER_RECS_JOB_SQL = ("WITH " + ADJACENCY_CTES + "SELECT * FROM lists WHERE user_id IN "
                            "(SELECT user_id FROM recommend_requests)")
RECOMMENDATION_CARDS_SQL = ("WITH " + ADJACENCY_CTES + "SELECT t.user_id, t.rank, t.candidate_id, t.mutual_friends, "
                            "m.handle, m.display_name FROM top t LEFT JOIN members m ON m.member_id = t.candidate_id")
FRIEND_DEGREE_STATS_SQL = "WITH " + ADJACENCY_CTES + r""",
ids AS (SELECT user_id AS id FROM adj UNION SELECT id FROM entries),
owned AS (SELECT user_id AS id, count(*) AS owned_rows, sum(len(friends)) AS list_entries,
                 sum(len(friends) * (len(friends) - 1)) AS two_hop_paths FROM adj GROUP BY 1),
dl AS (SELECT DISTINCT owner, id FROM entries),
df AS (SELECT owner AS id, count(*) AS distinct_friends FROM dl GROUP BY 1),
lb AS (SELECT id, count(*) AS listed_by FROM dl GROUP BY 1)
SELECT ids.id AS user_id, coalesce(owned_rows, 0)::BIGINT AS owned_rows,
       coalesce(list_entries, 0)::BIGINT AS list_entries, coalesce(distinct_friends, 0)::BIGINT AS distinct_friends,
       coalesce(listed_by, 0)::BIGINT AS listed_by, coalesce(two_hop_paths, 0)::BIGINT AS two_hop_paths
FROM ids LEFT JOIN owned USING (id) LEFT JOIN df USING (id) LEFT JOIN lb USING (id)
"""

# Friend graph as distinct links (owner, friend), self links removed.
DISTINCT_CTES = r""",
dlinks AS (SELECT DISTINCT owner AS user_id, id AS friend_id FROM entries WHERE owner <> id),
dpairs AS (SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS n
           FROM dlinks a JOIN dlinks b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id GROUP BY ALL),
dcands AS (SELECT p.* FROM dpairs p ANTI JOIN dlinks l ON l.user_id = p.candidate_id AND l.friend_id = p.user_id),
dtop AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, candidate_id) AS rank
         FROM dcands QUALIFY rank <= 10)
"""
RECOMMEND_FRIENDS_DISTINCT_SQL = ("WITH " + ADJACENCY_CTES + DISTINCT_CTES +
                                  "SELECT user_id, list(candidate_id ORDER BY rank) AS recommendations "
                                  "FROM dtop GROUP BY user_id")
FRIEND_RECS_HEAP_JOB_SQL = "WITH " + ADJACENCY_CTES + r""",
scored AS (
  SELECT user_id, candidate_id, mutual_friends AS score FROM candidates
  UNION ALL SELECT user_id, candidate_id, -1 FROM known),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id::VARCHAR DESC) AS rank
  FROM scored QUALIFY rank <= 10)
SELECT user_id, user_id::VARCHAR || chr(9) || string_agg(candidate_id::VARCHAR || ' ', '' ORDER BY rank) AS line
FROM ranked GROUP BY user_id
"""
RECOMMEND_ACTIVE_ONLY_SQL = r"""
WITH fields AS (
  SELECT regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM adjacency_lines),
parsed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         list_filter(list_transform(string_split(f[2], ','),
                     lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END),
                     lambda x: x IS NOT NULL) AS friends
  FROM fields WHERE len(f) >= 2),
active AS (SELECT member_id FROM members WHERE status = 'active'),
adj0 AS (SELECT row_number() OVER () AS rid, user_id, friends FROM parsed
         WHERE user_id IS NOT NULL AND len(friends) > 0 AND user_id IN (SELECT member_id FROM active)),
e0 AS (SELECT rid, user_id AS owner, unnest(friends) AS id, generate_subscripts(friends, 1) AS pos FROM adj0),
entries AS (SELECT * FROM e0 WHERE id IN (SELECT member_id FROM active)),
known AS (SELECT DISTINCT id AS user_id, owner AS candidate_id FROM entries),
pairs AS (SELECT a.id AS user_id, b.id AS candidate_id FROM entries a JOIN entries b ON a.rid = b.rid AND a.pos <> b.pos),
counts AS (SELECT user_id, candidate_id, count(*) AS mutual_friends FROM pairs GROUP BY ALL),
candidates AS (SELECT c.* FROM counts c ANTI JOIN known k USING (user_id, candidate_id)),
top AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_friends DESC, candidate_id) AS rank
        FROM candidates QUALIFY rank <= 10)
SELECT user_id, list(candidate_id ORDER BY rank) AS recommendations FROM top GROUP BY user_id
"""
ADJACENCY_QUARANTINE_SQL = r"""
WITH f AS (SELECT line, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS f FROM adjacency_lines),
p AS (SELECT line, f, CASE WHEN len(f) >= 2 THEN string_split(f[2], ',') END AS pieces FROM f),
c AS (SELECT line, f,
             len(list_filter(pieces, lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS n_ids,
             len(list_filter(pieces, lambda x: x <> '')) AS n_nonempty FROM p)
SELECT line, CASE WHEN len(f) = 0 THEN 'blank' WHEN len(f) = 1 THEN 'one_field'
                  WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_owner'
                  WHEN n_ids = 0 THEN 'no_friends' WHEN n_nonempty > n_ids THEN 'bad_id' END AS reason
FROM c WHERE reason IS NOT NULL
"""
FRIEND_TRIANGLES_SQL = "WITH " + ADJACENCY_CTES + r""",
near AS (SELECT owner AS u, id AS v FROM entries WHERE owner <> id UNION SELECT id, owner FROM entries WHERE owner <> id),
closed AS (SELECT a.u, count(*) // 2 AS triangles FROM near a JOIN near b ON b.u = a.v JOIN near c ON c.u = a.u AND c.v = b.v
           GROUP BY a.u)
SELECT u AS user_id, count(*)::BIGINT AS friends, coalesce(any_value(triangles), 0)::BIGINT AS triangles,
       CASE WHEN count(*) > 1 THEN coalesce(any_value(triangles), 0) / (count(*) * (count(*) - 1) / 2) END AS clustering
FROM near LEFT JOIN closed USING (u) GROUP BY u
"""
