"""Basket queries over a tables folder.

Baskets come from the ``basket_lines`` table (one raw text line per basket);
``products`` is the item catalogue. Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.text import java_double_text
from affinity.operators import baskets as ops
from affinity.operators import itemsets
from affinity.operators.ordering import with_positions
from affinity.session import checked_broadcast, fresh_path, stored
from affinity.sources import baskets as basket_text
from affinity.sources import sinks
from affinity.sources.tables import read_lines, read_table

MIN_SUPPORT = 100
TOP_N = 20


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed baskets ``(items)`` of ``basket_lines``."""
    return basket_text.parse_baskets(read_lines(spark, tables_dir, "basket_lines"))


def read_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines parsed into item lists, repeats kept."""
    return baskets(spark, tables_dir)


def item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every item across all baskets."""
    return ops.item_counts(baskets(spark, tables_dir))


def frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items occurring at least 100 times."""
    return ops.frequent_items(ops.item_counts(baskets(spark, tables_dir)), MIN_SUPPORT)


def _item_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = baskets(spark, tables_dir)
    items = ops.frequent_items(ops.item_counts(b), MIN_SUPPORT)
    return ops.frequent_item_baskets(ops.with_basket_ids(b), items)


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position pair of frequent items in one basket."""
    return ops.candidate_pairs(_item_baskets(spark, tables_dir))


def frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of frequent items occurring at least 100 times."""
    return ops.frequent_pairs(_item_baskets(spark, tables_dir), MIN_SUPPORT)


def candidate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position triple whose three sub-pairs are frequent pairs."""
    item_baskets = _item_baskets(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = ops.frequent_pairs(item_baskets, MIN_SUPPORT)
    return ops.candidate_triples(item_baskets, pairs)


def _mined(spark: SparkSession, tables_dir: str) -> ops.MinedRules:
    return ops.mine_rules(baskets(spark, tables_dir), MIN_SUPPORT, TOP_N)


def frequent_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples with frequent sub-pairs occurring at least 100 times."""
    return _mined(spark, tables_dir).frequent_triples


def pair_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both one-item rules of every frequent pair."""
    return _mined(spark, tables_dir).pair_rules


def top_pair_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most confident pair rules."""
    return _mined(spark, tables_dir).top_pair_rules


def triple_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-to-one rules of every frequent triple."""
    return _mined(spark, tables_dir).triple_rules


def top_triple_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most confident triple rules."""
    return _mined(spark, tables_dir).top_triple_rules


# ---------------------------------------------------------------------------
# The whole job and its text outputs.
# ---------------------------------------------------------------------------

def item_count_positions(counts: DataFrame) -> DataFrame:
    """``(position, item, support)`` in item (code point) order."""
    return with_positions(counts, [F.col("item")], "position")


def job_sections(mined: ops.MinedRules, positions: DataFrame) -> DataFrame:
    """Stack the job's three results as ``(section, label, value, rank)``."""
    counts = positions.select(F.lit("item_count").alias("section"), F.col("item").alias("label"),
                              F.col("support").cast("double").alias("value"), F.col("position").alias("rank"))

    def rules(df: DataFrame, section: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.col("rule").alias("label"),
                         F.col("confidence").alias("value"), "rank")

    return (counts.unionByName(rules(mined.top_pair_rules, "pair_rule"))
            .unionByName(rules(mined.top_triple_rules, "triple_rule")))


def write_job_outputs(mined: ops.MinedRules, counts_path: str, pair_rules_path: str,
                      triple_rules_path: str) -> None:
    """Write item counts, pair rules and triple rules to three new folders."""
    sinks.write_item_counts(mined.item_counts, counts_path)
    sinks.write_rules(mined.top_pair_rules, pair_rules_path)
    sinks.write_rules(mined.top_triple_rules, triple_rules_path)


def basket_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basket job: writes its three outputs, returns them stacked."""
    return _run_basket_job(spark, baskets(spark, tables_dir), "basket-job")


def _run_basket_job(spark: SparkSession, basket_frame: DataFrame, name: str) -> DataFrame:
    mined = ops.mine_rules(basket_frame, MIN_SUPPORT, TOP_N)
    base = fresh_path(spark, name)
    write_job_outputs(mined, f"{base}/item_counts", f"{base}/pair_rules", f"{base}/triple_rules")
    return job_sections(mined, item_count_positions(mined.item_counts))


def item_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(position, "item<TAB>count")`` for every item, in item order."""
    counts = ops.item_counts(baskets(spark, tables_dir))
    sinks.write_item_counts(counts, fresh_path(spark, "item-counts"))
    return item_count_positions(counts).select(
        "position", sinks.item_count_line(F.col("item"), F.col("support")).alias("line"))


def rule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, rank, "rule<TAB>confidence")`` for the 20 best pair and triple rules."""
    mined = _mined(spark, tables_dir)
    base = fresh_path(spark, "rule-lines")
    sinks.write_rules(mined.top_pair_rules, f"{base}/pair")
    sinks.write_rules(mined.top_triple_rules, f"{base}/triple")

    def lines(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "rank",
                         sinks.rule_line(F.col("rule"), F.col("confidence")).alias("line"))

    return lines(mined.top_pair_rules, "pair").unionByName(lines(mined.top_triple_rules, "triple"))


# ---------------------------------------------------------------------------
# Variants.
# ---------------------------------------------------------------------------

def frequent_itemsets_textbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent 1- to 3-itemsets with support counted in baskets taken as sets."""
    levels = itemsets.frequent_itemsets_up_to_three(itemsets.as_sets(baskets(spark, tables_dir)), MIN_SUPPORT)
    out = None
    for size, df in levels.items():
        part = df.select(F.lit(size).cast("int").alias("size"),
                         F.col("itemset")[0].alias("item_a"),
                         F.try_element_at("itemset", F.lit(2)).alias("item_b"),
                         F.try_element_at("itemset", F.lit(3)).alias("item_c"), "support")
        out = part if out is None else out.unionByName(part)
    return out


def textbook_top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best pair and triple rules under basket-count support."""
    mined = ops.mine_rules(itemsets.as_sets(baskets(spark, tables_dir)), MIN_SUPPORT, TOP_N)
    cols = ["rank", "rule", "antecedent", "consequent", "support", "confidence"]
    return (mined.top_pair_rules.select(F.lit("pair").alias("kind"), *cols)
            .unionByName(mined.top_triple_rules.select(F.lit("triple").alias("kind"), *cols)))


def frequent_sets_all_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent itemsets of every size, each basket taken as a set of items."""
    out = itemsets.frequent_itemsets_all_sizes(itemsets.as_sets(baskets(spark, tables_dir)), MIN_SUPPORT)
    return out.select(F.col("size").cast("int").alias("size"), "items", "support")


def set_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the frequent sets of every size and, apart from them, their rules; returns the rules as written."""
    sets = stored(frequent_sets_all_sizes(spark, tables_dir), "frequent-sets")
    return stored(itemsets.set_rules(sets, baskets(spark, tables_dir).count()), "set-rules")


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def unknown_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket tokens missing from the catalogue, with occurrences and baskets."""
    known = checked_broadcast(_catalogue(spark, tables_dir).select("item"))
    per_basket = (ops.with_basket_ids(baskets(spark, tables_dir))
                  .select("basket_id", F.explode("items").alias("item"))
                  .join(known, "item", "left_anti")
                  .groupBy("basket_id", "item").agg(F.count(F.lit(1)).alias("n")))
    return (per_basket.groupBy("item")
            .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("baskets")))


def category_baskets(basket_frame: DataFrame, products: DataFrame) -> DataFrame:
    """Baskets with each catalogued item replaced by its category, others dropped."""
    cats = checked_broadcast(products.select("item", "category"))
    entries = (ops.with_basket_ids(basket_frame)
               .select("basket_id", F.explode("items").alias("item"))
               .join(cats, "item"))
    return entries.groupBy("basket_id").agg(F.collect_list("category").alias("items"))


def category_pair_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best pair rules between product categories."""
    cat = category_baskets(baskets(spark, tables_dir), _catalogue(spark, tables_dir))
    counts = ops.item_counts(cat).persist(StorageLevel.MEMORY_AND_DISK)
    items = ops.frequent_items(counts, MIN_SUPPORT)
    pairs = ops.frequent_pairs(ops.frequent_item_baskets(cat, items), MIN_SUPPORT)
    return ops.top_rules(ops.pair_rules(pairs, items), TOP_N)


def approx_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supports of the frequent items, for a first look at a basket set.

    A partial (map-side) plus final count is a single shuffle of at most one
    row per item and task; it meets the 2% bound exactly, which no sketch of
    the same cost can promise at support 100.
    """
    counts = ops.frequent_items(ops.item_counts(baskets(spark, tables_dir)), MIN_SUPPORT)
    return counts.select("item", F.col("support").cast("double").alias("support_estimate"))


def sampled_frequent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent pairs found on a 20% sample, verified over all baskets."""
    return itemsets.sampled_frequent_pairs(baskets(spark, tables_dir), MIN_SUPPORT, fraction=0.2)


def basket_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket size distribution with the pair and triple places it implies."""
    return (baskets(spark, tables_dir).select(F.size("items").cast("bigint").alias("m"))
            .groupBy("m").agg(F.count(F.lit(1)).alias("baskets"))
            .select("m", "baskets",
                    (F.col("baskets") * F.expr("m * (m - 1) div 2")).alias("pair_places"),
                    (F.col("baskets") * F.expr("m * (m - 1) * (m - 2) div 6")).alias("triple_places")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the same tables.
# ---------------------------------------------------------------------------

def basket_ctes(source: str, baskets: str = "bk") -> str:
    """The A-Priori chain over ``<baskets>(bid, g, items)`` defined by ``source``.

    ``g`` is a grouping key (a constant when mining all baskets together); every
    count, threshold and ranking is taken per ``g``.
    """
    return source + r""",
counts AS (SELECT g, item, count(*)::BIGINT AS support FROM (SELECT g, unnest(items) AS item FROM BASKETS) GROUP BY ALL),
fi AS (SELECT * FROM counts WHERE support >= 100),
sb AS (SELECT bid, g, unnest(list_sort(items)) AS item, generate_subscripts(items, 1) AS pos FROM BASKETS),
fo AS (SELECT sb.* FROM sb SEMI JOIN fi USING (g, item)),
cp AS (SELECT a.bid, a.g, a.pos AS pa, b.pos AS pb, a.item AS item_a, b.item AS item_b
       FROM fo a JOIN fo b ON a.bid = b.bid AND a.pos < b.pos),
fp AS (SELECT g, item_a, item_b, count(*)::BIGINT AS support FROM cp GROUP BY ALL HAVING count(*) >= 100),
fpo AS (SELECT cp.* FROM cp SEMI JOIN fp USING (g, item_a, item_b)),
ct AS (SELECT p.g, p.item_a, p.item_b, q.item_b AS item_c
       FROM fpo p JOIN fpo q ON p.bid = q.bid AND p.pb = q.pa
       JOIN fpo r ON r.bid = p.bid AND r.pa = p.pa AND r.pb = q.pb),
ft AS (SELECT g, item_a, item_b, item_c, count(*)::BIGINT AS support FROM ct GROUP BY ALL HAVING count(*) >= 100),
pr AS (
  SELECT r.g, r.ante || ' -> ' || r.cons AS rule, [r.ante] AS antecedent, r.cons AS consequent, r.s AS support,
         r.s / c.support::DOUBLE AS confidence
  FROM (SELECT g, item_a AS ante, item_b AS cons, support AS s FROM fp
        UNION SELECT g, item_b, item_a, support FROM fp) r JOIN counts c ON c.g = r.g AND c.item = r.ante),
tr_all AS (
  SELECT t.g, '(' || x || ',' || y || ')->' || z AS rule, [x, y] AS antecedent, z AS consequent, t.s AS support,
         t.s / p.support::DOUBLE AS confidence
  FROM (SELECT g, item_a AS x, item_b AS y, item_c AS z, support AS s FROM ft
        UNION SELECT g, item_a, item_c, item_b, support FROM ft
        UNION SELECT g, item_b, item_c, item_a, support FROM ft) t
  JOIN fp p ON p.g = t.g AND p.item_a = t.x AND p.item_b = t.y),
tr AS (
  SELECT * FROM tr_all
  QUALIFY row_number() OVER (PARTITION BY g, rule ORDER BY confidence DESC, support DESC, antecedent DESC,
                             consequent DESC) = 1),
tpr AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY confidence DESC, rule)::BIGINT AS rank FROM pr
        QUALIFY rank <= 20),
ttr AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY confidence DESC, rule)::BIGINT AS rank FROM tr
        QUALIFY rank <= 20),
job AS (
  SELECT g, 'item_count' AS section, item AS label, support::DOUBLE AS value,
         row_number() OVER (PARTITION BY g ORDER BY item)::BIGINT AS rank FROM counts
  UNION ALL SELECT g, 'pair_rule', rule, confidence, rank FROM tpr
  UNION ALL SELECT g, 'triple_rule', rule, confidence, rank FROM ttr)
""".replace("BASKETS", baskets)


# Baskets of basket_lines: white-space tokens of each line, lines without any dropped.
LINE_BASKETS = r"""
tok AS (
  SELECT row_number() OVER () AS bid, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS items FROM basket_lines),
bk AS (SELECT bid, 0 AS g, items FROM tok WHERE len(items) > 0)"""

BASKET_CTES = basket_ctes(LINE_BASKETS)

READ_BASKETS_SQL = "WITH " + BASKET_CTES + "SELECT items FROM bk"
ITEM_COUNTS_SQL = "WITH " + BASKET_CTES + "SELECT item, support FROM counts"
FREQUENT_ITEMS_SQL = "WITH " + BASKET_CTES + "SELECT item, support FROM fi"
CANDIDATE_PAIRS_SQL = "WITH " + BASKET_CTES + "SELECT item_a, item_b FROM cp"
FREQUENT_PAIRS_SQL = "WITH " + BASKET_CTES + "SELECT item_a, item_b, support FROM fp"
CANDIDATE_TRIPLES_SQL = "WITH " + BASKET_CTES + "SELECT item_a, item_b, item_c FROM ct"
FREQUENT_TRIPLES_SQL = "WITH " + BASKET_CTES + "SELECT item_a, item_b, item_c, support FROM ft"
PAIR_RULES_SQL = "WITH " + BASKET_CTES + "SELECT * EXCLUDE (g) FROM pr"
TOP_PAIR_RULES_SQL = "WITH " + BASKET_CTES + "SELECT * EXCLUDE (g) FROM tpr"
TRIPLE_RULES_SQL = "WITH " + BASKET_CTES + "SELECT * EXCLUDE (g) FROM tr"
TOP_TRIPLE_RULES_SQL = "WITH " + BASKET_CTES + "SELECT * EXCLUDE (g) FROM ttr"
BASKET_RULES_JOB_SQL = "WITH " + BASKET_CTES + "SELECT * EXCLUDE (g) FROM job"

# The same chain on baskets taken as sets of distinct items.
SET_BASKET_CTES = basket_ctes(LINE_BASKETS + r""",
bks AS (SELECT bid, g, list_distinct(items) AS items FROM bk)""", "bks")
FREQUENT_ITEMSETS_TEXTBOOK_SQL = "WITH " + SET_BASKET_CTES + r"""
SELECT 1 AS size, item AS item_a, NULL::VARCHAR AS item_b, NULL::VARCHAR AS item_c, support FROM fi
UNION ALL SELECT 2, item_a, item_b, NULL, support FROM fp
UNION ALL SELECT 3, item_a, item_b, item_c, support FROM ft
"""
TEXTBOOK_TOP_RULES_SQL = "WITH " + SET_BASKET_CTES + r"""
SELECT 'pair' AS kind, rank, rule, antecedent, consequent, support, confidence FROM tpr
UNION ALL SELECT 'triple', rank, rule, antecedent, consequent, support, confidence FROM ttr
"""
CATEGORY_PAIR_RULES_SQL = "WITH " + basket_ctes(LINE_BASKETS.replace("bk AS (", "bk0 AS (") + r""",
cat AS (SELECT bid, unnest(items) AS item FROM bk0),
bk AS (SELECT bid, 0 AS g, list(p.category) AS items FROM cat JOIN products p USING (item) GROUP BY bid)""") + \
    "SELECT * EXCLUDE (g) FROM tpr"
ITEM_COUNT_LINES_SQL = ("WITH " + BASKET_CTES + "SELECT row_number() OVER (ORDER BY item)::BIGINT AS position, "
                        "item || chr(9) || support::VARCHAR AS line FROM counts")
BASKET_SIZE_STATS_SQL = ("WITH " + BASKET_CTES + "SELECT len(items)::BIGINT AS m, count(*)::BIGINT AS baskets, "
                         "(count(*) * (len(items) * (len(items) - 1) // 2))::BIGINT AS pair_places, "
                         "(count(*) * (len(items) * (len(items) - 1) * (len(items) - 2) // 6))::BIGINT "
                         "AS triple_places FROM bk GROUP BY len(items)")
UNKNOWN_ITEMS_REPORT_SQL = ("WITH " + BASKET_CTES + "SELECT item, count(*)::BIGINT AS occurrences, "
                            "count(DISTINCT bid)::BIGINT AS baskets FROM (SELECT bid, unnest(items) AS item FROM bk) "
                            "WHERE item NOT IN (SELECT item FROM products) GROUP BY item")
APPROX_ITEM_COUNTS_SQL = "WITH " + BASKET_CTES + "SELECT item, support::DOUBLE AS support_estimate FROM fi"
