"""File-to-file jobs: friend recommendations and basket rules.

    python -m affinity.jobs friends IN_DIR OUT_DIR [space|padded_comma|plain|known]
    python -m affinity.jobs baskets IN_DIR COUNTS_DIR PAIR_RULES_DIR TRIPLE_RULES_DIR [MIN_SUPPORT] [N]

Inputs are text files (any number; a folder or a glob). Every output folder must
not exist yet. Any failing step raises, so the process exits non-zero.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from affinity.operators import baskets, graph
from affinity.session import build_session
from affinity.sources import sinks
from affinity.sources.adjacency import read_adjacency
from affinity.sources.baskets import read_baskets


def friend_job(spark: SparkSession, input_path: str, output_path: str, style: str = "space",
               k: int = graph.DEFAULT_K) -> None:
    """Read friend lists, write one recommendation line per member.

    ``style`` ``known`` is the variant whose lists keep linked people (scored
    -1) after real candidates, written in the plain layout.
    """
    adjacency = read_adjacency(spark, input_path)
    if style == "known":
        lists = graph.recommendation_lists(graph.top_candidates_with_known(adjacency, k))
        sinks.write_recommendations(lists, output_path, "plain")
    else:
        sinks.write_recommendations(graph.recommend_friends(adjacency, k), output_path, style)


def basket_job(spark: SparkSession, input_path: str, counts_path: str, pair_rules_path: str,
               triple_rules_path: str, min_support: int = baskets.DEFAULT_MIN_SUPPORT,
               n: int = baskets.DEFAULT_TOP_N) -> None:
    """Read baskets, write all item counts and the best pair and triple rules."""
    mined = baskets.mine_rules(read_baskets(spark, input_path), min_support, n)
    try:
        sinks.write_item_counts(mined.item_counts, counts_path)
        sinks.write_rules(mined.top_pair_rules, pair_rules_path)
        sinks.write_rules(mined.top_triple_rules, triple_rules_path)
    finally:
        mined.unpersist()


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] not in ("friends", "baskets"):
        print(__doc__, file=sys.stderr)
        return 2
    spark = build_session("affinity-" + argv[0])
    if argv[0] == "friends":
        friend_job(spark, argv[1], argv[2], *(argv[3:4]))
    else:
        extra = [int(x) for x in argv[5:7]]
        basket_job(spark, argv[1], argv[2], argv[3], argv[4], *extra)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
