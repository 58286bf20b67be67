"""Triangles, reach, influence and communities against plain-Python versions on made-up graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from conftest import rows

from affinity.operators import communities

SCHEMA = "user_id bigint, friends array<bigint>"


@pytest.fixture(scope="module")
def lists():
    """A hub that everyone lists, repeated lines and ids, self links, ids without a list, a lone owner."""
    rng = random.Random(1)
    out = [(u, [999] + [rng.randrange(70) for _ in range(rng.randrange(1, 9))]) for u in range(50)]
    return out + out[:5] + [(999, [1, 1, 2, 999]), (500, [500]), (501, [502])]


@pytest.fixture(scope="module")
def adjacency(spark, lists):
    return spark.createDataFrame(lists, SCHEMA)


def links(lists):
    return {(u, f) for u, friends in lists for f in friends if u != f}


def test_planted_communities_are_found(spark):
    rng = random.Random(3)
    people = [(g * 100 + i, [g * 100 + j for j in range(14) if j != i and rng.random() < 0.6] + [rng.randrange(6) * 100])
              for g in range(6) for i in range(14)] + [(9000, [9000])]
    expected = sorted([(u, u // 100 * 100, 14) for u, _ in people[:-1]] + [(9000, 9000, 1)], key=repr)
    assert rows(communities.friend_communities(spark.createDataFrame(people, SCHEMA))) == expected
    rng.shuffle(people)
    assert rows(communities.friend_communities(spark.createDataFrame(people + people[:9], SCHEMA))) == expected
