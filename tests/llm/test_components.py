"""Connected components against a plain union of sets, on small graphs."""

from __future__ import annotations

import random

import pytest

from tripscope.llm.components import connected_components


def _least(edges) -> dict[int, int]:
    least = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            least.setdefault(a, a), least.setdefault(b, b)
    for _ in least:
        for a, b in edges:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("edges", [
    [],
    [(1, 1), (None, 2), (3, None)],
    [(2, 1), (1, 2), (3, 1), (5, 4), (5, 4)],
    [(i, i + 1) for i in range(40)],
    [(0, i) for i in range(1, 40)] + [(99, i) for i in range(30, 60)],
    [(random.Random(i).randrange(60), random.Random(-i).randrange(60)) for i in range(1, 45)],
], ids=["empty", "loops and nulls", "pairs", "path", "hubs", "random"])
def test_components_equal_union_of_sets(spark, edges):
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.least) for r in got) == sorted(_least(edges).items())
