"""Connected components against a union of sets."""

from __future__ import annotations

import random

import pytest

from cytocohort.llm.components import components


def united(links):
    up = {x: x for link in links for x in link}

    def find(x):
        while up[x] != x:
            x = up[x]
        return x

    for link in links:
        low, high = sorted(map(find, link))
        up[high] = low
    return {x: find(x) for a, b in links if a != b for x in (a, b)}


@pytest.mark.parametrize("kind", ["chain", "random", "star", "none"])
def test_components(spark, kind):
    draw = random.Random(3)
    links = {
        "chain": [(i + 1, i) for i in range(30)],
        "random": [(draw.randrange(90), draw.randrange(90)) for _ in range(70)],
        "star": [(0, i) for i in range(9)] * 2,
        "none": [],
    }[kind]
    assert {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == united(links)
