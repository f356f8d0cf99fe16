"""Connected components against a plain search, and frames cut at whole groups."""

import random

import pandas as pd

from tidemark.llm.common import connected_components, whole_groups


def test_components_equal_plain_search(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)] + [(-5, 900), (7, 7), (900, -5)]
    low = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    for _ in low:
        for a, b in links:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == low and len(found) == len(low)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect() == []


def test_whole_groups():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    for size in range(1, 11):
        frames = [pd.DataFrame({"k": keys[i : i + size]}) for i in range(0, 10, size)]
        cut = [list(f["k"]) for f in whole_groups([pd.DataFrame({"k": []}), *frames], "k")]
        assert sum(cut, []) == keys
        assert sum(len(set(c)) for c in cut) == 4
