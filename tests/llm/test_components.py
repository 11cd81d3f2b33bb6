"""Components of random graphs, in one task and in rounds, against plain merging."""

import random

import pytest

from carechain.llm.components import components


@pytest.mark.parametrize("local_links", [1 << 18, 0])
def test_components(spark, local_links):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(k, k + 1) for k in range(1000, 1100)] + [(5, 5)]
    group = {x: x for e in edges for x in e}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {x: low if g == high else g for x, g in group.items()}
    got = components(spark.createDataFrame(edges, "src long, dst long"), local_links).collect()
    assert {r["id"]: r["component_id"] for r in got} == {x: g for x, g in group.items() if x != g}
    assert components(spark.createDataFrame([], "src long, dst long"), local_links).isEmpty()
