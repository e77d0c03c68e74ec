import random

import numpy as np
import pytest

from peerlift.llm import components
from peerlift.llm.components import LINKS, connected_components, build_star_forest
from tests.llm import brute_force
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("links", [0, 1, 40, 100, 400])
def test_star_forest_preserves_connected_components(links):
    src, dst = np.random.default_rng(links).integers(0, 100, (2, links))
    adjacency = np.zeros((100, 100), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    roots = brute_force.component_ids(adjacency, list(range(100)))
    assert dict(zip(*build_star_forest(src, dst))) == {
        node: root for node, root in enumerate(roots) if node != root
    }


def test_resolves_chains_and_high_degree_node_split_across_tasks(
    spark, tiny_batches, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(5_000, leaf) for leaf in range(1_000, 1_300)],
        (-1, -1),
        (7, None),
        (-3, -2),
        (-2, -3),
    ]
    random.Random(1).shuffle(edges)
    expected = [
        *[(node, 0) for node in range(1, 100)],
        *[(node, 1_000) for node in [*range(1_001, 1_300), 5_000]],
        (-2, -3),
    ]
    assert_same_rows(connected_components(make_df(spark, edges, LINKS)), expected)
