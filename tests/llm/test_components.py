import random
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from priceband.llm.components import label_connected_components, union_edges
from priceband.sources.tables import create_literal_table
from tests.llm.corpus import collect_row_counts, components, min_non_null
from tests.support import session_settings


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find_maps_each_node_to_component_minimum(edges):
    roots = np.arange(20)
    union_edges(roots, *np.array(edges).T)
    assert roots.tolist() == [
        min(component) for component in components(range(20), edges).values()
    ]


def test_labels_components_with_chains_hubs_and_null_ids(spark):
    nodes = random.Random(0).sample(range(-500, 500), 120)
    ids = {node: None if index % 7 == 0 else -index for index, node in enumerate(nodes)}
    edges = [
        *pairwise(nodes[:24]),
        *((nodes[30], leaf) for leaf in nodes[30:90]),
        *[(nodes[91], nodes[98])] * 2,
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = label_connected_components(
            create_literal_table(
                spark, list(ids.items()), "node long, smallest_id long"
            ),
            create_literal_table(spark, edges, "node long, other long"),
        )
    expected = (
        (node, min_non_null(map(ids.get, component)))
        for node, component in components(nodes, edges).items()
    )
    assert collect_row_counts(labels) == Counter(expected)
