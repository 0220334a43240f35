from collections import Counter

import numpy as np
import pytest

from priceband.llm import embedding_dedup
from priceband.llm.embedding_dedup import (
    find_candidate_block_pairs,
    group_similar_embeddings,
)
from priceband.sources.tables import create_literal_table
from tests.llm.corpus import LARGE_TABLE_CONF, collect_row_counts, components
from tests.support import INF, NAN, session_settings

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(
    "dimensions, min_cosine, block_size", [(3, 0.995, 20), (24, 0.95, 128)]
)
def test_link_counts_and_groups_match_brute_force(
    spark, monkeypatch, dimensions, min_cosine, block_size
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(150, dimensions))
    vectors = (
        centroids[rng.integers(0, 150, 400)] + rng.normal(size=(400, dimensions)) * 0.22
    )
    vectors = np.vstack(
        [vectors * rng.uniform(0.1, 9, (400, 1)), np.tile(vectors[0], (200, 1))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    groups = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = Counter(
        (i, adjacency[i].sum() - 1, min(group), i == min(group))
        for i, group in groups.items()
    )
    assert 50 < len({min(group) for group in groups.values()}) < 380

    monkeypatch.setattr(embedding_dedup, "_LEAF_SIZE", 16)
    with session_settings(spark, LARGE_TABLE_CONF):
        embeddings_df = create_literal_table(
            spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
        )
        assert (
            collect_row_counts(
                group_similar_embeddings(
                    embeddings_df, min_cosine, block_size=block_size
                )
            )
            == expected
        )


def test_handles_edge_case_vectors_and_cosine_at_threshold(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 0.0]]
    rows = [(i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(i, 0, i, True) for i, _ in rows]
    rows += [
        (20, [1e300, 0.0]),
        (21, [3e-300, 0.0]),
        (22, [3.0, 4.0]),
        (23, [2.999999, -4.0]),
        (24, [1.0, 0.0, 0.0]),
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (24, 0, 24, True),
    ]
    rows += [(30, [-1.0, 0.0]), (30, [-1.0, 0.0]), (None, [-2.0, 0.0])]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    assert collect_row_counts(
        group_similar_embeddings(
            create_literal_table(spark, rows, EMBEDDING_SCHEMA), min_cosine=0.6
        )
    ) == Counter(expected)


def test_near_threshold_cosines_are_compared_in_double_precision(spark):
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(200, 200))).Q
    rows, expected = [], Counter()
    for i in range(0, 200, 2):
        is_linked = i % 4 == 0
        angle = np.arccos(0.95 + (1e-11 if is_linked else -1e-11))
        rotated = np.cos(angle) * axes[i] + np.sin(angle) * axes[i + 1]
        rows += [(i, axes[i].tolist()), (i + 1, rotated.tolist())]
        expected.update([(i, int(is_linked)), (i + 1, int(is_linked))])
    groups = group_similar_embeddings(
        create_literal_table(spark, rows, EMBEDDING_SCHEMA), block_size=7
    )
    assert collect_row_counts(groups, "vec_id", "n_links") == expected


def test_prunes_distant_block_pairs(spark):
    bounding_boxes = spark.range(300).selectExpr(
        "id AS block", "array(id * 1D) AS low", "array(id + 0.9D) AS high"
    )
    expected_pairs = [
        (block, other)
        for block in range(300)
        for other in (block, block + 1)
        if other < 300
    ]
    assert collect_row_counts(
        find_candidate_block_pairs(bounding_boxes, n_axes=1, epsilon=0.5)
    ) == Counter(expected_pairs)
