"""Connected components of a near-duplicate graph, supporting components of any size and shape."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceband.operators.joins import Lookup
from priceband.storage import materialize

# Maximum number of Arrow batches of edges that a task contracts at once.
_MAX_BUFFERED_BATCHES = 64


def label_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the ``smallest_id`` of each ``node`` with the minimum over its connected component.

    ``edges`` has the columns ``node`` and ``other``; it is undirected and may contain duplicates. Null ids are
    ignored, so a component has a null label only if all of its ids are null.
    """
    root_lookup = Lookup.of(_compute_star_edges(edges).toDF("node", "root"), ["node"])
    with_roots = root_lookup.attach(nodes, "node").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(
        F.min("smallest_id").alias("label"), F.count("*").alias("size")
    )
    labelled = Lookup.of(components.filter("size > 1").drop("size"), ["root"]).attach(
        with_roots, "node"
    )
    return labelled.withColumn("smallest_id", F.coalesce("label", "smallest_id")).drop(
        "root", "label"
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on ``roots`` in place. Tasks use this to reduce their edges to one per node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _compute_star_edges(raw_edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node (``high``) to its root (``low``), the smallest node in its component.

    Each task first contracts its local edges. The large-star and small-star steps of Kiveris et al. (2014) then
    alternate, halving path lengths in each iteration without increasing the edge count. High-degree nodes are
    pre-aggregated and use a salted join to handle skew.
    """
    edges = raw_edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges = materialize(
        edges.filter("high != low")
        .distinct()
        .mapInArrow(_contract_edges, edges.schema)
        .distinct()
    )
    while not _is_star_forest(edges):
        large_star = _min_neighbour_lookup(edges, "low").attach(edges, "high")
        edges = materialize(
            large_star.select(
                "high", F.coalesce("lowest", "low").alias("low")
            ).distinct()
        )
        small_star = _min_neighbour_lookup(edges, "high").attach(edges, "low")
        edges = materialize(
            small_star.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into a star forest with the same connectivity."""
    for edges in map(pa.Table.from_batches, batched(batches, _MAX_BUFFERED_BATCHES)):
        nodes, endpoints = np.unique(
            [edges["high"].to_numpy(), edges["low"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_edges(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"high": nodes, "low": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup.of(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"), [join_key]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high AND degree > 1").count() == 0
