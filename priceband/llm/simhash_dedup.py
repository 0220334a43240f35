"""Near-duplicate detection with SimHash, using a similarity join on a segment-popcount embedding.

Each fingerprint is split into segments and embedded as the popcount of each segment. Flipping a bit changes one
count by one, so the Manhattan distance between two points is a lower bound on their fingerprints' Hamming distance.

Candidate pairs within distance d are found with d + 1 grids of cell width d + 1, each offset by one from the
previous grid. A unit step crosses a cell boundary in only one grid, so such pairs share a cell in at least one.
Oversized cells are subdivided in the same way, using the boundaries their grid does not have yet. Within a cell,
pairs are filtered by Manhattan distance and then verified by Hamming distance.

The counts are unary-encoded in a single long, with one bit per boundary. A cell key is then the point ANDed with
the grid's boundary mask, and the Manhattan distance is the number of differing bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.llm.batches import (
    ranges,
    segment_sums,
    split_words,
    text_slices,
    unpack_binary,
)
from priceband.llm.components import label_connected_components, union_edges
from priceband.llm.rows import content_hash, unique_column_name, join_results
from priceband.llm.tables import Store, scratch_tables, materialize
from priceband.operators.joins import Lookup

HASH_SEED = 42

_SLICE_BYTES = 1 << 20

# Stop subdividing cells if it would exceed this many grids. Cells that are still oversized are compared in tiles.
_MAX_GRIDS = 256


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint as a long, with each bit set if more than half of the shingle hashes set it.

    ASCII letters are lowercased, and each shingle is hashed with XXH64 as its space-joined words. A text shorter
    than ``shingle_words`` forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        slices = text_slices(texts, _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(texts[rows], shingle_words) for rows in slices]
            )
        )

    return fingerprint_udf(text)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. This also applies to texts
    without words and to duplicate rows. ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = materialize(
        docs.select(id_col, simhash(text_col, shingle_words)).toDF("id", "fingerprint"),
        "simhash",
    )
    groups = group_fingerprints(fingerprints, max_distance)
    return groups.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group: the one with the smallest id.

    Null ids sort last, a content hash breaks ties between texts with the same id, and exact duplicates are
    reduced to one row.
    """
    key = content_hash(id_col, text_col)
    sort_key = F.struct(
        F.isnull(id_col).alias("last"), F.col(id_col).alias("id"), key.alias("key")
    )
    key_col = unique_column_name(docs, "key")
    with scratch_tables(docs.sparkSession, "simhash") as store:
        fingerprints = store(
            docs.select(sort_key, simhash(text_col, shingle_words)).toDF(
                "id", "fingerprint"
            )
        )
        groups = (
            group_fingerprints(fingerprints, max_distance)
            .groupBy("id", "component_id")
            .count()
        )
        duplicates = groups.filter("id != component_id OR count > 1")
        duplicates = materialize(
            duplicates.selectExpr(
                f"id.key AS {key_col}", "id = component_id AS one_stays"
            ),
            "near-duplicates",
        )

    keyed_docs = docs.withColumn(key_col, key)
    if not duplicates.filter("one_stays").isEmpty():
        # Partial aggregation deduplicates rows within each task before the shuffle.
        keyed_docs = keyed_docs.dropDuplicates([key_col])
    return keyed_docs.join(duplicates.filter("NOT one_stays"), key_col, "anti").drop(
        key_col
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    cell_size: int = 1024,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``id`` and ``fingerprint``.

    Identical fingerprints are deduplicated first. A cell with more than ``cell_size`` points is oversized.
    ``segment_bits`` and ``cell_size`` affect performance but not the result.
    """
    if 64 % segment_bits or segment_bits > 32 or max_distance < 0:
        raise ValueError(
            "Segments must have 1, 2, 4, 8, 16 or 32 bits, and the distance must not be negative."
        )
    with scratch_tables(fingerprints.sparkSession, "simhash") as store:
        nodes = store(
            fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
                F.min("id").alias("smallest_id")
            )
        )
        points = nodes.select(
            "node", _unary_segment_popcounts("node", segment_bits).alias("point")
        )
        cells = reduce(
            DataFrame.union,
            _assign_grid_cells(points, max_distance, segment_bits, cell_size, store),
        )
        edges = _build_tiles(cells, cell_size).mapInArrow(
            lambda tiles: _build_spanning_forests(tiles, max_distance),
            "node long, other long",
        )
        labels = Lookup.of(
            label_connected_components(nodes, edges).toDF(
                "fingerprint", "component_id"
            ),
            ["fingerprint"],
        )
    return labels.attach(fingerprints, "id")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    text_bytes, lengths = unpack_binary(
        pc.binary_join_element_wise(words, "", " "), np.uint8
    )
    offsets = np.append(0, np.cumsum(lengths))
    widths = np.minimum(word_counts, shingle_words)
    n_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = ranges(np.cumsum(word_counts) - word_counts, n_shingles)
    spans = map(
        slice,
        offsets[starts].tolist(),
        (offsets[starts + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    shingles = map(text_bytes.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    ).view(np.int64)

    fingerprints = np.zeros(len(word_counts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * segment_sums((hashes >> bit) & 1, n_shingles) > n_shingles
        ).astype(np.int64) << bit
    return fingerprints


def _unary_segment_popcounts(fingerprint_col: str, segment_bits: int) -> Column:
    """Replace each segment with its popcount in unary, so that a count of n sets the segment's lowest n bits."""
    segment_mask = (1 << segment_bits) - 1
    popcounts = {
        offset: f"bit_count(shiftright({fingerprint_col}, {offset}) & {segment_mask}L)"
        for offset in range(0, 64, segment_bits)
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
            for offset, count in popcounts.items()
        )
    )


def _shifted_grid_masks(
    parent_mask: int, n_shifts: int, segment_bits: int
) -> list[int]:
    """Return ``n_shifts`` masks that extend ``parent_mask`` by distributing its unset boundary bits round-robin.

    The assignment is rotated by one segment at each unary level.
    """
    n_segments = 64 // segment_bits
    positions = product(range(segment_bits), range(n_segments))
    bit_order = [
        (segment - level) % n_segments * segment_bits + level
        for level, segment in positions
    ]
    unset_bits = [1 << bit for bit in bit_order if not parent_mask >> bit & 1]
    return [parent_mask | sum(unset_bits[shift::n_shifts]) for shift in range(n_shifts)]


def _assign_grid_cells(
    points: DataFrame,
    max_distance: int,
    segment_bits: int,
    cell_size: int,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield the points at each subdivision depth with their boundary mask (``walls``) and ``cell`` key.

    ``count`` is null unless the cell is oversized.
    """
    n_shifts, grids = max_distance + 1, [0]
    points = points.withColumn("grid", F.lit(0))
    while True:
        grids = [
            child_mask
            for parent_mask in grids
            for child_mask in _shifted_grid_masks(parent_mask, n_shifts, segment_bits)
        ]
        masks = F.lit(np.array(grids, np.uint64).view(np.int64))
        assigned = points.withColumn(
            "grid",
            F.expr(
                f"explode(sequence(grid * {n_shifts}, grid * {n_shifts} + {n_shifts - 1}))"
            ),
        )
        assigned = assigned.withColumn("walls", masks[F.col("grid")]).withColumn(
            "cell", F.expr("point & walls")
        )
        cell_counts = assigned.groupBy("walls", "cell").count()
        oversized_cells = Lookup.of(
            cell_counts.filter(F.col("count") > cell_size), ["walls", "cell"]
        )
        assigned = oversized_cells.attach(assigned, "node")
        if not oversized_cells.n_rows or not 1 < len(grids) * n_shifts <= _MAX_GRIDS:
            yield assigned
            return
        yield assigned.filter("count IS NULL")
        points = store(assigned.dropna(subset="count").select("node", "point", "grid"))


def _build_tiles(cells: DataFrame, cell_size: int) -> DataFrame:
    """Split each cell into comparison tiles of up to roughly ``cell_size`` points per side.

    ``left`` is to be compared with ``right``, or with itself if ``right`` is empty.
    """
    salted = cells.withColumn(
        "parts", F.ceil(F.coalesce("count", F.lit(1)) / cell_size)
    )
    salted = salted.selectExpr(
        "*",
        "pmod(xxhash64(node), parts) AS part",
        "explode(sequence(0, parts - 1)) AS partner",
    )
    tiles = salted.groupBy(
        "walls", "cell", F.least("part", "partner"), F.greatest("part", "partner")
    ).agg(
        F.expr(
            "flatten(collect_list(if(part <= partner, array(node, point), NULL)))"
        ).alias("left"),
        F.expr(
            "flatten(collect_list(if(part > partner, array(node, point), NULL)))"
        ).alias("right"),
    )
    return tiles.select("left", "right").filter("size(left) + size(right) > 2")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest of each tile's near-duplicate graph."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            nodes, points = (
                np.concatenate([left.values, right.values])
                .view(np.uint64)
                .reshape(-1, 2)
                .T.copy()
            )
            n_left = len(left) // 2
            start = n_left if len(right) else 0
            src, dst = np.nonzero(
                np.bitwise_count(points[:n_left, None] ^ points[start:]) <= max_distance
            )
            dst += start
            is_match = (src < dst) & (
                np.bitwise_count(nodes[src] ^ nodes[dst]) <= max_distance
            )
            if is_match.any():
                roots = np.arange(len(nodes))
                union_edges(roots, src[is_match], dst[is_match])
                edges.append(
                    np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]].view(
                        np.int64
                    )
                )
        yield pa.record_batch(list(np.hstack(edges)), ["node", "other"])
