"""Sharding by vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011).

Each group of documents is a vector of bytes, tokens and rows, normalized by the mean load per shard. It is assigned
to the shard whose remaining capacity has the highest dot product with that vector.

The few heavy groups are assigned first, largest to smallest. The rest are hash-partitioned into lanes that are packed
in parallel, each into its own share of the remaining capacity. Each lane makes multiple largest-to-smallest passes,
because small groups can only fill a shard that is low on rows while it still has byte capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.llm.rows import (
    byte_count,
    content_hash,
    unique_column_name,
    join_results_with_row_number,
    word_count,
)
from priceband.llm.tables import Store, scratch_tables, materialize
from priceband.operators.arrays import to_matrix
from priceband.operators.joins import Lookup
from priceband.operators.ranks import add_exclusive_cumsum

_MEASURES = ("bytes", "tokens", "rows")

# A group is heavy if it exceeds this fraction of a shard in any measure, so there are fewer than
# 3 / _HEAVY_GROUP_FRACTION heavy groups per shard.
_HEAVY_GROUP_FRACTION = 1 / 32


def document_size(text: Column | str) -> Column:
    """Return the number of bytes a text occupies in a shard, including a one-byte separator."""
    return byte_count(text) + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int = 8,
    group_col: str | None = None,
    tokens_col: str | None = None,
    lane_groups: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index in the shard in deterministic random order.

    Rows with the same ``group_col`` (by default, the same text) share a shard. Token counts come from ``tokens_col``
    if given, otherwise from word counts. Bytes are the hard constraint: a group goes to a shard with enough free
    bytes or, if there is none, to the one with the most. Groups are never split, so a group that exceeds the shard
    capacity makes its shard the largest. Each task packs about ``lane_groups`` groups at a time.

    Null text counts only its separator byte, and null token counts are treated as 0. Nulls form a single group.
    Duplicate rows each get a slot. Ties are broken by hash between groups and by lowest index between shards.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key = content_hash(id_col, text_col, *([group_col] if group_col else []))
    tokens = F.zeroifnull(tokens_col) if tokens_col else word_count(text_col)
    doc_sizes = docs.select(
        key,
        content_hash(group_col or text_col),
        document_size(text_col),
        tokens,
        F.lit(1),
    )
    with scratch_tables(docs.sparkSession, "shards") as store:
        key_totals = store(
            doc_sizes.toDF("key", "group", *_MEASURES)
            .groupBy("key", "group")
            .agg(*_measure_sums())
        )
        groups = store(key_totals.groupBy("group").agg(*_measure_sums()))
        shard_lookup = Lookup.of(
            _assign_groups_to_shards(groups, n_shards, lane_groups, store), ["group"]
        )
        key_totals = shard_lookup.attach(
            key_totals.select("key", "group", "rows"), "key"
        ).drop("group")
        slots = materialize(
            add_exclusive_cumsum(key_totals, "slot", "rows", ["key"], within="shard"),
            "shards",
        )
    row_num_col = unique_column_name(docs, "copy")
    sharded = join_results_with_row_number(
        docs, key, slots.withColumnRenamed("rows", "count"), row_num_col
    )
    return sharded.withColumn("slot", F.col("slot") + F.col(row_num_col)).drop(
        row_num_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def bin_pack_vectors(
    demands: np.ndarray, capacity: np.ndarray, n_passes: int = 1
) -> np.ndarray:
    """Assign each row of ``demands`` to a bin (a row index of ``capacity``). Column 0 is the hard constraint."""
    remaining = capacity.copy()
    bins = np.empty(len(demands), np.int32)
    largest_first = np.argsort(-demands.sum(axis=1), kind="stable")
    for item in np.concatenate(
        [largest_first[pass_idx::n_passes] for pass_idx in range(n_passes)]
    ):
        demand = demands[item]
        scores = remaining.dot(demand)
        best_bin = scores.argmax()
        if remaining[best_bin, 0] < demand[0]:
            fits = remaining[:, 0] >= demand[0]
            best_bin = (
                np.where(fits, scores, -np.inf).argmax()
                if fits.any()
                else remaining[:, 0].argmax()
            )
        remaining[best_bin] -= demand
        bins[item] = best_bin
    return bins


def _measure_sums() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in _MEASURES]


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, lane_groups: int, store: Store
) -> DataFrame:
    n_groups, *totals = groups.agg(F.count("*"), *_measure_sums()).first()
    mean_load = np.array([total or 1 for total in totals], np.float64) / n_shards
    is_heavy = (
        F.greatest(
            *(
                F.col(measure) / float(mean)
                for measure, mean in zip(_MEASURES, mean_load)
            )
        )
        > _HEAVY_GROUP_FRACTION
    )

    loads = np.zeros((n_shards, len(_MEASURES)))
    heavy_groups = store(_bin_pack_lanes(groups.filter(is_heavy), 1, mean_load, loads))
    for shard, *load in heavy_groups.groupBy("shard").agg(*_measure_sums()).collect():
        loads[shard] = np.array(load, np.float64) / mean_load
    light_groups = _bin_pack_lanes(
        groups.filter(~is_heavy),
        max(math.ceil(n_groups / lane_groups), 1),
        mean_load,
        loads,
    )
    return heavy_groups.union(light_groups).select("group", "shard")


def _bin_pack_lanes(
    groups: DataFrame, n_lanes: int, mean_load: np.ndarray, loads: np.ndarray
) -> DataFrame:
    """Add ``shard``. Each lane distributes its total load across shards in proportion to their free capacity."""
    free_capacity = np.maximum(1 - loads, 1e-12)
    free_capacity /= free_capacity.sum(axis=0)

    def pack_lane(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns("lane").sort_by("group")
        demands = to_matrix(table, _MEASURES) / mean_load
        # Rotate the shard order per lane so that the lanes' largest groups do not all land in the first shard.
        shards = np.roll(np.arange(len(free_capacity), dtype=np.int32), -key[0].as_py())
        n_passes = (
            1
            if demands.max() > _HEAVY_GROUP_FRACTION
            else math.isqrt(len(demands)) // 2 + 1
        )
        bins = bin_pack_vectors(
            demands, free_capacity[shards] * demands.sum(axis=0), n_passes
        )
        return table.append_column("shard", pa.array(shards[bins]))

    lanes = groups.withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(n_lanes))
    ).groupBy("lane")
    return lanes.applyInArrow(pack_lane, f"{groups.schema.toDDL()}, shard int")
