"""Utilities for skewed tables, where a single key may account for a large fraction of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from priceband.functions.draws import uniform
from priceband.functions.ordering import sort_key

# Keys with more rows than this are treated as hot and split across tasks.
HOT_KEY_THRESHOLD = 100_000

# Limits on the hot-key metadata that is broadcast. Any key outside the top MAX_HOT_KEYS holds less
# than 0.01% of the rows and is processed unsplit by a regular sort or join, which can spill to disk.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 16_384


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a stored table has at least one partition per core before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, including nulls. A collision only causes a cold key to be treated as hot."""
    return F.xxhash64(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_threshold: int = HOT_KEY_THRESHOLD
) -> dict[int, int]:
    """Return the row count of each hot key, indexed by ``key_hash``."""
    counts_df = (
        df.groupBy(key_hash(keys).alias("key"))
        .count()
        .filter(F.col("count") > hot_threshold)
    )
    return dict(counts_df.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS).collect())


@dataclass(frozen=True)
class Slices:
    """Splits the ordered rows of each hot key into contiguous slices small enough for one task.

    A window partitioned by ``(key, index)`` is not skewed. The caller is responsible for carrying
    over any state the window needs from earlier slices, using a small summary of each slice.
    """

    is_hot: Column
    index: Column

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        hot_threshold: int = HOT_KEY_THRESHOLD,
        min_rows: int = 1,
        hot_key_counts: Mapping[int, int] | None = None,
    ) -> "Slices | None":
        """Choose slice boundaries from a sample, like a range partitioner. Return None if no key is hot.

        ``order`` must be unique within a key. Each interior slice of a key has at least ``min_rows``
        rows, because it contains at least that many sampled rows. Pass the result of ``find_hot_keys``
        as ``hot_key_counts`` to avoid recomputing it.
        """
        hot_key_counts = (
            find_hot_keys(df, [key], hot_threshold)
            if hot_key_counts is None
            else hot_key_counts
        )
        if not hot_key_counts:
            return None
        is_hot = key_hash([key]).isin(list(hot_key_counts))
        position = sort_key([key, *order])
        rows_per_slice = max(
            hot_threshold, math.ceil(sum(hot_key_counts.values()) / MAX_SLICES)
        )
        samples_per_slice = max(min_rows, 16)
        sample_df = df.filter(
            is_hot
            & (uniform(0, "slices", key, *order) < samples_per_slice / rows_per_slice)
        )
        sample_df = sample_df.select(position.alias("position"))
        sorted_samples = sorted(
            sample_df.select("position", F.to_json("position")).collect()
        )
        boundaries = [
            position_json
            for _, position_json in sorted_samples[samples_per_slice::samples_per_slice]
        ]
        boundary_array_type = ArrayType(sample_df.schema["position"].dataType)
        boundary_array = F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), boundary_array_type
        )
        return cls(
            is_hot,
            F.when(
                is_hot, _bisect_right(boundary_array, len(boundaries), position)
            ).otherwise(0),
        )


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    strides = [1 << bit for bit in reversed(range(max(size, 1).bit_length()))]
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda count, stride: F.when(
            F.get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count),
    )
