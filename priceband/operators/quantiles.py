"""Exact, linearly interpolated quantiles for tables and groups of any size, without a full sort.

Spark's ``percentile`` is exact but holds every distinct value of a group in one task. This module uses
iterative histogram refinement instead. Each pass counts values into ordered buckets, a regular aggregation
with a small shuffle, and the next pass subdivides only the bucket that contains the target rank. A million
values usually take two or three passes, and a trillion four or five.

Nulls are ignored. Callers must replace NaN and infinities with null first.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceband.operators.joins import Lookup
from priceband.operators.skew import HOT_KEY_THRESHOLD, Slices
from priceband.sources.tables import create_literal_table
from priceband.storage import materialize

_BUCKETS_PER_DOUBLING = 64
_BUCKETS_PER_RANGE = 4096

# Bucket index of ``value``. The first pass uses a log scale, which needs no known range (the smallest positive
# double is 2 ** -1074). Later passes use equal-width buckets from ``low`` to ``high``.
_COARSE_BUCKET_EXPR = f"bigint(coalesce(sign(value) * ceil((log2(abs(double(value))) + 1075) * {_BUCKETS_PER_DOUBLING}), 0))"
_FINE_BUCKET_EXPR = f"floor((value - low) / (high - low) * {_BUCKETS_PER_RANGE})"


class Quantile(NamedTuple):
    column: str
    probability: float


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values. ``size`` counts the values in it, ``below`` those less than ``low``."""

    column_no: int
    low: float
    high: float
    size: int
    below: int


class OrderStatistics:
    """Selects values by rank from each column of a table whose columns are all doubles or all bigints.

    Only bucket counts are collected to the driver, and their number does not grow with the table.
    """

    def __init__(self, table: DataFrame):
        self._columns = table.columns
        self._values = table.select(
            F.posexplode(F.array(*table.columns)).alias("column_no", "value")
        )
        self._coarse = _collect_buckets(
            _count_buckets(self._values, ["column_no"], _COARSE_BUCKET_EXPR)
        )
        value_counts = self._coarse.groupby("column_no")["size"].sum()
        self.counts = {
            column: int(value_counts.get(i, 0))
            for i, column in enumerate(table.columns)
        }

    def at(
        self, column_ranks: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], float]:
        """Return the value at each ``(column, rank)``. Ranks are 0-based and are resolved in shared passes."""
        coarse_buckets = self._coarse.groupby("column_no")
        ranges = {
            (name, rank): _find_range_at_rank(
                coarse_buckets.get_group(self._columns.index(name)), rank
            )
            for name, rank in column_ranks
        }
        while unresolved := list(
            dict.fromkeys(
                value_range
                for value_range in ranges.values()
                if value_range.low < value_range.high
            )
        ):
            fine_buckets = self._cut_finer(unresolved).groupby("span_no")
            for (name, rank), value_range in ranges.items():
                if value_range in unresolved:
                    ranges[name, rank] = _find_range_at_rank(
                        fine_buckets.get_group(unresolved.index(value_range)),
                        rank,
                        value_range.below,
                    )
        return {
            column_rank: value_range.low for column_rank, value_range in ranges.items()
        }

    def quantiles(
        self, quantile_specs: Sequence[Quantile]
    ) -> dict[Quantile, float | None]:
        """Return the interpolated quantiles, with None for columns that have no non-null values."""
        ranks = {
            q: q.probability * (self.counts[q.column] - 1)
            for q in quantile_specs
            if self.counts[q.column]
        }
        values_by_rank = self.at(
            (q.column, round_fn(rank))
            for q, rank in ranks.items()
            for round_fn in (math.floor, math.ceil)
        )
        quantiles = dict.fromkeys(quantile_specs)
        for quantile, rank in ranks.items():
            low = values_by_rank[quantile.column, math.floor(rank)]
            high = values_by_rank[quantile.column, math.ceil(rank)]
            # Interpolate from the nearer endpoint to minimize rounding error.
            fraction = rank % 1
            quantiles[quantile] = (
                low + (high - low) * fraction
                if fraction < 0.5
                else high - (high - low) * (1 - fraction)
            )
        return quantiles

    def _cut_finer(self, ranges: Sequence[_ValueRange]) -> pd.DataFrame:
        """Subdivide each range into buckets in one pass. Ranges with few values get one bucket per distinct value."""
        dtype = dict(self._values.dtypes)["value"]
        schema = f"span_no int, column_no int, low {dtype}, high {dtype}, size bigint, below bigint"
        ranges_df = create_literal_table(
            self._values.sparkSession,
            [(i, *value_range) for i, value_range in enumerate(ranges)],
            schema,
        )
        in_range_df = self._values.join(F.broadcast(ranges_df), "column_no").where(
            "value >= low AND value <= high"
        )
        bucket_expr = f"if(size <= {_BUCKETS_PER_RANGE}, value, {_FINE_BUCKET_EXPR})"
        return _collect_buckets(
            _count_buckets(in_range_df, ["span_no", "column_no"], bucket_expr)
        )


def exact_quantiles(
    df: DataFrame, quantile_specs: Sequence[Quantile]
) -> dict[Quantile, float | None]:
    """Compute global quantiles in shared passes, with None for columns that have no non-null values."""
    columns = dict.fromkeys(quantile.column for quantile in quantile_specs)
    return OrderStatistics(
        df.select(*(F.col(column).cast("double") for column in columns))
    ).quantiles(quantile_specs)


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    (value,) = exact_quantiles(df, [Quantile(column, probability)]).values()
    return value


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Group by ``keys`` and compute ``<column>_median`` for each column, plus ``extra_aggs``.

    No task holds more than ``hot_key_threshold`` values of a group: for hot keys, only values inside a narrow
    bracket around the median are collected, and the rest are counted. ``df`` must have a ``row_id`` column
    and is scanned more than once.
    """
    brackets = find_median_brackets(df, keys, columns, hot_key_threshold)
    bracketed_df = (
        brackets.attach(df) if brackets.n_rows else _add_null_brackets(df, columns)
    )
    return bracketed_df.groupBy(*keys).agg(
        *(_median(column, hot_key_threshold) for column in columns), *extra_aggs
    )


def expanding_medians(
    df: DataFrame,
    key: str,
    period_col: str,
    column: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Compute ``<column>_median`` per key and period over all earlier periods, omitting each key's first period.

    Each key's values are sorted once, with hot keys split into consecutive slices. Cumulative counts by slice
    and period locate the slice containing each median and its rank in that slice. ``df`` must not contain nulls.
    """
    slices = Slices.fit(df, key, [column, "row_id"], hot_key_threshold)
    entry = F.struct(F.col(column).alias("value"), F.col(period_col).alias("period"))
    sliced_df = df.groupBy(key, (slices.index if slices else F.lit(0)).alias("slice"))
    sliced_df = materialize(
        sliced_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )

    counts_df = (
        sliced_df.withColumn("period", F.explode("entries.period"))
        .groupBy(key, "slice", "period")
        .count()
    )
    periods_df = counts_df.select(key, "period").distinct()
    grid_df = (
        sliced_df.select(key, "slice")
        .join(periods_df, key)
        .join(counts_df, [key, "slice", "period"], "left")
    )

    # The date range and the number of slices bound the partition size of these windows.
    def sum_preceding(value_col: str, partition_col: str, order_col: str) -> Column:
        preceding_window = (
            Window.partitionBy(key, partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value_col).over(preceding_window))

    total = F.sum("size").over(Window.partitionBy(key, "period"))
    count_exprs = {"below": sum_preceding("size", "period", "slice"), "total": total}
    ranks_df = (
        grid_df.repartition(key)
        .withColumn("size", sum_preceding("count", "slice", "period"))
        .withColumns(count_exprs)
    )
    ranks_df = ranks_df.withColumn(
        "rank", F.expr("explode(array((total - 1) div 2 - below, total div 2 - below))")
    )
    target_ranks_df = ranks_df.where("rank >= 0 AND rank < size").groupBy(key, "slice")
    target_ranks_df = target_ranks_df.agg(
        F.collect_list(F.struct("period", "rank")).alias("wanted")
    )
    middle_value_expr = (
        "filter(entries, entry -> entry.period < w.period)[int(w.rank)].value"
    )
    middle_values_df = sliced_df.join(target_ranks_df, [key, "slice"]).selectExpr(
        key,
        f"inline(transform(wanted, w -> struct(w.period AS `{period_col}`, {middle_value_expr} AS value)))",
    )
    return middle_values_df.groupBy(key, period_col).agg(
        F.avg("value").alias(f"{column}_median")
    )


def find_median_brackets(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], hot_key_threshold: int
) -> Lookup:
    """Bound each hot key's median by ``<column>_low`` and ``_high``, with at most ``hot_key_threshold`` values between."""
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_between"))
        .where(F.col("_between") > hot_key_threshold)
    )
    brackets = Lookup.of(
        _add_null_brackets(hot_keys_df, columns), keys, match_nulls=True
    )
    while (
        columns
        and brackets.n_rows
        and not brackets.table.where(F.col("_between") > hot_key_threshold).isEmpty()
    ):
        hot_rows_df = brackets.attach(df).where("_between IS NOT NULL")
        brackets = Lookup.of(
            _narrow_brackets(hot_rows_df, keys, columns), keys, match_nulls=True
        )
    return brackets


def _add_null_brackets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"double(NULL) AS `{column}_{bound}`"
            for column in columns
            for bound in ("low", "high")
        ),
    )


def _median(column: str, hot_key_threshold: int) -> Column:
    """Build an aggregate that averages the two middle values, each inside the bracket or on one of its bounds."""
    value = f"double(`{column}`)"
    low = f"`{column}_low`"
    high = f"`{column}_high`"
    values_in_bracket = f"sort_array(collect_list(if({value} <= {low} OR {value} >= {high}, NULL, {value})))"

    def build_middle_expr(round_fn: str) -> str:
        index = f"{round_fn}((count({value}) - 1) / 2) - count_if({value} <= {low})"
        return f"if({index} < 0, min({low}), coalesce(get({values_in_bracket}, int(least({index}, {hot_key_threshold}))), min({high})))"

    return F.expr(
        f"({build_middle_expr('floor')} + {build_middle_expr('ceil')}) / 2"
    ).alias(f"{column}_median")


def _narrow_brackets(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Narrow each bracket, in one pass, to the one or two buckets that contain the group's middle values."""
    struct_exprs = ", ".join(
        f"struct({i} AS column_no, double(`{column}`) AS value, `{column}_low` AS low, `{column}_high` AS high)"
        for i, column in enumerate(columns)
    )
    bucket_expr = f"""CASE
        WHEN low IS NULL THEN {_COARSE_BUCKET_EXPR}
        WHEN value < low THEN -1
        WHEN value > high THEN {_BUCKETS_PER_RANGE + 1}
        WHEN low = high THEN 0
        ELSE {_FINE_BUCKET_EXPR} END"""
    buckets_df = _count_buckets(
        df.selectExpr(*keys, f"inline(array({struct_exprs}))"),
        [*keys, "column_no"],
        bucket_expr,
    )

    # The number of buckets bounds this window's partition size. Ranks are 1-based; the median may fall between two.
    group_window = Window.partitionBy(*keys, "column_no")
    rank_exprs = {
        "last": F.sum("size").over(group_window.orderBy("low")),
        "middle": (F.sum("size").over(group_window) + 1) / 2,
    }
    bound_exprs = {
        "low": F.expr("if(last <= middle, high, low)"),
        "high": F.expr("if(first >= middle, low, high)"),
    }
    median_buckets_df = (
        buckets_df.withColumns(rank_exprs)
        .withColumn("first", F.expr("last - size + 1"))
        .where("last >= floor(middle) AND first <= ceil(middle)")
        .withColumns(bound_exprs)
    )
    return median_buckets_df.groupBy(*keys).agg(
        F.expr("max(if(low < high, size, 0)) AS _between"),
        *(
            F.expr(f"min(low) FILTER (WHERE column_no = {i}) AS `{name}_low`")
            for i, name in enumerate(columns)
        ),
        *(
            F.expr(f"max(high) FILTER (WHERE column_no = {i}) AS `{name}_high`")
            for i, name in enumerate(columns)
        ),
    )


def _count_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    grouped = values_df.where("value IS NOT NULL").groupBy(
        *keys, F.expr(bucket_expr).alias("bucket")
    )
    return grouped.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )


def _collect_buckets(buckets_df: DataFrame) -> pd.DataFrame:
    return buckets_df.toArrow().to_pandas().sort_values("low")


def _find_range_at_rank(
    buckets_pdf: pd.DataFrame, rank: int, rank_offset: int = 0
) -> _ValueRange:
    """Return the bucket containing ``rank``, given sorted buckets with ``rank_offset`` values before the first."""
    cumulative_counts = rank_offset + buckets_pdf["size"].to_numpy().cumsum()
    index = cumulative_counts.searchsorted(rank, side="right")
    column_no, low, high, size = (
        buckets_pdf[name].iloc[index].item()
        for name in ("column_no", "low", "high", "size")
    )
    return _ValueRange(column_no, low, high, size, int(cumulative_counts[index]) - size)
