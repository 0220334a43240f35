"""Cumulative sums and row numbers that scale to arbitrarily large tables and groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from priceband.storage import materialize


def add_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value_col: Column | str,
    order_by: Sequence[Column | str],
    within: str | None = None,
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, optionally grouped by ``within``.

    ``order_by`` must be unique within each group. Rows are range-partitioned and each partition is summed
    separately, so large groups are split across tasks. At most one group carries over into each partition,
    which bounds the size of the broadcast.
    """
    group_cols = [within] if within else []
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Wrap the group key in a struct to make the join null-safe.
    partitioned_df = partitioned_df.withColumn(
        "_group", F.struct(within) if within else F.lit(0)
    )

    totals_df = partitioned_df.groupBy("_group", "_range").agg(
        F.sum(value_col).alias("_total")
    )
    offsets_df = totals_df.select(
        "_group",
        "_range",
        F.sum("_total")
        .over(_preceding_rows_window(["_group"], ["_range"]))
        .alias("_carry"),
    )
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df.dropna(subset="_carry")), ["_group", "_range"], "left"
    )
    partition_cumsum = F.sum(value_col).over(
        _preceding_rows_window(["_group", "_range"], order_by)
    )
    return joined_df.select(
        *df.columns,
        (F.zeroifnull("_carry") + F.zeroifnull(partition_cumsum)).alias(output_col)
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
