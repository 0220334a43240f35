"""Sorting, row numbering and gap detection for the history as panel data (product by date)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceband.functions.ordering import TIME_ORDER, sort_key
from priceband.operators.joins import Lookup
from priceband.operators.ranks import add_exclusive_cumsum
from priceband.operators.skew import HOT_KEY_THRESHOLD, Slices

PANEL_ORDER = ("product_id", *TIME_ORDER)


def panel_sort(df: DataFrame) -> DataFrame:
    """Sort by product, date and row id, nulls last. Range partitioning splits hot products evenly."""
    return df.orderBy(*map(F.asc_nulls_last, PANEL_ORDER))


def add_panel_positions(parquet_df: DataFrame) -> DataFrame:
    """Add 1-based ``panel_position`` and ``product_position`` to the saved output of ``panel_sort``.

    ``parquet_df`` must be read directly from Parquet. A row's position is its index within its file
    plus the row counts of the preceding files, which avoids sorting the rows again.
    """
    indexed_df = parquet_df.withColumns(
        {
            "_file": F.xxhash64("_metadata.file_name"),
            "_index": F.col("_metadata.row_index"),
        }
    )
    file_stats_df = indexed_df.groupBy("_file").agg(
        F.min(F.when(F.col("_index") == 0, sort_key(PANEL_ORDER))).alias("start"),
        F.count("*").alias("size"),
    )
    file_offsets_df = add_exclusive_cumsum(
        file_stats_df, "_start", "size", ["start"]
    ).select("_file", "_start")
    numbered_df = Lookup.of(file_offsets_df, ["_file"]).attach(indexed_df)
    numbered_df = numbered_df.withColumn(
        "panel_position", F.col("_start") + F.col("_index") + 1
    )

    first_positions_df = numbered_df.groupBy("product_id").agg(
        F.min("panel_position").alias("_first")
    )
    numbered_df = Lookup.of(
        first_positions_df, ["product_id"], match_nulls=True
    ).attach(numbered_df)
    product_position = F.col("panel_position") - F.col("_first") + 1
    return numbered_df.select(
        *parquet_df.columns,
        "panel_position",
        product_position.alias("product_position")
    )


def gap_report(
    history_df: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Report missing days, duplicate days and late-arriving rows per product, ignoring rows with a null date."""
    valid_df = history_df.filter("product_id IS NOT NULL AND dt IS NOT NULL")
    daily_df = (
        _flag_late_rows(
            valid_df.select("product_id", "dt", "row_id"), hot_key_threshold
        )
        .groupBy("product_id", "dt")
        .agg(F.count("*").alias("n_rows"), F.count_if("late").alias("late_rows"))
    )
    # This window sees one row per product and day, so the date range bounds its partition size.
    previous_day = F.lag("dt").over(Window.partitionBy("product_id").orderBy("dt"))
    gap = F.coalesce(F.datediff("dt", previous_day) - 1, F.lit(0)).cast("bigint")
    return (
        daily_df.withColumn("gap", gap)
        .groupBy("product_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_days"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            F.count_if(F.col("n_rows") > 1).alias("repeated_days"),
            F.sum("late_rows").alias("late_rows"),
        )
    )


def _flag_late_rows(df: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Add a ``late`` flag, true if the row arrived after a later-dated row of the same product."""
    slices = Slices.fit(df, "product_id", ["row_id"], hot_key_threshold)
    if slices is None:
        running_max_dt = F.max("dt").over(
            Window.partitionBy("product_id").orderBy("row_id")
        )
        return df.withColumn("late", F.col("dt") < running_max_dt)

    keys = ["product_id", "slice"]
    df = df.withColumn("slice", slices.index)
    preceding_window = (
        Window.partitionBy("product_id")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        df.filter(slices.is_hot)
        .groupBy(*keys)
        .agg(F.max("dt").alias("dt"))
        .select(*keys, F.max("dt").over(preceding_window).alias("latest_before"))
    )
    running_max_dt = F.greatest(
        F.max("dt").over(Window.partitionBy(*keys).orderBy("row_id")), "latest_before"
    )
    return (
        Lookup.of(preceding_max_df, keys)
        .attach(df)
        .withColumn("late", F.col("dt") < running_max_dt)
    )
