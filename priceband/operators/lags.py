"""Per-product lag features: row-based lags for the history, last known values for scoring rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from priceband.functions.numeric import null_to_false
from priceband.functions.ordering import TIME_ORDER, last_non_null
from priceband.operators.joins import Lookup
from priceband.operators.missing import nullify_non_finite
from priceband.operators.skew import HOT_KEY_THRESHOLD, Slices
from priceband.schema import TIME_SERIES_COLUMNS
from priceband.storage import materialize

LAGS = (1, 7, 14)


def lag_column_name(column: str, lag: int, group: str = "product_id") -> str:
    return f"{column}_lag_{lag}_{group}"


LAG_FEATURES = tuple(
    lag_column_name(column, lag) for column in TIME_SERIES_COLUMNS for lag in LAGS
)
LAST_VALUES = tuple(f"last_{column}" for column in TIME_SERIES_COLUMNS)


def add_lags(
    df: DataFrame,
    columns: Sequence[str] = TIME_SERIES_COLUMNS,
    lags: Sequence[int] = LAGS,
    group: str = "product_id",
    order: Sequence[str] = TIME_ORDER,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    hot_keys: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add lags of each column within ``group``. Offsets are measured in rows, not days.

    All lags share one shuffle. Hot keys are split into consecutive slices, each padded with the last
    rows of the previous slice. Rows with a null group get null lags, and non-finite doubles become
    null. ``hot_keys`` is an optional precomputed ``find_hot_keys`` result for ``group``.
    """
    slices = Slices.fit(df, group, order, hot_key_threshold, max(lags), hot_keys)
    sliced_df = nullify_non_finite(df).withColumns(
        {"_slice": slices.index if slices else F.lit(0), "_borrowed": F.lit(False)}
    )
    slice_window = Window.partitionBy(group, "_slice")
    if slices:
        reverse_row_number = F.row_number().over(
            slice_window.orderBy(*map(F.desc_nulls_first, order))
        )
        overlap_df = sliced_df.filter(slices.is_hot).withColumn(
            "_from_end", reverse_row_number
        )
        overlap_df = overlap_df.filter(F.col("_from_end") <= max(lags)).drop(
            "_from_end"
        )
        sliced_df = sliced_df.unionByName(
            overlap_df.withColumns(
                {"_slice": F.col("_slice") + 1, "_borrowed": F.lit(True)}
            )
        )

    lag_window = slice_window.orderBy(*map(F.asc_nulls_last, order))
    lag_exprs = {}
    for column in columns:
        value = F.when(F.col(group).isNotNull(), F.col(column).cast("double"))
        lag_exprs |= {
            lag_column_name(column, lag, group): F.lag(value, lag).over(lag_window)
            for lag in lags
        }
    return (
        sliced_df.withColumns(lag_exprs)
        .filter(~F.col("_borrowed"))
        .drop("_slice", "_borrowed")
    )


def recompute_affected_lags(history_df: DataFrame, is_new: Column) -> DataFrame:
    """Run ``add_lags`` incrementally, for only the product-days whose lags the new rows may have changed.

    A day is affected if it has new rows or starts within the maximum lag after a day that does. Only
    the affected days and their lookback days are re-sorted.
    """
    keys = ["product_id", "dt"]
    daily_df = history_df.groupBy(*keys).agg(
        F.count("*").alias("size"), F.bool_or(is_new).alias("has_new")
    )
    required_days = Lookup.of(
        find_affected_periods(daily_df, "dt").select(*keys, "revised"),
        keys,
        match_nulls=True,
    )
    lag_input_df = materialize(
        required_days.attach(history_df).filter("revised IS NOT NULL")
    )
    return add_lags(lag_input_df).filter("revised").drop("revised")


def find_affected_periods(periods_df: DataFrame, period_col: str) -> DataFrame:
    """Return each product's periods that are within the maximum lag of a period with new rows.

    ``periods_df`` needs a ``size`` row count and a ``has_new`` flag. ``revised`` is true for periods that
    contain or follow new rows, and false for periods needed only as lookback.
    """
    # These windows see one row per product and period, so the date range bounds their partition size.
    product_window = Window.partitionBy("product_id")
    for flag_col, order in {
        "revised": F.asc_nulls_last(period_col),
        "looked_at": F.desc_nulls_first(period_col),
    }.items():
        cumulative_window = product_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        last_new_end = F.max(F.when(F.col("has_new"), F.col("end"))).over(
            cumulative_window
        )
        within_max_lag = null_to_false(
            F.col("end") - F.col("size") - last_new_end < max(LAGS)
        )
        periods_df = periods_df.withColumn(
            "end", F.sum("size").over(cumulative_window)
        ).withColumn(flag_col, within_max_lag)
    return periods_df.filter("revised OR looked_at").drop("end", "looked_at")


def last_value_aggregates(columns: Sequence[str] = TIME_SERIES_COLUMNS) -> list[Column]:
    """Build an independent ``last_<column>`` aggregate for each column. Inputs must be finite or null."""
    return [last_non_null(column).alias(f"last_{column}") for column in columns]


def last_values(
    history_df: DataFrame, columns: Sequence[str] = TIME_SERIES_COLUMNS
) -> DataFrame:
    """Return each product's last finite value of every column. Rows with a null date count as the latest."""
    cleaned_df = nullify_non_finite(history_df.filter(F.col("product_id").isNotNull()))
    return cleaned_df.groupBy("product_id").agg(*last_value_aggregates(columns))


def lags_from_last_values(
    df: DataFrame,
    columns: Sequence[str] = TIME_SERIES_COLUMNS,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Replace each ``last_<column>`` with that column's lag features.

    The rows immediately before a future date are not available yet, so the last observation is
    carried forward for every lag.
    """
    lag_exprs = {
        lag_column_name(column, lag): F.col(f"last_{column}").cast("double")
        for column in columns
        for lag in lags
    }
    return df.withColumns(lag_exprs).drop(*(f"last_{column}" for column in columns))
