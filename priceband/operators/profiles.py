"""Per-product statistics of a price history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.numeric import safe_divide
from priceband.operators.joins import Lookup
from priceband.operators.missing import fill_constant, nullify_non_finite
from priceband.operators.quantiles import aggregate_with_medians
from priceband.schema import PRICES

# Statistics to compute for each column of a profile. Output columns are named <column>_<statistic>.
PROFILE_SPEC = {
    "price_p05": ("mean", "std", "median", "min", "max"),
    "price_p95": ("mean", "std", "median", "min", "max"),
    "n_stores": ("mean", "std"),
    "holiday_flag": ("mean",),
    "activity_flag": ("mean",),
}

_MERGEABLE_AGGREGATES = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}


def clean_product_rows(history_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_id`` and replace non-finite values with null."""
    return nullify_non_finite(history_df.filter(F.col("product_id").isNotNull()))


def mergeable_statistics(
    spec: Mapping[str, Sequence[str]] = PROFILE_SPEC,
) -> list[Column]:
    """Build the aggregates in ``spec`` that have fixed-size state, i.e. all except medians.

    Undefined statistics, such as the standard deviation of a single value, default to 0.
    """
    return [
        F.coalesce(_MERGEABLE_AGGREGATES[statistic](column), F.lit(0.0)).alias(
            f"{column}_{statistic}"
        )
        for column, statistics in spec.items()
        for statistic in statistics
        if statistic != "median"
    ]


def entity_profile(
    df: DataFrame,
    key: str,
    spec: Mapping[str, Sequence[str]],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per ``key`` with the statistics in ``spec``, followed by ``extra_aggs``."""
    median_columns = [
        column for column, statistics in spec.items() if "median" in statistics
    ]
    profile_df = aggregate_with_medians(
        df, [key], median_columns, [*mergeable_statistics(spec), *extra_aggs]
    )
    profile_df = fill_constant(
        profile_df, [f"{column}_median" for column in median_columns], 0.0
    )
    stat_columns = [
        f"{column}_{statistic}" for column in spec for statistic in spec[column]
    ]
    return profile_df.select(*dict.fromkeys([key, *stat_columns, *profile_df.columns]))


def add_profile_ratios(profile_df: DataFrame) -> DataFrame:
    """Add the spread between the two prices and the coefficient of variation of the lower price."""
    return profile_df.withColumns(
        {
            "price_range_mean": F.col("price_p95_mean") - F.col("price_p05_mean"),
            "price_range_std": F.col("price_p95_std") - F.col("price_p05_std"),
            "price_stability": safe_divide("price_p05_std", "price_p05_mean"),
        }
    )


def product_profiles(
    history_df: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the 17 profile statistics for each product over all its rows, ignoring non-finite values."""
    return add_profile_ratios(
        entity_profile(
            clean_product_rows(history_df), "product_id", PROFILE_SPEC, extra_aggs
        )
    )


def running_profiles(
    history_df: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute row counts and profiles without medians, in a single aggregation that supports streaming input."""
    aggregates = [F.count("*").alias("n_rows"), *mergeable_statistics(), *extra_aggs]
    return add_profile_ratios(
        clean_product_rows(history_df).groupBy("product_id").agg(*aggregates)
    )


def product_medians(priced_df: DataFrame, extra_aggs: Sequence[Column] = ()) -> Lookup:
    """Build a lookup table of each product's two median prices and ``extra_aggs``."""
    valid_df = priced_df.filter(F.col("product_id").isNotNull())
    return Lookup.of(
        aggregate_with_medians(valid_df, ["product_id"], PRICES, extra_aggs),
        ["product_id"],
    )
