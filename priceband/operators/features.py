"""Row-level feature transformations."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceband.functions.calendar import (
    calendar_cross,
    cyclical_encode,
    days_since,
    month_bucket,
    weekend_flag,
)
from priceband.functions.numeric import finite_or_null, safe_divide
from priceband.schema import CATEGORY_LEVELS

# Maps each feature prefix to the calendar column it encodes and that column's period.
CYCLES = {"dow": ("dow", 7), "month": ("month", 12), "day": ("day_of_month", 31)}

CALENDAR_FEATURES = (
    *(f"{prefix}_{component}" for prefix in CYCLES for component in ("sin", "cos")),
    "quarter",
    "is_weekend",
    "days_from_start",
    "dow_month",
)

# Maps each interaction feature to the two columns it multiplies.
INTERACTIONS = {
    "temp_month": ("avg_temperature", "month"),
    "humidity_month": ("avg_humidity", "month"),
    **{f"n_stores_{level}": ("n_stores", level) for level in CATEGORY_LEVELS},
}


def get_min_date(df: DataFrame) -> date | None:
    """Return the earliest ``dt``, including the time component if it is a timestamp."""
    return df.agg(F.min("dt")).first()[0]


def add_calendar_features(df: DataFrame, start_date: date | None) -> DataFrame:
    """Add ``CALENDAR_FEATURES``. ``days_from_start`` counts from ``start_date``."""
    features = {}
    for prefix, (column, period) in CYCLES.items():
        features[f"{prefix}_sin"], features[f"{prefix}_cos"] = cyclical_encode(
            column, period
        )
    features["quarter"] = month_bucket()
    features["is_weekend"] = weekend_flag()
    features["days_from_start"] = days_since(start_date)
    features["dow_month"] = calendar_cross()
    return df.withColumns(features)


def add_interactions(
    df: DataFrame, interactions: Mapping[str, tuple[str, str]] = INTERACTIONS
) -> DataFrame:
    """Add the product of each pair of columns, as a double so that large ids cannot overflow."""
    return df.withColumns(
        {
            name: finite_or_null(left).cast("double") * finite_or_null(right)
            for name, (left, right) in interactions.items()
        }
    )


def add_median_ratios(df: DataFrame) -> DataFrame:
    """Add the ratio of each price to its product's median. These columns leak the target: never train on them."""
    return df.withColumns(
        {
            f"{bound}_to_median": safe_divide(
                finite_or_null(f"price_{bound}"), f"price_{bound}_median"
            )
            for bound in ("p05", "p95")
        }
    )


def union_sources(history_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Union the history and scoring rows, with a leading ``source`` column identifying their origin."""
    return history_df.select(F.lit("history").alias("source"), "*").unionByName(
        scoring_df.select(F.lit("scoring").alias("source"), "*"),
        allowMissingColumns=True,
    )
