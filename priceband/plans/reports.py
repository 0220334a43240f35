"""Data quality reports for checking the inputs before a run."""

from pyspark.sql import DataFrame, SparkSession

from priceband.operators.diagnostics import (
    calendar_mismatches,
    category_support,
    column_quality,
    feature_drift,
)
from priceband.operators.features import union_sources
from priceband.operators.missing import priced_rows
from priceband.operators.panel import gap_report
from priceband.schema import FLAG_COLUMNS, WEATHER_COLUMNS
from priceband.sources.tables import read_history, read_scoring

__all__ = [
    "input_quality_report",
    "calendar_mismatch_report",
    "panel_gap_report",
    "unseen_category_report",
    "feature_drift_report",
]

# Input columns that are passed to the models without transformation.
DRIFT_FEATURES = (
    "n_stores",
    *FLAG_COLUMNS,
    *WEATHER_COLUMNS,
    "day_of_month",
    "week_of_year",
)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values, non-finite values and range of every history and scoring column."""
    tables = read_history(spark, data_dir), read_scoring(spark, data_dir)
    return union_sources(*(column_quality(table.drop("row_id")) for table in tables))


def calendar_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the input calendar columns, which the features use as is, disagree with the row's date."""
    return union_sources(
        *map(
            calendar_mismatches,
            [read_history(spark, data_dir), read_scoring(spark, data_dir)],
        )
    )


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's date gaps, duplicate dates and late rows, which make row lags differ from day lags."""
    return gap_report(read_history(spark, data_dir))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per category, the scoring rows whose value is unseen, rare or well represented in the history."""
    return category_support(
        priced_rows(read_history(spark, data_dir)), read_scoring(spark, data_dir)
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure raw feature drift between history and scoring rows, since tree models cannot extrapolate."""
    return feature_drift(
        priced_rows(read_history(spark, data_dir)),
        read_scoring(spark, data_dir),
        DRIFT_FEATURES,
    )
