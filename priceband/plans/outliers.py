"""Outlier detection jobs for the price history. All use the two unscaled price columns, pooled across products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.functions.numeric import all_finite
from priceband.operators.missing import priced_rows
from priceband.operators.outliers import density
from priceband.operators.outliers.consensus import count_flags, flag_outliers, kept_rows
from priceband.operators.outliers.fences import Fences
from priceband.operators.outliers.isolation import isolation_forest
from priceband.schema import PRICES
from priceband.sources.tables import read_history, write_table
from priceband.storage import materialize, make_unique_path, report

__all__ = [
    "iqr_outliers",
    "isolation_forest_scores",
    "local_outlier_factor",
    "approx_local_outliers",
    "clean_history",
    "outlier_report",
]


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a price more than 3 * IQR below the first quartile or above the third."""
    priced_df = priced_rows(read_history(spark, data_dir))
    fences = Fences.fit(priced_df, PRICES)
    flag_cols = [
        fences.outside(f"price_{bound}").alias(f"{bound}_outside")
        for bound in ("p05", "p95")
    ]
    return priced_df.filter(fences.any_outside()).select(
        "row_id", "product_id", *PRICES, *flag_cols
    )


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row's prices with an isolation forest and flag the top 1% as outliers."""
    return isolation_forest(priced_rows(read_history(spark, data_dir)), PRICES)


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's local outlier factor from its 50 nearest neighbours and flag the top 1% as outliers."""
    return density.local_outlier_factor(
        priced_rows(read_history(spark, data_dir)), PRICES
    )


def approx_local_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the local outlier factor at lower cost, using overlapping cells of the price space."""
    priced_df = priced_rows(read_history(spark, data_dir))
    return density.local_outlier_factor(priced_df, PRICES, exact=False).drop(
        "k_distance"
    )


def clean_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history without outliers, quarantine rows with invalid prices, and return the outlier flags."""
    output_path = out_dir or make_unique_path(spark, "cleaning")
    history_df = read_history(spark, data_dir)
    flags_df = materialize(flag_outliers(priced_rows(history_df)))
    write_table(history_df.filter(~all_finite(PRICES)), f"{output_path}/unpriced")
    write_table(
        kept_rows(priced_rows(history_df), flags_df), f"{output_path}/cleaned_history"
    )
    report(spark, output_path, **count_flags(flags_df).first().asDict())
    return flags_df


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of how many rows each detector flags and how many cleaning removes."""
    history_df = read_history(spark, data_dir)
    counts_df = count_flags(flag_outliers(priced_rows(history_df)))
    unpriced_count = (F.lit(history_df.count()) - F.col("priced_rows")).alias(
        "unpriced_rows"
    )
    return counts_df.select("priced_rows", unpriced_count, *counts_df.columns[1:])
