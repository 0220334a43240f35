"""Jobs that compute medians and quartiles of the history, either exactly or with a single-pass approximation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.operators.diagnostics import select_finite_values, aggregate_summary_rows
from priceband.operators.missing import priced_rows
from priceband.operators.profiles import clean_product_rows
from priceband.operators.quantiles import OrderStatistics, Quantile
from priceband.schema import FLAG_COLUMNS, PRICES, TIME_SERIES_COLUMNS, WEATHER_COLUMNS
from priceband.sources.tables import create_literal_table, read_history

__all__ = ["exact_quantiles", "approx_quantiles", "approx_product_medians"]

PERCENTILES = (25, 50, 75)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and median of each measure's finite values."""
    measures = [*TIME_SERIES_COLUMNS, *FLAG_COLUMNS, *WEATHER_COLUMNS]
    order_stats = OrderStatistics(
        select_finite_values(read_history(spark, data_dir), measures)
    )
    quantiles = order_stats.quantiles(
        [Quantile(name, percent / 100) for name in measures for percent in PERCENTILES]
    )
    rows = [
        (name, count, *(quantiles[name, p / 100] for p in PERCENTILES))
        for name, count in order_stats.counts.items()
    ]
    return create_literal_table(
        spark,
        rows,
        "column_name string, n_values bigint, q25 double, q50 double, q75 double",
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and medians in one pass with a fixed-size sketch, to within 0.1% rank error."""
    measures = [*TIME_SERIES_COLUMNS, *WEATHER_COLUMNS]
    rows = []
    for name in measures:
        estimates = F.percentile_approx(
            name, [percent / 100 for percent in PERCENTILES], accuracy=4000
        )
        rows += [
            {
                "column_name": F.lit(name),
                "percent": F.lit(percent),
                "n_values": F.count(name),
                "estimate": estimates[i],
            }
            for i, percent in enumerate(PERCENTILES)
        ]
    return aggregate_summary_rows(
        select_finite_values(read_history(spark, data_dir), measures), rows
    )


def approx_product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median prices in one pass with a fixed-size sketch, to within 1% rank error."""
    medians = [
        F.percentile_approx(price, 0.5, accuracy=1000).alias(f"{price}_median")
        for price in PRICES
    ]
    history_df = clean_product_rows(priced_rows(read_history(spark, data_dir)))
    return history_df.groupBy("product_id").agg(F.count("*").alias("n_rows"), *medians)
