"""Streaming jobs that maintain per-product and per-category state as history rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.operators.encoding import (
    CategoryEncoder,
    category_totals,
    add_derived_categories,
)
from priceband.operators.lags import (
    LAG_FEATURES,
    last_value_aggregates,
    recompute_affected_lags,
)
from priceband.operators.missing import priced_rows
from priceband.operators.profiles import clean_product_rows, running_profiles
from priceband.schema import TIME_SERIES_COLUMNS
from priceband.sources.batch_tables import UpsertTable
from priceband.sources.panel_log import PanelLog
from priceband.sources.tables import stream_table
from priceband.storage import make_unique_path
from priceband.streaming.runner import upsert_streaming_aggregate, run_micro_batches

__all__ = [
    "stream_last_observed",
    "stream_product_profile",
    "stream_category_statistics",
    "stream_lag_features",
]


def stream_last_observed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each product's last observed values. Late rows for earlier dates do not overwrite them."""
    history_df = clean_product_rows(stream_table(spark, data_dir, "price_history"))
    last_values_df = history_df.groupBy("product_id").agg(
        F.max("dt").alias("last_dt"), *last_value_aggregates()
    )
    return upsert_streaming_aggregate(
        last_values_df,
        out_dir or make_unique_path(spark, "last-values"),
        "last_values",
        ["product_id"],
    )


def stream_product_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running statistics per product. Medians are omitted because they need the full history."""
    profiles_df = running_profiles(stream_table(spark, data_dir, "price_history"))
    return upsert_streaming_aggregate(
        profiles_df,
        out_dir or make_unique_path(spark, "profiles"),
        "profiles",
        ["product_id"],
    )


def stream_category_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the target encoding statistics.

    Only counts and sums are stored. Every row changes the global mean and therefore every encoded
    value, so the encodings are computed on read.
    """
    job_dir = out_dir or make_unique_path(spark, "categories")
    totals_df = category_totals(
        add_derived_categories(
            priced_rows(stream_table(spark, data_dir, "price_history"))
        )
    )
    stored_df = upsert_streaming_aggregate(
        totals_df, job_dir, "category_totals", ["column_name", "category_value"]
    )
    return (
        CategoryEncoder.from_totals(stored_df)
        .statistics()
        .drop("prior", "scoring_code")
    )


def stream_lag_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int = PanelLog.n_buckets,
) -> DataFrame:
    """Maintain lag features for every history row, recomputing those affected by late data.

    A late row can fall anywhere in its product's history. That history is stored in a table rather than
    the state store, where a hot key would have to fit in one task. The table is partitioned by month and
    into ``n_buckets`` product buckets, and a batch reads only the partitions within lag range of its rows.
    """
    job_dir = out_dir or make_unique_path(spark, "lags")
    history_log = PanelLog(spark, f"{job_dir}/arrived", n_buckets)
    lags_table = UpsertTable(spark, f"{job_dir}/lags", ["row_id"])
    key_cols = ["row_id", "product_id", "dt"]

    def upsert_lags(batch_df: DataFrame, batch_id: int) -> None:
        context_df = history_log.add(
            batch_df.select(*key_cols, *TIME_SERIES_COLUMNS), batch_id
        )
        changed_df = recompute_affected_lags(context_df, F.col("batch_id") == batch_id)
        lags_table.upsert(changed_df.select(*key_cols, *LAG_FEATURES), batch_id)

    run_micro_batches(
        stream_table(spark, data_dir, "price_history"), job_dir, upsert_lags
    )
    return lags_table.read()
