"""Streaming jobs that ingest CSV files and price updates, and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.functions.numeric import all_finite
from priceband.operators.missing import priced_rows
from priceband.operators.outliers.fences import Fences
from priceband.operators.updates import PRODUCT_DAY, has_product_day, get_latest_updates
from priceband.plans.ingestion import parse_history_files
from priceband.schema import PRICES
from priceband.sources.batch_tables import AppendTable, UpsertTable
from priceband.sources.deliveries import get_accepted_lines, get_rejected_lines
from priceband.sources.tables import read_history, stream_table
from priceband.storage import materialize, make_unique_path
from priceband.streaming.runner import load_or_compute_value, run_micro_batches

__all__ = ["stream_csv_ingest", "stream_history_upsert", "stream_outlier_screen"]


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each history CSV file to a typed table exactly once, and return a daily summary of the table."""
    job_dir = out_dir or make_unique_path(spark, "ingest")
    accepted_table = AppendTable(spark, f"{job_dir}/accepted")
    quarantine_table = AppendTable(spark, f"{job_dir}/quarantine")

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_history_files(files_df)
        accepted_table.append(get_accepted_lines(parsed_df), batch_id)
        quarantine_table.append(get_rejected_lines(parsed_df), batch_id)

    run_micro_batches(
        stream_table(spark, data_dir, "history_files"), job_dir, ingest_batch
    )
    return (
        accepted_table.read()
        .groupBy("dt")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_id").alias("n_files"),
            F.count_distinct("product_id").alias("n_products"),
            *(F.avg(price).alias(f"{price}_mean") for price in PRICES),
        )
    )


def stream_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest update for each product-day, tolerating out-of-order and duplicate updates.

    The table resolves conflicts by ``update_id``, so the streaming query is stateless.
    """
    job_dir = out_dir or make_unique_path(spark, "upsert")
    latest_table = UpsertTable(
        spark, f"{job_dir}/product_days", PRODUCT_DAY, version="update_id"
    )
    quarantine_table = AppendTable(spark, f"{job_dir}/quarantine")

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        latest_table.upsert(get_latest_updates(updates_df), batch_id)
        quarantine_table.append(updates_df.filter(~has_product_day()), batch_id)

    run_micro_batches(
        stream_table(spark, data_dir, "price_updates"), job_dir, upsert_batch
    )
    return latest_table.read()


def stream_outlier_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each update once against IQR fences fitted on the history; quarantine outliers and unpriced rows.

    Updates are deduplicated against the ids already stored. Stateful deduplication would retain every
    id indefinitely and shuffle all duplicates of an update to one task.
    """
    job_dir = out_dir or make_unique_path(spark, "screen")
    fence_ranges = load_or_compute_value(
        spark,
        f"{job_dir}/fences.json",
        lambda: Fences.fit(priced_rows(read_history(spark, data_dir)), PRICES).ranges,
    )
    is_outlier = Fences(fence_ranges).any_outside()
    verdict = (
        F.when(~all_finite(PRICES), "unpriced")
        .when(is_outlier, "outlier")
        .otherwise("accepted")
    )
    accepted_table = AppendTable(spark, f"{job_dir}/accepted")
    quarantine_table = AppendTable(spark, f"{job_dir}/quarantine")

    def validate_batch(updates_df: DataFrame, batch_id: int) -> None:
        deduped_df = updates_df.distinct()
        if batch_id > 0:
            processed_df = accepted_table.read_batches(range(batch_id)).unionByName(
                quarantine_table.read_batches(range(batch_id))
            )
            # Ids are mostly increasing, so this filter skips nearly all stored files.
            in_id_range = F.col("update_id").between(
                *updates_df.agg(F.min("update_id"), F.max("update_id")).first()
            )
            deduped_df = deduped_df.join(
                processed_df.filter(in_id_range), "update_id", "left_anti"
            )
        classified_df = materialize(deduped_df.withColumn("verdict", verdict))
        accepted_table.append(classified_df.filter("verdict = 'accepted'"), batch_id)
        quarantine_table.append(classified_df.filter("verdict != 'accepted'"), batch_id)

    run_micro_batches(
        stream_table(spark, data_dir, "price_updates"), job_dir, validate_batch
    )
    return (
        accepted_table.read()
        .unionByName(quarantine_table.read())
        .select("update_id", *PRODUCT_DAY, "verdict")
    )
