"""Helpers for running checkpointed streaming queries over all available input files."""

import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from priceband.sources.batch_tables import UpsertTable
from priceband.sources.tables import write_table
from priceband.storage import exists, read_json, write_json

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config at startup, so starts are serialized to give each its own settings.
_QUERY_START_LOCK = threading.Lock()


def run_micro_batches(
    stream_df: DataFrame,
    job_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    use_rocksdb: bool = False,
) -> None:
    """Call ``write_batch`` with each available micro-batch and its batch id, then stop.

    On restart, Spark replays the uncommitted batch with the same rows and id. Batch table writes are
    idempotent, so no row is lost or duplicated. With ``use_rocksdb``, state is stored in RocksDB
    instead of on the heap, which is required when the number of state keys is unbounded.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    conf = stream_df.sparkSession.conf
    with _QUERY_START_LOCK:
        previous_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
        conf.set(
            _STATE_STORE_PROVIDER_KEY,
            _ROCKSDB_PROVIDER if use_rocksdb else previous_provider,
        )
        try:
            query = writer.trigger(availableNow=True).foreachBatch(write_batch).start()
        finally:
            conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)
    query.awaitTermination()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, job_dir: str, table_name: str, keys: list[str]
) -> DataFrame:
    """Upsert a streaming aggregation into ``table_name``, writing only the groups that change."""
    table = UpsertTable(aggregate_df.sparkSession, f"{job_dir}/{table_name}", keys)
    run_micro_batches(aggregate_df, job_dir, table.upsert, mode="update")
    return table.read()


def load_or_compute_value(
    spark: SparkSession, path: str, compute: Callable[[], Any]
) -> Any:
    """Load a small JSON value, computing and saving it on the first run so later runs reuse it."""
    if not exists(spark, path):
        write_json(spark, path, compute())
    return read_json(spark, path)


def load_or_compute_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a Parquet table, computing and saving it on the first run so later runs reuse it."""
    return (
        spark.read.parquet(path)
        if exists(spark, f"{path}/_SUCCESS")
        else write_table(compute(), path)
    )
