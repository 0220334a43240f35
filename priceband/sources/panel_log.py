"""A log of history batches, partitioned so that each batch reads only the partitions near its own rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.operators.joins import Lookup
from priceband.operators.lags import find_affected_periods
from priceband.storage import glob, materialize

_PRODUCT_MONTH_KEYS = ["product_id", "month"]

# Months are indexed from year 0. Null dates sort last, so they get an index after all real months.
_NULL_MONTH_SENTINEL = 10_000_000


@dataclass(frozen=True)
class PanelLog:
    """Stores history in a ``rows`` table partitioned by product bucket, month and batch.

    The ``counts`` table snapshots a bucket's row count per product-month at each batch that writes to it.
    Rewriting a batch overwrites it. ``n_buckets`` must not change for the lifetime of the log.
    """

    spark: SparkSession
    path: str
    n_buckets: int = 8

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return all rows, with ``batch_id``, of the product-months within lag range of it."""
        month_index = F.coalesce(
            F.year("dt") * 12 + F.month("dt") - 1, F.lit(_NULL_MONTH_SENTINEL)
        )
        partition_cols = {
            "bucket": F.pmod(F.hash("product_id"), F.lit(self.n_buckets)),
            "month": month_index,
        }
        df = materialize(df.withColumns(partition_cols))
        self._write(df, "rows", batch_id, "bucket", "month")

        counts_df = materialize(self._counts_with(df, batch_id))
        self._write(counts_df.drop("has_new"), "counts", batch_id, "bucket")
        affected_months = find_affected_periods(counts_df, "month").select(
            *_PRODUCT_MONTH_KEYS, "bucket"
        )
        affected_months = Lookup.of(
            affected_months, _PRODUCT_MONTH_KEYS, match_nulls=True
        )

        partitions = (
            affected_months.table.select("bucket", "month").distinct().collect()
        )
        partition_paths = [
            f"{self.path}/rows/bucket={bucket}/month={month}"
            for bucket, month in partitions
        ]
        stored_df = self._read(
            "rows", partition_paths, df.withColumn("batch_id", F.lit(batch_id))
        )
        return affected_months.matching(stored_df).drop(*partition_cols)

    def _counts_with(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return updated counts for the buckets in ``df``; ``has_new`` flags product-months with new rows."""
        new_counts_df = df.groupBy(*_PRODUCT_MONTH_KEYS, "bucket").agg(
            F.count("*").alias("size")
        )
        latest_paths = []
        for (bucket,) in df.select("bucket").distinct().collect():
            snapshot_paths = glob(
                self.spark, f"{self.path}/counts/bucket={bucket}/batch_id=*"
            )
            versions = sorted(
                (int(path.rpartition("=")[2]), path) for path in snapshot_paths
            )
            latest_paths += [path for version, path in versions if version < batch_id][
                -1:
            ]
        previous_counts_df = self._read(
            "counts", latest_paths, new_counts_df
        ).withColumn("has_new", F.lit(False))
        grouped = (
            new_counts_df.withColumn("has_new", F.lit(True))
            .unionByName(previous_counts_df)
            .groupBy(*_PRODUCT_MONTH_KEYS, "bucket")
        )
        return grouped.agg(
            F.sum("size").alias("size"), F.bool_or("has_new").alias("has_new")
        )

    def _read(
        self, table_name: str, paths: list[str], template_df: DataFrame
    ) -> DataFrame:
        if not paths:
            return template_df.limit(0)
        reader = self.spark.read.schema(template_df.schema).option(
            "basePath", f"{self.path}/{table_name}"
        )
        return reader.parquet(*paths).select(*template_df.columns)

    def _write(
        self, df: DataFrame, table_name: str, batch_id: int, *partition_cols: str
    ) -> None:
        writer = (
            df.hint("rebalance", *partition_cols)
            .withColumn("batch_id", F.lit(batch_id))
            .write
        )
        writer = writer.partitionBy(*partition_cols, "batch_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(f"{self.path}/{table_name}", mode="overwrite")
