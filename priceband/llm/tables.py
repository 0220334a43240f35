"""Intermediate tables materialized to shared storage, so that jobs can recover from executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from priceband.storage import make_unique_path, scratch_folder

type Store = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    Spark then knows the table's size and broadcasts it only if it is small.
    """
    return _parquet_round_trip(df, make_unique_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as scratch_dir:
        yield lambda df: _parquet_round_trip(df, f"{scratch_dir}/{next(table_ids)}")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parquet_round_trip(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
