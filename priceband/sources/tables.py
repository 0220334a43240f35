"""Parquet table I/O. A table named ``t`` is the file or directory ``t.parquet`` in the data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceband.storage import is_directory


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")


def read_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_rows")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of ``batch_bytes`` per micro-batch."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    # The file source requires a directory or glob, so a single file is passed as a glob pattern.
    source_path = (
        path if is_directory(spark, path) else f"{data_dir}/{{{name}}}.parquet"
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted state. Uses Arrow so reads need no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
