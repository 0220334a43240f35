"""Shared storage utilities for checkpoints, job outputs and small metadata files.

All intermediate data is stored under ``spark.checkpoint.dir``, so an executor failure
loses only the tasks it was running.
"""

import hashlib
import json
import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)
_SPLIT_SIZE_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="priceband-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint. Best for narrow tables."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it on exit."""
    temp_dir = make_unique_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_table(df: DataFrame, purpose: str, **options: str) -> Iterator[DataFrame]:
    """Yield ``df`` backed by a temporary Parquet table that is deleted on exit.

    Best for wide tables: unlike a checkpoint, Parquet supports column pruning on each scan.
    """
    with scratch_folder(df.sparkSession, purpose) as temp_dir:
        df.write.options(**options).parquet(temp_dir)
        yield df.sparkSession.read.schema(df.schema).parquet(temp_dir)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup, so shuffle files are deleted as soon as their query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def whole_files(spark: SparkSession) -> Iterator[None]:
    """Give scans planned within the block one partition per file, regardless of file size."""
    with _SPLIT_SIZE_LOCK:
        previous_conf = {key: spark.conf.get(key) for key in _SPLIT_SIZE_KEYS}
        try:
            for key in _SPLIT_SIZE_KEYS:
                spark.conf.set(key, "1t")
            yield
        finally:
            for key, value in previous_conf.items():
                spark.conf.set(key, value)


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Return a hash of the contents of ``df`` and ``settings``, independent of row order."""
    hash_inputs = ", ".join(
        f"`{name}`, `{name}` IS NULL" for name in sorted(df.columns)
    )
    checksum = tuple(
        df.selectExpr("count(*)", f"bit_xor(xxhash64({hash_inputs}))").first()
    )
    return hashlib.sha256(repr((checksum, settings)).encode()).hexdigest()[:16]


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


@contextmanager
def _open_atomic_output(spark: SparkSession, path: str) -> Iterator[Any]:
    """Yield an output stream to a temporary file that atomically replaces ``path`` on success."""
    fs_package = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _resolve_hadoop_path(spark, path)
    temp_path = fs_package.Path(target_path.getParent(), f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        yield stream
    rename_options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    rename_options[0] = fs_package.Options.Rename.OVERWRITE
    file_context = fs_package.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(target_path), rename_options
    )


def concat_files(
    spark: SparkSession, sources: Iterable[str], target: str, header: bytes = b""
) -> None:
    """Concatenate files into ``target``, creating parent directories and overwriting any existing file.

    If ``target`` is a directory, it is first renamed to a sibling backup path ending in ``.earlier``.
    """
    if is_directory(spark, target):
        rename(spark, target, f"{target}.{uuid.uuid4().hex}.earlier")
    with _open_atomic_output(spark, target) as output_stream:
        output_stream.write(header)
        for source in sources:
            fs, hadoop_path = _resolve_hadoop_path(spark, source)
            with closing(fs.open(hadoop_path)) as input_stream:
                input_stream.transferTo(output_stream)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    with _open_atomic_output(spark, path) as stream:
        stream.write(json.dumps(value, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def report(spark: SparkSession, out_dir: str, **metrics: Any) -> None:
    """Log a job's metrics and write them to ``report.json`` in its output directory."""
    log.info("%s", json.dumps(metrics))
    write_json(spark, f"{out_dir}/report.json", metrics)
