"""SparkSession setup and default configuration tuned for these jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which the wide feature projections would exceed.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    # Recording the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The jobs also work with any caller-provided session."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("priceband").config(map=conf).getOrCreate()


@contextmanager
def wide_projections(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap codegen method size so wide projections are JIT-compiled, even in a caller-provided session."""
    previous_limit = spark.conf.get(_HUGE_METHOD_LIMIT_KEY)
    spark.conf.set(_HUGE_METHOD_LIMIT_KEY, DEFAULT_SPARK_CONF[_HUGE_METHOD_LIMIT_KEY])
    try:
        yield
    finally:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, previous_limit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
