"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These affect performance and cleanup only: every job returns the same rows under Spark's defaults.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark otherwise reports average block sizes, which hides key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load writes accepted and rejected rows in one pass; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "6",
    # A build generates more classes than the default cache holds, so repeated loads would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows take several times their Parquet size in a task's memory.
_SOURCE_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 200_000


def get_session(
    app_name: str = "starmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, source_bytes: int) -> None:
    """Increase the shuffle partition count to match the source size. AQE coalesces small partitions."""
    conf_key = "spark.sql.shuffle.partitions"
    target_partitions = min(
        source_bytes // _SOURCE_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    if target_partitions > int(spark.conf.get(conf_key)):
        spark.conf.set(conf_key, str(target_partitions))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small jobs don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
