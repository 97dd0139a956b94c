"""Spark session setup, the shared checkpoint directory, and concurrent job submission."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from statistics import median_low
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 10

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per column makes plans with hundreds of features slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `SESSION_DEFAULTS` do not affect results, so any session works."""
    builder = SparkSession.builder.appName("eventfeat")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="eventfeat-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory of the active executors."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # Assume equally sized executors. The driver is also listed, but only caches in local mode.
    return median_low(storage_bytes) * max(1, len(storage_bytes) - 1)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently so cores do not sit idle waiting on stragglers.

    Results are returned in the order of `jobs`. Each job inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
