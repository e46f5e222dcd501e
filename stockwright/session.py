"""Spark session configuration and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Configuration for sessions created by this package.
SESSION_SETTINGS = {
    # Extracts written by pandas store dates as nanosecond timestamps, which need converting.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Only affects extracts with time-zone-aware timestamps.
    "spark.sql.session.timeZone": "UTC",
    # A daily run has hundreds of stages. These two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of every Column makes building long expressions several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "stockwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`SESSION_SETTINGS`, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply defaults that reduce task skew to any session. They do not affect results.

    Settings already configured by the cluster or the caller are not overridden.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Lookup joins that preserve every fact row rely on AQE to split the skewed partition of a
        # best-selling SKU or dominant vendor, even at the cost of an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Facts are stored in date order. With one split per core, one task would get all recent days.
        "spark.sql.files.minPartitionNum": str(4 * max(cores, 8)),
        "spark.sql.files.openCostInBytes": "1m",
        # Sketches per warehouse and month have a few hundred groups. Above this threshold Spark
        # falls back to sort-based aggregation.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    All actions run to completion even if one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
