"""Helpers for creating a local SparkSession and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from eventfold.storage.paths import SharedPath

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 16

# Smaller splits keep local cores busy on small inputs; many tables need a larger codegen cache.
_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(
    num_cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for tests and development. On a cluster, use its session."""
    spark = (
        SparkSession.builder.master(f"local[{num_cores}]")
        .appName("eventfold")
        .config("spark.sql.shuffle.partitions", num_cores)
        .config(map={**_LOCAL_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    # Without its native library, Hadoop spawns `chmod` for every local file, including `.crc` files.
    SharedPath(spark, "file:/").file_system.setWriteChecksum(False)
    return spark


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so jobs on small tables can use idle cores.

    Spark jobs inherit the caller's job group. An exception is re-raised only after all items finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently."""
    map_concurrently(spark, lambda step: step(), steps)
