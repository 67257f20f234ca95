"""SparkSession setup for command-line jobs, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column slows down plan construction for wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches reuse more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, enabling data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM won't JIT-compile larger methods, such as one casting all listing columns, so have Spark split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # 1 MB of calendar data holds up to a million rows, so even small files and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Sketches are small enough for a task to hold this many groups before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings to a session without overriding values that are already set."""
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session with this library's defaults. Sizing and `spark.checkpoint.dir` are left to the cluster."""
    builder = SparkSession.builder.appName("nightledger").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables don't wait for large ones.

    Waits for all jobs to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
