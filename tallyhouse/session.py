"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextvars import copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_CANCEL_INTERVAL_SECONDS = 0.5

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets adaptive execution detect and split skewed join partitions in very wide shuffles.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share many stages, so cache their generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site costs several JVM calls for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session tuned for the warehouse jobs. Their results do not depend on the tuning."""
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run a few independent jobs concurrently, so a small job does not leave the cluster idle.

    Jobs inherit the caller's job group and scratch scope. The first failure cancels the remaining
    jobs and is re-raised once they have stopped.
    """
    sc = spark.sparkContext
    job_tag = f"tallyhouse-{uuid4().hex}"

    def run_with_tag(job: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor() as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(run_with_tag), job)
            for job in jobs
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            while wait(futures, timeout=_CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(job_tag)
    return [future.result() for future in futures]


def was_cancelled(error: Exception) -> bool:
    """Return whether the error was caused by Spark job cancellation."""
    return "[SPARK_JOB_CANCELLED]" in str(error)
