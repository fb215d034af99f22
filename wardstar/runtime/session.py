"""Session setup and concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
Submit = Callable[..., Future]

MAX_CONCURRENT_JOBS = 8

# Performance tuning only. Results do not depend on these settings or on the session time zone.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, overridden by `settings`."""
    builder = SparkSession.builder.appName("wardstar").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Submit]:
    """Yield a function that submits an action to a thread pool, in the caller's job group.

    Exiting the context waits for all actions, so no write is in progress when the caller cleans up.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield lambda task, *args: pool.submit(
            inheritable_thread_target(spark)(task), *args
        )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently, so that small jobs do not leave the cluster idle."""
    with background_jobs(spark) as submit:
        futures = [submit(task) for task in tasks]
    return [future.result() for future in futures]
