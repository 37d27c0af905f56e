"""SparkSession creation with recommended settings, and utilities that work with any session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance. They split skewed join partitions where possible, cache
# generated code for the many small steps in loads and streams, and reduce plan-building overhead.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()
_settings_in_use: Counter[tuple[SparkSession, str]] = Counter()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If `master` is omitted, it is taken from `spark-submit`.
    """
    builder = SparkSession.builder.appName("coursemart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to unset config keys until the last thread using them exits the context."""
    with _SETTINGS_LOCK:
        managed_keys = [
            key
            for key in settings
            if _settings_in_use[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _settings_in_use[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _settings_in_use[spark, key] -= 1
                if not _settings_in_use[spark, key]:
                    del _settings_in_use[spark, key]
                    spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently for independent `items` and return results in input order.

    A small table cannot saturate a cluster, so multi-table jobs submit their actions together.
    Threads inherit the caller's job group, and the first failure is raised after all have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
