"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Master and resources are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Jobs and micro-batches reuse more generated classes than fit in the default 100-entry cache.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Recording a Python call site for every column costs more than planning a small batch does.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (overrides or {}))
        .getOrCreate()
    )


def set_conf_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime config value that an operator relies on, unless the session already sets it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a new session with the caller's config plus ``overrides``, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none continues writing in the background.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
