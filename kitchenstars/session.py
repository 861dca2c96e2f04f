"""SparkSession creation, configuration and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when all build-side partitions fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# Parquet data expands to roughly 20 times its on-disk size in memory.
SMALL_SPLIT_SIZE = "16m"
_OPTIMIZER = "org.apache.spark.sql.catalyst.optimizer"
_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Unspecified settings come from ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName("kitchenstars")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. A lock serializes these blocks across threads."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def create_sort_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings but input splits small enough to sort in memory."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_SPLIT_SIZE)
    # Exclude the optimizer rules that would eliminate a sort preceding a shuffle.
    rules = [
        f"{_OPTIMIZER}.{rule}" for rule in ("CollapseRepartition", "EliminateSorts")
    ]
    excluded_rules = filter(
        None, [session.conf.get("spark.sql.optimizer.excludedRules"), *rules]
    )
    session.conf.set("spark.sql.optimizer.excludedRules", ",".join(excluded_rules))
    return session


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Results follow the order of ``items``. Exceptions propagate after the other actions finish.
    """
    if at_once == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
