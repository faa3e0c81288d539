"""Helpers for creating a Spark session and sharing it across the steps of a job."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 8
_SETTINGS_LOCK = RLock()
# Number of active contexts using each temporary setting, per session.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()

_SESSION_SETTINGS = {
    # AQE splits large date partitions on write and skewed keys in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles far more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("lanemart")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=_SESSION_SETTINGS | dict(settings or {})).getOrCreate()


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` shuffle partitions in a short-lived context. Streams started in it keep them."""
    conf_key = "spark.sql.shuffle.partitions"
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads. A shared setting is unset when the last one exits.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        refs = [
            (spark, key)
            for key in settings
            if key in unset_keys or _SETTING_REF_COUNTS[spark, key]
        ]
        _SETTING_REF_COUNTS.update(refs)
        for key in unset_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _SETTING_REF_COUNTS.subtract(refs)
            for _, key in refs:
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_settings(spark, {conf_key: parallelism})


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower AQE's minimum partition size so that small partitioned writes use all cores.

    These writes spend most of their time opening files.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    return default_settings(spark, {conf_key: "16KB"})


def run_each(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``step`` concurrently on independent items, so stragglers don't leave the cluster idle.

    Results follow the order of ``items``. Exceptions propagate once the running steps finish.
    """
    with limit_listing_parallelism(spark), ThreadPoolExecutor(
        _MAX_CONCURRENT_STEPS
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently using `run_each`."""
    return run_each(spark, lambda step: step(), steps)
