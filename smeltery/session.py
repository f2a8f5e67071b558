"""Spark session creation and concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Results do not depend on session config, so the library also works in externally created sessions.
_SETTINGS = {
    "spark.ui.enabled": "false",
    _HASH_JOIN_THRESHOLD_KEY: "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Prefixes of the config keys that control partition sizing and join strategy.
_TUNING_CONF_PREFIXES = tuple(
    f"spark.sql.{group}"
    for group in ("shuffle.", "adaptive.", "files.", "autoBroadcastJoin")
)


def get_cluster_session() -> SparkSession:
    """Return a session whose master, resources and shared paths come from spark-submit or defaults."""
    return SparkSession.builder.appName("smeltery").config(map=_SETTINGS).getOrCreate()


def get_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Return a session tuned for local mode."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.openCostInBytes": "1m",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("smeltery")
    spark = builder.config(map=_SETTINGS | local_conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session in the same application with the current tuning config of ``spark``.

    ``newSession()`` alone drops config set after application startup. Unless the caller has set
    their own threshold, small lookups use a shuffled hash join to avoid sorting both sides.
    """
    new_session = spark.newSession()
    tuning_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_TUNING_CONF_PREFIXES)
    }
    for key, value in (
        {_HASH_JOIN_THRESHOLD_KEY: _SETTINGS[_HASH_JOIN_THRESHOLD_KEY]} | tuning_conf
    ).items():
        new_session.conf.set(key, value)
    return new_session


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item in a thread pool so that their Spark stages run concurrently.

    All jobs run to completion even if some fail. The first failure in input order is then raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
