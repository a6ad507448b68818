"""Spark session creation, temporary configuration and concurrent job submission."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
# On-disk input bytes per task. Records expand about 30x in a task's sorts and hash tables.
_TASK_BYTES = 16 << 20

# Number of active `preferring` contexts per (session, config key), across all threads.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, by default in UTC with no UI. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("tradeloom")
    if master:
        builder = builder.master(master)
    defaults = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings, skipping any that are explicitly configured on the session."""
    with _conf_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def bounded_task_size(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily scale the partition count with the input size to keep task size bounded."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, input_bytes // _TASK_BYTES)
    settings = {
        "spark.sql.files.maxPartitionBytes": str(_TASK_BYTES),
        "spark.sql.files.openCostInBytes": str(_TASK_BYTES // 32),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return preferring(spark, settings)


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle.

    Wait for all jobs to finish, then return their results or raise the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
