"""Spark session configuration and concurrent job submission."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correctness: dates are in UTC, and a duplicate JSON key keeps its last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so they are applied only if the user has not set them.
_TUNING = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, which a few dozen rules in one stage would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the legacy INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Without its native library, Hadoop spawns a process for each local file that it creates or
# renames. These implementations spawn far fewer, but write no checksums. The library never applies
# them; pass them to the builder of a session whose files are disposable.
UNCHECKED_LOCAL_FILES = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.file.impl.disable.cache": "true",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_CONCURRENT_JOBS = 8

_settings_locks: WeakKeyDictionary[SparkSession, RLock] = WeakKeyDictionary()


def build_session(app_name: str) -> SparkSession:
    """Get or create a configured session; master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", False)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply required settings and tuning defaults to an existing session. Idempotent."""
    sizing = (
        _single_machine_settings(spark) if is_local(spark) else _cluster_settings(spark)
    )
    for key, value in (
        REQUIRED_SETTINGS | get_unset_defaults(spark, _TUNING | sizing)
    ).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` while resolving a plan or starting a stream, then restore prior values."""
    with _settings_locks.setdefault(spark, RLock()):
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def write_concurrently[Item](
    spark: SparkSession, write: Callable[[Item], None], items: Iterable[Item]
) -> None:
    """Run independent writes concurrently, so that small ones do not leave the cluster idle.

    Waits for all writes to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Wrap each write separately, as Spark's local properties must not be shared across threads.
        futures = [
            pool.submit(inheritable_thread_target(spark)(write), item) for item in items
        ]
    for future in futures:
        future.result()


def _cluster_settings(spark: SparkSession) -> dict[str, str]:
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        return {}
    # Adaptive execution coalesces small partitions but cannot split those of an aggregation.
    num_partitions = max(200, 4 * spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }


def _single_machine_settings(spark: SparkSession) -> dict[str, str]:
    return {
        SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
        # Opening a local file is cheap, so the row groups of a small file can be read in parallel.
        "spark.sql.files.openCostInBytes": "256k",
        # A small shuffle can still write a thousand output partitions, so keep every core busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Parallel partition discovery runs a Spark job, which only pays off on multiple machines.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
