"""Scratch directories on the cluster's shared storage, which survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crosstally.session import is_local, temporary_settings
from crosstally.support import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A write's shuffle files are never reused, so clean them up without waiting for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory.

    Results are read lazily from these paths, so cleanup is left to the storage retention policy.
    All paths for an application share a parent directory named after its ID.
    """
    app_dir = f"crosstally-{spark.sparkContext.applicationId}"
    return f"{_get_scratch_root(spark).rstrip('/')}/{app_dir}/{label}-{uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage and lets several branches share one computation. It also gives Spark
    accurate size statistics, so the result is broadcast in a join only if it is small.
    """
    return _write_and_read_back(
        df, new_scratch_path(df.sparkSession, label), partition_by
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` for the intermediate results of one computation.

    Results are written to a new directory that is deleted on exit. DataFrames evaluated after
    that must not depend on them.
    """
    scratch_dir = new_scratch_path(spark, label)

    def materialize_intermediate(df: DataFrame) -> DataFrame:
        with temporary_settings(df.sparkSession, _RELEASE_SHUFFLES):
            return _write_and_read_back(df, f"{scratch_dir}/{uuid4().hex}")

    try:
        yield materialize_intermediate
    finally:
        _delete_scratch_folder(spark, scratch_dir)


@contextmanager
def journal_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` that is deleted on success and retained on failure."""
    journal_dir = f"{parent}/{uuid4().hex}"
    yield journal_dir
    _delete_scratch_folder(spark, journal_dir)


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(path))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crosstally-"))
    return sc.getCheckpointDir()
