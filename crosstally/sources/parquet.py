"""Reads and idempotent writes for partitioned Parquet tables."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, pmod

from crosstally.session import write_concurrently
from crosstally.support import files
from crosstally.support.frames import create_empty_df, join_null_safe, create_literal_df

_ROWS_PER_TASK = 4_000_000


def read_partitions(
    spark: SparkSession, schema: str, root: str, paths: Sequence[str]
) -> DataFrame:
    """Read the given partitions of the table at ``root`` without listing the others."""
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*map(files.literal, paths))


def read_or_empty(spark: SparkSession, schema: str, root: str) -> DataFrame:
    """Read the full table, or return an empty DataFrame if it does not exist."""
    return read_partitions(
        spark, schema, root, files.filter_existing_paths(spark, [root])
    )


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance on the partition columns so each partition is written as a few well-sized files.

    Unlike ``repartition``, a rebalance splits a partition that is too large for one task.
    """
    return rows.hint("rebalance", *partition_by)


def overwrite_partitions(
    rows: DataFrame, root: str, partition_by: Sequence[str]
) -> None:
    """Dynamically overwrite only the partitions present in ``rows``, effective on commit."""
    _create_overwrite_writer(rows, "dynamic").partitionBy(*partition_by).parquet(root)


def overwrite_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite an entire directory with ``rows``, even if ``rows`` is empty."""
    writer = _create_overwrite_writer(rows, "static").partitionBy(*partition_by)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last :func:`overwrite_folder` to ``path`` completed successfully."""
    return files.exists(spark, f"{path}/_SUCCESS")


def append_split_by_day(
    rows: DataFrame, day: Column, root: str, partition_by: Sequence[str]
) -> None:
    """Append in a single write, with separate files for each value of the integer column ``day``.

    Each day gets dedicated tasks in proportion to its row count. Collecting the counts is safe
    because there is only one per calendar day.
    """
    daily_counts = rows.groupBy(day).count().collect()
    task_counts = [ceil(row_count / _ROWS_PER_TASK) for _, row_count in daily_counts]
    task_ranges = [
        *zip(
            (day_number for day_number, _ in daily_counts),
            task_counts,
            accumulate(task_counts, initial=0),
        )
    ]
    task_ranges_df = create_literal_df(
        rows.sparkSession, "_day int, _tasks int, _first int", task_ranges
    )
    task_id = col("_first") + pmod(monotonically_increasing_id(), "_tasks").cast("int")
    joined_df = join_null_safe(
        rows.withColumn("_day", day), broadcast(task_ranges_df), ["_day"]
    )
    repartitioned_df = joined_df.withColumn("_task", task_id).repartitionById(
        max(sum(task_counts), 1), "_task"
    )
    repartitioned_df.select(*rows.columns).write.parquet(
        root, "append", list(partition_by), "snappy"
    )


def overwrite_owned_partitions(
    rows: DataFrame,
    root: str,
    partition_by: Sequence[str],
    partition_specs: Sequence[Mapping[str, object]],
) -> None:
    """Overwrite all partitions that a job owns with ``rows``.

    Each of ``partition_specs`` identifies a directory by its leading partition values. A single
    dynamic overwrite covers them all and keeps the previous output readable until it commits. It
    skips partitions with no new rows, so those stale partitions are emptied afterwards.
    """
    spark = rows.sparkSession
    sentinel_files = {
        partition_path: files.find_data_file(spark, partition_path)
        for spec in partition_specs
        for partition_path in _list_partitions(spark, root, spec, partition_by)
    }
    overwrite_partitions(rows, root, partition_by)
    # A partition was not overwritten if one of its previous files still exists.
    stale_paths = [
        path
        for path, file in sentinel_files.items()
        if file and files.exists(spark, file)
    ]
    if stale_paths:
        empty_df = (
            spark.range(0)
            .limit(0)
            .select()
            .to(rows.drop(*partition_by).schema.toNullable())
        )
        write_concurrently(spark, partial(overwrite_folder, empty_df), stale_paths)


def _list_partitions(
    spark: SparkSession,
    root: str,
    partition_spec: Mapping[str, object],
    partition_by: Sequence[str],
) -> list[str]:
    """List the existing partition paths whose leading values match ``partition_spec``."""
    pattern = "/".join(f"{name}=*" for name in partition_by[len(partition_spec) :])
    return files.find(spark, files.build_partition_path(root, partition_spec), pattern)


def _create_overwrite_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    # Set the mode on the writer so session config cannot widen the scope of the overwrite.
    return rows.write.mode("overwrite").options(
        partitionOverwriteMode=mode, compression="snappy"
    )
