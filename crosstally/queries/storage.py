"""Queries that write, rewrite and read the silver layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from crosstally.functions.fields import empty_as_null
from crosstally.operators import cleaning, overwrites
from crosstally.plans.health_refresh import StoredHealthReport
from crosstally.plans.upsert import MergedSilver
from crosstally.schemas import DETAIL_COLUMNS, REPORT_FIELDS
from crosstally.sources import parquet
from crosstally.sources.catalog import scratch_table
from crosstally.sources.compaction import TARGET_BYTES
from crosstally.sources.silver import RunPartitionedStore, BaseSilverStore, SilverStore
from crosstally.sources.tables import read_table
from crosstally.support.frames import (
    count_rows_by_key,
    collect_distinct_dates,
    join_null_safe,
)
from crosstally.support.scratch import materialize, new_scratch_path
from crosstally.support.sizing import broadcast_if_small


def scan_silver_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 10)
) -> DataFrame:
    """Write partitioned silver data and read back one day for all source systems."""
    store = SilverStore(spark, new_scratch_path(spark, "silver"))
    store.overwrite_partitions(read_table(spark, data_dir, "silver_metrics"))
    return store.read_day(day).drop(*DETAIL_COLUMNS)


def silver_catalog_sync(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2025, 3, 12)
) -> DataFrame:
    """Load silver in two batches and count rows per partition after each catalog sync."""
    silver = read_table(spark, data_dir, "silver_metrics")
    in_second_load = coalesce(col("event_date") >= second_load_from, lit(False))
    store = SilverStore(spark, new_scratch_path(spark, "silver"))
    with scratch_table(store) as table:
        store.overwrite_partitions(silver.filter(~in_second_load))
        table.sync_partitions()
        before = _count_partition_rows(table.read(), store, "rows_before")
        store.overwrite_partitions(silver.filter(in_second_load))
        table.sync_partitions()
        after = _count_partition_rows(table.read(), store, "row_count")
    return _compare_partition_counts(before, after, store)


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest run over existing silver and label partitions kept, added or replaced."""
    silver = read_table(spark, data_dir, "silver_metrics")
    reports = read_table(spark, data_dir, "metric_events")
    first_day = collect_distinct_dates(reports)[:1]
    first_run = cleaning.clean(reports.filter(col("execution_date").isin(first_day)))

    store = SilverStore(spark, new_scratch_path(spark, "silver"))
    store.overwrite_partitions(silver)
    store.overwrite_partitions(first_run)

    normalized_columns = {"source_system": empty_as_null("source_system")}
    outcome = (
        when(col("run_rows") == 0, "kept")
        .when(col("rows_before") == 0, "added")
        .otherwise("replaced")
    )
    counts = count_rows_by_key(
        store.partition_by,
        rows_before=silver.withColumns(normalized_columns),
        row_count=store.read(),
        run_rows=first_run.withColumns(normalized_columns),
    )
    return counts.withColumn("outcome", outcome).drop("run_rows")


def overwrite_loss_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing rows that each run's late or undated rows would overwrite (dry run)."""
    cleaned = cleaning.clean(read_table(spark, data_dir, "metric_events"))
    return overwrites.preview_overwrite_losses(
        read_table(spark, data_dir, "silver_metrics"), cleaned
    )


def source_rerun(spark: SparkSession, data_dir: str, source: str = "crm") -> DataFrame:
    """Write all runs, then reprocess one source by normalized name, replacing only its rows."""
    reports = read_table(spark, data_dir, "metric_events")
    execution_dates = collect_distinct_dates(reports)
    store = RunPartitionedStore(spark, new_scratch_path(spark, "silver"))
    store.replace_runs(cleaning.clean(reports), execution_dates)
    before = _count_partition_rows(store.read(), store, "rows_before")

    source_reports = cleaning.select_source(reports, source, any_spelling=True)
    store.replace_runs(cleaning.clean(source_reports), execution_dates, source)
    return _compare_partition_counts(
        before, _count_partition_rows(store.read(), store, "rows_after"), store
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into silver, keeping the latest record for each event ID."""
    merged = MergedSilver(spark, new_scratch_path(spark, "merged"))
    merged.start(read_table(spark, data_dir, "silver_metrics"))
    merged.merge(cleaning.clean(read_table(spark, data_dir, "metric_events")))
    merged.fold()
    return merged.read().select(*REPORT_FIELDS, "event_date", "execution_date")


def silver_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Simulate daily loads, compact small files and return rows with per-partition file counts."""
    store = SilverStore(spark, new_scratch_path(spark, "silver"))
    store.append_loads(read_table(spark, data_dir, "silver_metrics"))
    before = store.compaction.run(target_bytes)
    after = store.compaction.file_counts()
    df = parquet.read_or_empty(spark, store.schema, store.root)
    for name, counts in {"files_before": before, "files_after": after}.items():
        counts = counts.select(*store.partition_by, col("files").alias(name))
        df = join_null_safe(df, broadcast_if_small(counts), store.partition_by)
    return store.restored(df, "files_before", "files_after").drop(*DETAIL_COLUMNS)


def incremental_health_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored health report with all runs and show status changes."""
    reports = read_table(spark, data_dir, "metric_events")
    health_report = StoredHealthReport(spark, new_scratch_path(spark, "health"))
    health_report.start(read_table(spark, data_dir, "silver_metrics"))
    health_report.apply(cleaning.clean(reports), collect_distinct_dates(reports))
    return health_report.read()


def _count_partition_rows(
    df: DataFrame, store: BaseSilverStore, name: str
) -> DataFrame:
    """Count rows per partition eagerly, because the next write changes the underlying files."""
    return materialize(
        df.groupBy(*store.partition_by).agg(count("*").alias(name)), name
    )


def _compare_partition_counts(
    before: DataFrame, after: DataFrame, store: BaseSilverStore
) -> DataFrame:
    return join_null_safe(after, before, store.partition_by, "left").select(
        *store.partition_by,
        zeroifnull("rows_before").alias("rows_before"),
        after.columns[-1]
    )
