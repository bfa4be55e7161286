"""Commands that load the silver layer or propagate its runs to downstream tables."""

from argparse import ArgumentParser, Namespace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from crosstally.cli import options
from crosstally.plans.backfill import DAYS_PER_PASS, run_backfill
from crosstally.plans.daily import DailyJob
from crosstally.plans.health_refresh import StoredHealthReport
from crosstally.plans.quality_gate import QualityGate
from crosstally.plans.recovery import replay_quarantine
from crosstally.plans.requests import run_requests
from crosstally.plans.upsert import MergedSilver
from crosstally.schemas import ALL_SOURCES, RUN_REQUESTS_SCHEMA
from crosstally.sources.catalog import SilverTable
from crosstally.sources.compaction import TARGET_BYTES
from crosstally.sources.silver import RunPartitionedStore


def add_commands(commands: options.Commands) -> None:
    """Register the batch load and table maintenance commands."""
    job_options = (_add_job_options, options.silver_options, options.rule_options)
    add_argument = commands.add(
        "daily", _run_daily, *job_options, _add_source_options
    ).add_argument
    add_argument("--date", type=date.fromisoformat, help="default: yesterday in UTC")

    multi_day_options = (*job_options, options.range_options)
    add_argument = commands.add(
        "backfill", _backfill, *multi_day_options, _add_source_options
    ).add_argument
    add_argument("--progress", help="folder that lets an interrupted backfill resume")
    add_argument(
        "--days-per-pass",
        type=int,
        default=DAYS_PER_PASS,
        help="days to process at a time",
    )

    add_argument = commands.add(
        "run-requests", _run_requests, *job_options
    ).add_argument
    add_argument("--requests", required=True, help="Parquet table of requested runs")

    commands.add("replay-quarantine", _replay_quarantine, *multi_day_options)

    parser = commands.add("compact", _compact)
    parser.add_argument(
        "--silver", required=True, help="silver folder in the shared layout"
    )
    parser.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="size of a file"
    )
    parser.set_defaults(layout="shared")

    add_argument = commands.add(
        "register", _register_table, options.silver_options
    ).add_argument
    add_argument("--database", required=True)
    add_argument("--table", default="silver_metrics")
    add_argument(
        "--runs",
        nargs="+",
        type=date.fromisoformat,
        help="sync these runs; default: all",
    )

    post_run_options = (_add_post_run_options, options.range_options)
    add_argument = commands.add("merge", _merge, *post_run_options).add_argument
    add_argument(
        "--fold",
        action="store_true",
        help="rewrite the table's files now, not when it is due",
    )
    commands.add("publish", _publish, *post_run_options, options.rule_options)
    commands.add("refresh-health", _refresh_health, *post_run_options)


def _add_job_options(parser: ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument("--raw", required=True, help="folder of the event_date=<day> folders")
    add_argument("--alerts", required=True, help="outbox folder")
    add_argument(
        "--any-spelling",
        action="store_true",
        help="match the source in any case and padding",
    )
    add_argument(
        "--keep-null-ids", action="store_true", help="store every report without an id"
    )
    add_argument(
        "--epoch-times",
        action="store_true",
        help="read numeric times as seconds since 1970",
    )


def _add_source_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", default=ALL_SOURCES, help="one system; default: all"
    )


def _add_post_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--silver", required=True, help="silver folder in the per-run layout"
    )
    parser.add_argument(
        "--into", required=True, help="folder of the table to bring up to date"
    )
    parser.set_defaults(layout="per-run")


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Clean, validate and store one day of raw data, and alert on any issues."""
    day = args.date or datetime.now(timezone.utc).date() - timedelta(days=1)
    _build_daily_job(spark, args).run(day, args.source)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the daily job for every raw partition in a date range."""
    job = _build_daily_job(spark, args)
    days = options.filter_days_in_range(job.feed.days(), args)
    run_backfill(
        job,
        days,
        args.source,
        progress_path=args.progress,
        days_per_pass=args.days_per_pass,
    )


def _run_requests(spark: SparkSession, args: Namespace) -> None:
    """Execute a table of run requests, then raise an error if any of them failed."""
    requests = spark.read.schema(RUN_REQUESTS_SCHEMA).parquet(args.requests)
    _, failed = run_requests(_build_daily_job(spark, args), requests)
    if failed:
        raise FileNotFoundError(f"these requests name no raw day: {failed}")


def _replay_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined records that arrived in JSON arrays and load them into silver."""
    job = _build_daily_job(spark, args)
    replay_quarantine(
        job, options.filter_days_in_range(job.feed.quarantined_days(), args)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left in silver partitions by repeated loads."""
    if RunPartitionedStore(spark, args.silver).run_days():
        raise ValueError(
            "compact is for the shared layout; a run writes few files as it is"
        )
    options.get_silver_store(spark, args).compaction.run(args.target_bytes)


def _register_table(spark: SparkSession, args: Namespace) -> None:
    """Register the silver table in the catalog if needed and sync its new partitions."""
    store = options.get_silver_store(spark, args)
    if args.runs and not isinstance(store, RunPartitionedStore):
        raise ValueError("--runs needs the per-run layout")
    table = SilverTable(store, args.database, args.table)
    table.register()
    if args.runs:
        table.add_partitions_of(store.read_runs(args.runs))
    else:
        table.sync_partitions()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert runs into a table that holds the latest version of each event."""
    updates, _ = _read_stored_runs(spark, args)
    target_table = MergedSilver(spark, args.into)
    target_table.merge(updates)
    if args.fold:
        target_table.fold()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish rows from the selected runs that pass validation and withhold the rest."""
    quality_gate = QualityGate(spark, args.into, options.load_rules(spark, args))
    quality_gate.sort_out(*_read_stored_runs(spark, args))


def _refresh_health(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh a stored health report, reading only the selected runs."""
    StoredHealthReport(spark, args.into).apply(*_read_stored_runs(spark, args))


def _build_daily_job(spark: SparkSession, args: Namespace) -> DailyJob:
    return DailyJob.from_paths(
        spark,
        args.job_name,
        args.raw,
        args.silver,
        args.alerts,
        layout=options.LAYOUTS[args.layout],
        rules=options.load_rules(spark, args),
        any_spelling=args.any_spelling,
        keep_null_ids=args.keep_null_ids,
        epoch_times=args.epoch_times,
    )


def _read_stored_runs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, list[date]]:
    store = options.get_silver_store(spark, args)
    days = options.filter_days_in_range(store.run_days(), args)
    return store.read_runs(days), days
