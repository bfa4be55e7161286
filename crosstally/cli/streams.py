"""Command for starting streaming jobs."""

from argparse import ArgumentParser, Namespace
from typing import NamedTuple

from pyspark.sql import SparkSession

from crosstally import schemas
from crosstally.cli import options
from crosstally.sources.raw import RawFeed
from crosstally.sources.tables import BATCH_BYTES
from crosstally.streaming import alarms, alerts, reports
from crosstally.streaming.arrivals import run_file_stream
from crosstally.streaming.job import StreamJob
from crosstally.streaming.silver import SilverStream


class _StreamSpec(NamedTuple):
    """A streaming job class and its Parquet input schema. Jobs with no schema read the raw feed."""

    job: type[StreamJob]
    schema: str | None = None


_STREAMS = {
    "silver": _StreamSpec(SilverStream),
    "issue-counts": _StreamSpec(reports.IssueCountStream, schemas.METRIC_EVENTS_SCHEMA),
    "reconciliation": _StreamSpec(
        reports.ReconciliationStream, schemas.METRIC_EVENTS_SCHEMA
    ),
    "health": _StreamSpec(reports.HealthStream, schemas.SILVER_SCHEMA),
    "divergence": _StreamSpec(reports.DivergenceStream, schemas.SILVER_SCHEMA),
    "handler": _StreamSpec(alerts.AlertHandlerStream, schemas.ALERT_ENVELOPES_SCHEMA),
    "first-deliveries": _StreamSpec(
        alerts.AlertDeduplicationStream, schemas.ALERT_ENVELOPES_SCHEMA
    ),
    "alarm-windows": _StreamSpec(
        alarms.AlarmWindowStream, schemas.METRIC_POINTS_SCHEMA
    ),
    "alarm": _StreamSpec(alarms.AlarmNotificationStream, schemas.METRIC_POINTS_SCHEMA),
}


def add_commands(commands: options.Commands) -> None:
    """Register the streaming command."""
    commands.add(
        "stream",
        _run_stream,
        _add_stream_options,
        options.chat_options,
        options.alarm_options,
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    add_argument = parser.add_argument
    add_argument("name", choices=_STREAMS)
    add_argument(
        "--input",
        required=True,
        help="folder in which new files land and are never rewritten",
    )
    add_argument(
        "--state", required=True, help="folder of the stream's checkpoint and tables"
    )
    add_argument(
        "--every", help="an interval such as '1 minute'; default: stop when caught up"
    )
    add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most input for one batch",
    )
    add_argument(
        "--epoch-times",
        action="store_true",
        help="read numeric times as seconds since 1970",
    )
    add_argument(
        "--finish",
        action="store_true",
        help="when caught up, settle what waits for more input",
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start a streaming job, or resume it from its checkpoint."""
    job = _build_stream_job(spark, args)
    if schema := _STREAMS[args.name].schema:
        run_file_stream(
            job, args.input, schema, batch_bytes=args.batch_bytes, every=args.every
        )
    else:
        job.catch_up(
            RawFeed(spark, args.input).stream_lines(args.batch_bytes), args.every
        )
    if args.finish:
        job.finish()


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_class = _STREAMS[args.name].job
    if job_class is SilverStream:
        return job_class(spark, args.state, epoch_times=args.epoch_times)
    if job_class is alerts.AlertHandlerStream:
        return job_class(spark, args.state, args.chat)
    if job_class in (alarms.AlarmWindowStream, alarms.AlarmNotificationStream):
        return job_class(spark, args.state, options.build_alarm(args))
    return job_class(spark, args.state)
