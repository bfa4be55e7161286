"""Alert processing commands. Each is idempotent, so rerunning it on the same input is safe."""

import logging
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosstally import schemas
from crosstally.cli import options
from crosstally.operators import envelopes
from crosstally.plans.alarm import evaluate_alarm
from crosstally.plans.handler import AlertHandler
from crosstally.plans.routing import store_deliveries
from crosstally.sources.outbox import Outbox
from crosstally.support.sizing import spread

logger = logging.getLogger(__name__)


def add_commands(commands: options.Commands) -> None:
    """Register the alert commands."""
    add_argument = commands.add(
        "handle", _handle_alerts, _add_input_options, options.chat_options
    ).add_argument
    add_argument("--handled", required=True, help="folder of the handler's tables")

    add_argument = commands.add("route", _route_alerts, _add_input_options).add_argument
    add_argument("--subscribers", required=True, help="Parquet table of subscribers")
    add_argument("--deliveries", required=True, help="folder of what is to be sent")

    shared_options = (options.alarm_options, options.output_options)
    add_argument = commands.add("alarm", _evaluate_alarm, *shared_options).add_argument
    add_argument("--points", required=True, help="Parquet table of metric points")
    add_argument(
        "--notifications", required=True, help="folder of the entries into alarm"
    )


def _add_input_options(parser: ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--envelopes", help="Parquet table of delivered envelopes")
    input_group.add_argument("--alerts", help="outbox of the daily job")
    parser.add_argument(
        "--environment", default="dev", help="of the alerts from the outbox"
    )
    parser.add_argument(
        "--since", type=date.fromisoformat, help="skip runs started earlier"
    )


def _handle_alerts(spark: SparkSession, args: Namespace) -> None:
    """Process alerts into audit records, metric points and notifications."""
    outcomes = AlertHandler(spark, args.handled, args.chat).handle(
        _read_envelopes(spark, args)
    )
    processed, errors = outcomes.agg(F.sum("processed"), F.sum("errors")).first()
    logger.info("%d alerts processed, %d records rejected", processed or 0, errors or 0)


def _route_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write a delivery record for each alert and matching subscriber."""
    subscribers = spark.read.schema(schemas.ALERT_SUBSCRIBERS_SCHEMA).parquet(
        args.subscribers
    )
    store_deliveries(_read_envelopes(spark, args), subscribers, args.deliveries)


def _evaluate_alarm(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the alarm state for each period of issue counts and store transitions into alarm."""
    points = spark.read.schema(schemas.METRIC_POINTS_SCHEMA).parquet(args.points)
    options.deliver(
        evaluate_alarm(points, args.notifications, options.build_alarm(args)), args
    )


def _read_envelopes(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.envelopes:
        return spread(
            spark.read.schema(schemas.ALERT_ENVELOPES_SCHEMA).parquet(args.envelopes)
        )
    messages = Outbox(spark, args.alerts).read_all()
    if args.since:
        messages = messages.filter(col("started_at") >= args.since)
    return envelopes.wrap_messages(messages, args.environment)
