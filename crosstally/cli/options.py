"""Command registration and shared CLI option groups."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally import schemas
from crosstally.operators import rule_catalog
from crosstally.operators.alarms import VOLUME_ALARM, Alarm
from crosstally.operators.rules import BUILT_IN_RULES, Rule
from crosstally.sources.exports import FORMAT_OPTIONS, export_report
from crosstally.sources.silver import RunPartitionedStore, BaseSilverStore, SilverStore
from crosstally.support import files

LAYOUTS = {"per-run": RunPartitionedStore, "shared": SilverStore}
RULE_INPUTS = f"{rule_catalog.RULE_INPUT_SCHEMA}, {schemas.EXTRA_FIELDS_SCHEMA}"

Command = Callable[[SparkSession, Namespace], None]
OptionGroup = Callable[[ArgumentParser], None]


class Commands:
    """Registry of a parser's subcommands. Help text defaults to each command's docstring."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self,
        name: str,
        command: Command,
        *option_groups: OptionGroup,
        summary: str | None = None,
    ) -> ArgumentParser:
        """Register a command with shared options and return its parser for adding more."""
        summary = summary or command.__doc__
        parser = self._subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(parser)
        return parser


def silver_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`get_silver_store`."""
    parser.add_argument("--silver", required=True, help="folder of the cleaned rows")
    parser.add_argument("--layout", choices=LAYOUTS, default="per-run")


def get_silver_store(spark: SparkSession, args: Namespace) -> BaseSilverStore:
    """Return the silver store at ``--silver``. The path must exist, which catches typos."""
    if not files.exists(spark, args.silver):
        raise FileNotFoundError(f"no silver store at {args.silver}")
    return LAYOUTS[args.layout](spark, args.silver)


def range_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`filter_days_in_range`."""
    add_argument = parser.add_argument
    add_argument(
        "--first",
        type=date.fromisoformat,
        default=date.min,
        help="default: the earliest day",
    )
    add_argument(
        "--last",
        type=date.fromisoformat,
        default=date.max,
        help="default: the latest day",
    )


def filter_days_in_range(days: Iterable[date], args: Namespace) -> list[date]:
    """Return the ``days`` between ``--first`` and ``--last``, inclusive."""
    return [day for day in days if args.first <= day <= args.last]


def rule_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`load_rules`."""
    parser.add_argument(
        "--rules", help="Parquet table of rules; default: the built-in ones"
    )
    parser.add_argument("--rule-set", help="apply only this set of --rules")


def load_rules(spark: SparkSession, args: Namespace) -> list[Rule]:
    """Load the valid rules from the ``--rules`` catalog, or the built-in rules if it is unset."""
    if not args.rules:
        if args.rule_set:
            raise ValueError("--rule-set needs --rules")
        return list(BUILT_IN_RULES)
    catalog = spark.read.schema(schemas.VALIDATION_RULES_SCHEMA).parquet(args.rules)
    return rule_catalog.load_rules(catalog, args.rule_set, RULE_INPUTS)


def alarm_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`build_alarm`."""
    add_argument = parser.add_argument
    add_argument(
        "--metric",
        default=VOLUME_ALARM.metric_name,
        help="the metric that the alarm sums",
    )
    add_argument("--period-seconds", type=int, default=VOLUME_ALARM.period_seconds)
    add_argument("--threshold", type=float, default=VOLUME_ALARM.threshold)
    add_argument(
        "--evaluation-periods", type=int, default=VOLUME_ALARM.evaluation_periods
    )


def build_alarm(args: Namespace) -> Alarm:
    """Build an alarm from the parsed arguments."""
    return Alarm(
        args.metric, args.period_seconds, args.threshold, args.evaluation_periods
    )


def chat_options(parser: ArgumentParser) -> None:
    """Add the option that selects the alert handler's notification channel."""
    parser.add_argument(
        "--chat", nargs="*", default=[], help="environments with a chat webhook"
    )


def output_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`deliver`."""
    parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")


def deliver(result: DataFrame, args: Namespace) -> None:
    """Export a command's result to ``--output`` if set; otherwise print its first rows."""
    if args.output:
        export_report(result, args.output, args.format)
    else:
        result.show(truncate=False)
