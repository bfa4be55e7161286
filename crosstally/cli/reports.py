"""Read-only commands that print or export their results."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crosstally import schemas
from crosstally.cli import options
from crosstally.models import limits
from crosstally.operators import divergence, health, rule_catalog
from crosstally.queries import all_queries


def add_commands(commands: options.Commands) -> None:
    """Register the report and query commands."""
    report_options = (options.silver_options, _add_date_options, options.output_options)
    add_argument = commands.add("health", _report_health, *report_options).add_argument
    add_argument(
        "--worst-first", action="store_true", help="rank critical systems first"
    )

    add_argument = commands.add(
        "divergence", _report_divergence, *report_options
    ).add_argument
    add_argument("--tolerance", type=float, default=divergence.TOLERANCE)

    commands.add("issues", _report_issues, *report_options, options.rule_options)

    add_argument = commands.add(
        "try-rules", _dry_run_rules, *report_options
    ).add_argument
    add_argument("--rules", required=True, help="Parquet table of rules")

    commands.add("fit-limits", _fit_limits, *report_options)
    add_argument = commands.add(
        "check-limits", _check_limits, *report_options
    ).add_argument
    add_argument(
        "--limits", required=True, help="Parquet folder that fit-limits exported"
    )

    query_commands = options.Commands(commands.add("query", _run_query))
    for name, query in all_queries().items():
        parser = query_commands.add(
            name, _run_query, options.output_options, summary=query.__doc__
        )
        parser.add_argument("--data", required=True, help="folder of the input tables")
        parser.set_defaults(query=query)


def _add_date_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date", type=date.fromisoformat, help="an event date; default: all"
    )


def _report_health(spark: SparkSession, args: Namespace) -> None:
    """Report each system's volume, amounts and status per day."""
    metrics = health.daily_health(_read_silver(spark, args))
    ranked = health.rank_health(metrics, worst_first=args.worst_first)
    options.deliver(ranked.orderBy("event_date", "report_rank"), args)


def _report_divergence(spark: SparkSession, args: Namespace) -> None:
    """Report pairs of systems whose daily means diverge."""
    means = divergence.daily_means(_read_silver(spark, args))
    ranked = divergence.rank_pairs(
        divergence.find_divergent_pairs(means, args.tolerance)
    )
    options.deliver(ranked.orderBy("event_date", "report_rank"), args)


def _report_issues(spark: SparkSession, args: Namespace) -> None:
    """List silver rows that fail validation, once per violated rule."""
    rules = options.load_rules(spark, args)
    options.deliver(rule_catalog.apply_rules(_read_silver(spark, args), rules), args)


def _dry_run_rules(spark: SparkSession, args: Namespace) -> None:
    """Report whether each catalog rule is valid and how many silver rows it would flag."""
    catalog = spark.read.schema(schemas.VALIDATION_RULES_SCHEMA).parquet(args.rules)
    outcomes = rule_catalog.dry_run(
        _read_silver(spark, args), catalog, options.RULE_INPUTS
    )
    options.deliver(outcomes, args)


def _fit_limits(spark: SparkSession, args: Namespace) -> None:
    """Fit each system's expected range of amounts from silver rows."""
    options.deliver(limits.fit_limits(_read_silver(spark, args)), args)


def _check_limits(spark: SparkSession, args: Namespace) -> None:
    """List silver rows whose amount is outside their system's fitted limits."""
    fitted_limits = spark.read.schema(limits.LIMITS_SCHEMA).parquet(args.limits)
    options.deliver(
        limits.filter_outside_limits(_read_silver(spark, args), fitted_limits), args
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    options.deliver(args.query(spark, args.data), args)


def _read_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    store = options.get_silver_store(spark, args)
    return store.read_day(args.date) if args.date else store.read()
