"""User-defined rules from a catalog table. A faulty rule never affects another rule's results.

Conditions run with the job's permissions, so treat the catalog like code.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import datetime
from functools import partial, reduce
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull
from pyspark.sql.types import StructType

from crosstally.functions.clock import timestamp_or_now
from crosstally.operators.rules import (
    NON_ANSI_CONF,
    MAX_COMPILED_RULES,
    ROW_KEY_COLUMNS,
    RULE_LABELS,
    Rule,
    evaluate_rules,
    get_rule_label,
    explode_violations,
)
from crosstally.session import temporary_settings
from crosstally.support.frames import computed_once, create_literal_df
from crosstally.support.scratch import materialize, workspace

logger = logging.getLogger(__name__)

RULE_INPUT_SCHEMA = """
    event_id string, source_system string, metric_value double, event_ts timestamp, event_date date
"""
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_RULE_SCHEMA = "rule_id string, severity string, condition string, description string, rule_set string"


def load_rules(
    catalog: DataFrame, rule_set: str | None = None, inputs: str = RULE_INPUT_SCHEMA
) -> list[Rule]:
    """Load one rule set, or all. Rules invalid for the ``inputs`` schema are logged and skipped."""
    if rule_set is not None:
        catalog = catalog.filter(col("rule_set") == rule_set)
    rules_df = catalog.select(
        "rule_id", "severity", "condition_sql", "description", "rule_set"
    )
    rules = [Rule(*row) for row in rules_df.collect()]
    errors = find_condition_errors(catalog.sparkSession, rules, inputs)
    _report(rules, errors, "is invalid")
    return [rule for rule in rules if rule.condition not in errors]


def find_condition_errors(
    spark: SparkSession, rules: Sequence[Rule], inputs: str
) -> dict[str, str]:
    """Map each invalid condition to its error message, without evaluating it on any data.

    Each condition is analyzed and then compiled against an empty DataFrame, which exposes an
    invalid pattern or date format in any of its branches.
    """
    schema = StructType.fromDDL(inputs)
    empty_df = spark.range(1, numPartitions=1).filter("id < 0").select().to(schema)
    empty_df = computed_once(empty_df, *schema.names)
    errors, analyzed_rules = {}, []
    with temporary_settings(spark, NON_ANSI_CONF):
        for rule in _deduplicate_rules(rules):
            try:
                result_types = [
                    dtype for _, dtype in empty_df.selectExpr(rule.condition).dtypes
                ]
                # Unlike a select, a filter rejects aliases, aggregates, windows and generators.
                empty_df.filter(f"({rule.condition}\n)")
            except SPARK_ERRORS as error:
                errors[rule.condition] = _summarize_error(error)
            else:
                if result_types == ["boolean"]:
                    analyzed_rules.append(rule)
                else:
                    errors[rule.condition] = (
                        f"gives {', '.join(result_types)} instead of boolean"
                    )
    return (
        errors
        | _isolate_failing_rules(
            lambda batch: evaluate_rules(empty_df, batch).collect(), analyzed_rules
        )[1]
    )


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], *, now: datetime | None = None
) -> DataFrame:
    """Find issues like :func:`rules.find_issues`, for any number of rules that may fail at runtime.

    A rule that raises on any row is logged and flags nothing. Duplicate conditions are evaluated once.
    """
    key_columns = [name for name in ROW_KEY_COLUMNS if name in df.columns]
    flagged_df, _ = _flag_rows(
        df, rules, lambda violations: violations.select(*key_columns, "condition")
    )
    labels_df = create_literal_df(
        df.sparkSession, _RULE_SCHEMA, [astuple(rule) for rule in rules]
    )
    detected_at = timestamp_or_now(now).alias("detected_at")
    return flagged_df.join(labels_df, "condition").select(
        *key_columns, *RULE_LABELS, detected_at
    )


def run_skipping_failed_rules[Result](
    compute: Callable[[Sequence[Rule]], Result], df: DataFrame, rules: Sequence[Rule]
) -> tuple[Result, Sequence[Rule]]:
    """Run ``compute`` with the rules that succeed on the cached ``df``; return its result and them.

    Failing rules are logged. They are only isolated after an attempt with all rules has failed.
    """

    def evaluate(batch: Sequence[Rule]) -> None:
        evaluate_rules(df, batch).write.format("noop").mode("overwrite").save()

    try:
        return compute(rules), rules
    except SPARK_ERRORS:
        # If the input itself cannot be computed, raise here rather than attribute it to a rule.
        evaluate([])
        if not (
            errors := _isolate_failing_rules(evaluate, _deduplicate_rules(rules))[1]
        ):
            raise
    _report(rules, errors, "failed on a row")
    successful_rules = [rule for rule in rules if rule.condition not in errors]
    return compute(successful_rules), successful_rules


def dry_run(
    silver: DataFrame, catalog: DataFrame, inputs: str = RULE_INPUT_SCHEMA
) -> DataFrame:
    """Report whether each catalog rule is valid and summarize the silver rows it would flag.

    A valid rule that raises on any silver row is logged, and its metrics are null.
    """

    def summarize_violations(violations: DataFrame) -> DataFrame:
        return violations.groupBy(col("condition").alias("condition_sql")).agg(
            count("*").alias("flagged_rows"),
            count_distinct("source_system").alias("flagged_sources"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )

    rules = load_rules(catalog, inputs=inputs)
    summary_df, errors = _flag_rows(silver, rules, summarize_violations)
    outcomes = [
        (rule.condition, rule.condition not in errors)
        for rule in _deduplicate_rules(rules)
    ]
    valid_df = create_literal_df(
        catalog.sparkSession, "condition_sql string, ran boolean", outcomes
    )
    succeeded = col("ran")
    return (
        catalog.join(valid_df, "condition_sql", "left")
        .join(summary_df, "condition_sql", "left")
        .select(
            "rule_set",
            "rule_id",
            succeeded.isNotNull().alias("is_valid"),
            when(succeeded, zeroifnull("flagged_rows")).alias("flagged_rows"),
            when(succeeded, zeroifnull("flagged_sources")).alias("flagged_sources"),
            "first_date",
            "last_date",
        )
    )


def _flag_rows(
    df: DataFrame, rules: Sequence[Rule], transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[str, str]]:
    """Transform and materialize the rows each ``condition`` flags; also return errors by condition."""

    def apply_batch(input_df: DataFrame, batch: Sequence[Rule]) -> DataFrame:
        violations = explode_violations(evaluate_rules(input_df, batch)).withColumn(
            "condition", get_rule_label(batch, "condition")
        )
        return materialize(transform(violations), "flagged")

    distinct_rules = _deduplicate_rules(rules)
    if len(distinct_rules) <= MAX_COMPILED_RULES:
        try:
            return apply_batch(df, distinct_rules), {}
        except SPARK_ERRORS as error:
            logger.warning(
                "applying the rules apart after: %s", _summarize_error(error)
            )
    with workspace(df.sparkSession, "rule-inputs") as checkpoint:
        # If the input itself cannot be computed, raise here rather than attribute it to a rule.
        materialized_df = checkpoint(df)
        results, errors = _isolate_failing_rules(
            partial(apply_batch, materialized_df), distinct_rules
        )
        _report(rules, errors, "failed on a row")
        return (
            reduce(DataFrame.union, results or [apply_batch(materialized_df, [])]),
            errors,
        )


def _isolate_failing_rules[Result](
    run_batch: Callable[[Sequence[Rule]], Result], rules: Sequence[Rule]
) -> tuple[list[Result], dict[str, str]]:
    """Run the rules in batches, bisecting each failed batch until the failing rules are isolated."""
    results = []
    errors = {}
    pending_batches = list(batched(rules, MAX_COMPILED_RULES))
    while pending_batches:
        batch = pending_batches.pop()
        try:
            results.append(run_batch(batch))
        except SPARK_ERRORS as error:
            if len(batch) == 1:
                errors[batch[0].condition] = _summarize_error(error)
            else:
                pending_batches += [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
    return results, errors


def _deduplicate_rules(rules: Sequence[Rule]) -> list[Rule]:
    return list({rule.condition: rule for rule in rules}.values())


def _summarize_error(error: Exception) -> str:
    return str(error).strip().splitlines()[0]


def _report(rules: Sequence[Rule], errors: dict[str, str], reason: str) -> None:
    for rule in rules:
        if error := errors.get(rule.condition):
            logger.warning(
                "rule %s in %s %s: %s", rule.rule_id, rule.rule_set, reason, error
            )
