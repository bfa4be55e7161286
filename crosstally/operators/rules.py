"""Declarative data quality rules, evaluated in a single pass without a shuffle."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    size,
    transform,
)

from crosstally.functions.clock import timestamp_or_now
from crosstally.functions.numbers import OUTLIER_LIMIT
from crosstally.schemas import CRITICAL, WARNING
from crosstally.session import temporary_settings
from crosstally.support.frames import computed_once

# With ANSI mode off, an invalid cast or a division by zero returns null instead of failing the job.
NON_ANSI_CONF = {"spark.sql.ansi.enabled": "false"}

# Spark codegen compiles all conditions into one method, which takes minutes for thousands of rules.
MAX_COMPILED_RULES = 250

ROW_KEY_COLUMNS = ("execution_date", "event_id", "source_system", "event_date")
RULE_LABELS = ("rule_set", "rule_id", "severity", "description")


@dataclass(frozen=True)
class Rule:
    """A SQL condition on a cleaned row. True is a violation; false and null are not."""

    rule_id: str
    severity: str
    condition: str
    description: str
    rule_set: str | None = None


# Built-in rules. Alert consumers depend on their ids, severities and conditions.
NEGATIVE_VALUE = Rule("VAL_001", CRITICAL, "metric_value < 0", "The amount is negative")
MISSING_ID = Rule("VAL_002", CRITICAL, "event_id IS NULL", "The report names no event")
MISSING_SOURCE = Rule(
    "VAL_003",
    CRITICAL,
    "coalesce(source_system, '') = ''",
    "The report names no system",
)
OUTLIER_VALUE = Rule(
    "VAL_004",
    WARNING,
    f"metric_value > {OUTLIER_LIMIT}",
    "The amount is above a million or NaN",
)
MISSING_TIME = Rule(
    "VAL_005", WARNING, "event_ts IS NULL", "The time is missing or unreadable"
)
BUILT_IN_RULES = (
    NEGATIVE_VALUE,
    MISSING_ID,
    MISSING_SOURCE,
    OUTLIER_VALUE,
    MISSING_TIME,
)


def evaluate_rules(df: DataFrame, rules: Sequence[Rule] = BUILT_IN_RULES) -> DataFrame:
    """Add ``verdicts``: one boolean per rule, in order, that is true if the row violates it."""
    verdicts = array(*(expr(f"({rule.condition}\n) IS TRUE") for rule in rules))
    if len(rules) > MAX_COMPILED_RULES:
        # Bypass codegen: Spark interprets the input of a higher-order function.
        verdicts = transform(verdicts, lambda verdict: verdict)
    with temporary_settings(df.sparkSession, NON_ANSI_CONF):
        return df.withColumn(
            "verdicts", verdicts if rules else verdicts.cast("array<boolean>")
        )


def violates_rule(position: int) -> Column:
    """Return whether an evaluated row violates the rule at ``position``."""
    return expr(f"verdicts[{position}]")


def count_violations(
    rules: Sequence[Rule] = BUILT_IN_RULES, severity: str | None = None
) -> Column:
    """Count the rules that an evaluated row violates, optionally filtered by severity."""
    verdicts = col("verdicts")
    severities = _build_label_array(rules, "severity")
    if severity:
        verdicts = F.filter(
            verdicts, lambda _, position: severities[position] == severity
        )
    return size(array_remove(verdicts, False))


def get_violated_rule_ids(rules: Sequence[Rule] = BUILT_IN_RULES) -> Column:
    """Return the ids of the rules that an evaluated row violates."""
    return F.filter(
        _build_label_array(rules, "rule_id"),
        lambda _, position: col("verdicts")[position],
    )


def explode_violations(evaluated_df: DataFrame) -> DataFrame:
    """Explode each evaluated row into one row per violated rule, with that rule's ``position``."""
    return (
        computed_once(evaluated_df, "verdicts")
        .filter(array_contains("verdicts", True))
        .select("*", posexplode("verdicts").alias("position", "_broken"))
        .filter("_broken")
        .drop("verdicts", "_broken")
    )


def get_rule_label(rules: Sequence[Rule], label: str) -> Column:
    """Look up an attribute, such as ``rule_id``, of the rule at a row's ``position``."""
    return get(_build_label_array(rules, label), "position").alias(label)


def find_issues(
    df: DataFrame,
    rules: Sequence[Rule] = BUILT_IN_RULES,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Return one issue per row and violated rule. Duplicate rules produce duplicate issues.

    Clean data or an empty rule list returns an empty DataFrame with the same schema.
    """
    key_columns = [name for name in ROW_KEY_COLUMNS if name in df.columns]
    return explode_violations(
        evaluate_rules(df, rules).select(*key_columns, "verdicts")
    ).select(
        *key_columns,
        *(get_rule_label(rules, label) for label in RULE_LABELS),
        timestamp_or_now(now).alias("detected_at"),
    )


def _build_label_array(rules: Sequence[Rule], label: str) -> Column:
    """Build the label array from one JSON literal, which is far cheaper than a literal per rule."""
    labels_json = json.dumps([getattr(rule, label) for rule in rules])
    return from_json(lit(labels_json), "array<string>")
