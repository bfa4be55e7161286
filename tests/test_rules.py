"""Tests for data quality rules, the rule catalog and issue reporting."""

import logging
from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error

from crosstally import schemas
from crosstally.operators import cleaning, issues, rule_catalog, rules
from crosstally.operators.rules import BUILT_IN_RULES, Rule
from crosstally.queries import quality
from crosstally.sources.tables import read_table
from tests.compare import assert_rows_equal, to_tuples
from tests.rows import NAN, at, day, report, reports, silver, make_silver_row, table


def broken(spark, *rows, applied=BUILT_IN_RULES):
    issues_df = rules.find_issues(cleaning.clean(reports(spark, *rows)), applied)
    return issues_df.select("event_id", "rule_id")


def catalog(spark, **conditions):
    rows = [
        (rule_id, "team", "WARNING", sql, "described")
        for rule_id, sql in conditions.items()
    ]
    return table(spark, schemas.VALIDATION_RULES_SCHEMA, rows)


def test_boundary_and_null_values_pass_validation(spark):
    values = ["-0.01", "-0.0", "0", "1000000", "1000000.01", "NaN", "n/a"]
    assert_rows_equal(
        broken(spark, *(report(value, value=value) for value in values)),
        [("-0.01", "VAL_001"), ("1000000.01", "VAL_004"), ("NaN", "VAL_004")],
    )


def test_blank_source_is_flagged_as_missing_but_empty_id_is_not(spark):
    rows = [
        report("null", None),
        report("spaces", "  "),
        report("tab", "\t"),
        report(""),
    ]
    assert_rows_equal(
        broken(spark, *rows), [("null", "VAL_003"), ("spaces", "VAL_003")]
    )


def test_row_produces_one_issue_per_violated_rule(spark):
    cleaned_df = cleaning.clean(reports(spark, report(None, None, "-1", "never")))
    issues_df = rules.find_issues(cleaned_df, now=at("02:00")).select(
        "rule_id", "severity", "detected_at"
    )
    critical_issues = [
        (rule_id, "CRITICAL", at("02:00"))
        for rule_id in ("VAL_001", "VAL_002", "VAL_003")
    ]
    assert_rows_equal(
        issues_df, [*critical_issues, ("VAL_005", "WARNING", at("02:00"))]
    )


def test_rules_can_reference_extra_columns_without_name_collisions(spark):
    extra_columns = dict.fromkeys(["col1", "source", "position", "severity"], lit(3))
    cleaned_df = cleaning.clean(reports(spark, report()).withColumns(extra_columns))
    rule = Rule("SUM", "WARNING", f"{' + '.join(extra_columns)} = 12", "")
    assert_rows_equal(
        rules.find_issues(cleaned_df, [rule]).select("severity"), [("WARNING",)]
    )


def test_superseded_rows_are_not_validated(spark):
    rows = [report(value="-1", time="2025-05-01"), report(value="1", time="2025-05-02")]
    assert_rows_equal(broken(spark, *rows), [])


def test_valid_data_or_empty_rule_list_returns_empty_result_with_same_schema(spark):
    valid_df, invalid_df = (
        cleaning.clean(reports(spark, report(value=value))) for value in ("1", "-1")
    )
    for issues_df in (rules.find_issues(valid_df), rules.find_issues(invalid_df, [])):
        assert issues_df.isEmpty()
        assert issues_df.dtypes == rules.find_issues(invalid_df).dtypes


def test_invalid_cast_or_division_by_zero_in_rule_does_not_fail_job(spark):
    custom_rules = [
        Rule("cast", "WARNING", "CAST(event_id AS INT) > 5 -- numeric ids", ""),
        Rule("ratio", "WARNING", "10 / metric_value > 1", ""),
    ]
    rows = [report("7", value="0"), report("seven", value="2")]
    assert_rows_equal(
        broken(spark, *rows, applied=custom_rules), [("7", "cast"), ("seven", "ratio")]
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_invalid_catalog_rules_are_logged_and_skipped(spark, caplog):
    invalid_conditions = {
        "syntax": "metric_value >",
        "column": "processed_at IS NULL",
        "number": "metric_value + 1",
        "aggregate": "max(metric_value) > 1",
        "unbalanced": "true) OR (true",
        "empty": "",
        "pattern": "event_id RLIKE '('",
        "later_branch": "metric_value > 5 AND event_id RLIKE '('",
        "format": "date_format(event_ts, 'nonsense') = ''",
    }
    with caplog.at_level(logging.WARNING, "crosstally"):
        loaded_rules = rule_catalog.load_rules(
            catalog(spark, valid="metric_value = 0", **invalid_conditions)
        )
    assert [rule.rule_id for rule in loaded_rules] == ["valid"]
    assert all(
        f"rule {rule_id} in team is invalid" in caplog.text
        for rule_id in invalid_conditions
    )


def test_all_rules_in_large_catalog_are_applied(spark):
    threshold_conditions = {f"R{i}": f"metric_value > {i}" for i in range(1500)}
    duplicate_conditions = {f"copy{i}": "metric_value > 0" for i in range(1001)}
    loaded_rules = rule_catalog.load_rules(
        catalog(spark, **threshold_conditions, **duplicate_conditions)
    )
    issues_df = rule_catalog.apply_rules(
        silver(spark, make_silver_row(value=1400.0)), loaded_rules
    )
    assert_rows_equal(
        issues_df.select("rule_id"),
        zip([*[*threshold_conditions][:1400], *duplicate_conditions]),
    )


def test_runtime_error_in_one_rule_does_not_affect_other_rules(spark, caplog):
    history_df = silver(
        spark,
        make_silver_row(event_id="txn-007", value=9.0),
        make_silver_row(event_id="txn-001"),
    )
    catalog_df = catalog(
        spark,
        good="metric_value > 5",
        pattern="metric_value > 5 AND event_id RLIKE '('",
        raises="to_number(event_id, '999') > 5",
        digits="to_number(substr(event_id, 5, 3), '999') > 5",
    )
    with caplog.at_level(logging.WARNING, "crosstally"):
        issues_df = rule_catalog.apply_rules(
            history_df, rule_catalog.load_rules(catalog_df)
        )
    assert_rows_equal(
        issues_df.select("event_id", "rule_id"),
        [("txn-007", "good"), ("txn-007", "digits")],
    )
    assert "rule raises in team failed on a row" in caplog.text
    assert_rows_equal(
        rule_catalog.dry_run(history_df, catalog_df).select(
            "rule_id", "is_valid", "flagged_rows"
        ),
        [
            ("good", True, 1),
            ("pattern", False, None),
            ("raises", True, None),
            ("digits", True, 1),
        ],
    )


def test_input_read_errors_are_not_treated_as_rule_failures(spark):
    error_expr = raise_error("made-up outage").cast("string")
    unreadable_df = silver(spark, make_silver_row()).withColumn("event_id", error_expr)
    with pytest.raises(Exception, match="made-up outage"):
        rule_catalog.apply_rules(unreadable_df, BUILT_IN_RULES)
    with pytest.raises(Exception, match="made-up outage"):
        rule_catalog.run_skipping_failed_rules(
            lambda _: unreadable_df.collect(), unreadable_df, BUILT_IN_RULES
        )


def test_dry_run_returns_one_row_per_catalog_row(spark):
    history_df = silver(
        spark,
        make_silver_row("crm", 1, NAN),
        make_silver_row("erp", 3, 9.0),
        make_silver_row(None, None, 9.0),
    )
    catalog_df = catalog(
        spark, high="metric_value > 5", never="false", unknown="tax > 0"
    )
    expected = [
        ("team", "high", True, 3, 2, day(1), day(3)),
        ("team", "never", True, 0, 0, None, None),
        ("team", "unknown", False, None, None, None, None),
    ]
    assert_rows_equal(
        rule_catalog.dry_run(history_df, catalog_df.union(catalog_df)), expected * 2
    )


def test_combined_rule_sets_match_per_rule_filters(spark, data_dir):
    cleaned_df = quality.clean_events(spark, data_dir).cache()
    custom_rules = rule_catalog.load_rules(
        read_table(spark, data_dir, "validation_rules")
    )
    key_columns = ["execution_date", "event_id", "source_system", "event_date"]
    violations = [
        (row, rule)
        for rule in (*BUILT_IN_RULES, *custom_rules)
        for row in to_tuples(cleaned_df.filter(rule.condition).select(*key_columns))
    ]
    cleaned_df.unpersist()
    assert_rows_equal(
        quality.combined_rule_sets(spark, data_dir),
        [
            (*row, rule.rule_set, rule.rule_id, rule.severity)
            for row, rule in violations
        ],
    )
    assert_rows_equal(
        quality.custom_rule_issues(spark, data_dir, "finance"),
        [
            (*row, rule.rule_id, rule.severity, rule.description)
            for row, rule in violations
            if rule.rule_set == "finance"
        ],
    )
    assert quality.custom_rule_issues(spark, data_dir, "no such set").isEmpty()


def test_counts_include_only_violated_rules_and_duplicates_affect_only_input_count(
    spark,
):
    rows = [report("a", value="-1", time=None)] * 2 + [report("b"), report("c", run=2)]
    assert_rows_equal(
        issues.counts_by_rule(reports(spark, *rows)),
        [
            (day(1), "VAL_001", "CRITICAL", 1, 3, 2, 2),
            (day(1), "VAL_005", "WARNING", 1, 3, 2, 2),
        ],
    )


def test_each_request_is_evaluated_with_its_own_filters(spark):
    reports_df = reports(
        spark, report("a", "crm", "-1", "2025-05-01"), report("a", "all", "1")
    )
    request_args = [("2025-05-01", source) for source in ("all", "crm", "CRM")] + [
        ("2025-5-1", "all")
    ]
    requests = [
        (request_id, at("02:00"), *args) for request_id, args in enumerate(request_args)
    ]
    assert_rows_equal(
        issues.request_outcomes(
            table(spark, schemas.RUN_REQUESTS_SCHEMA, requests), reports_df
        ),
        [
            (0, "SUCCEEDED", 2, 1, 0, None),
            (1, "SUCCEEDED", 1, 1, 1, "WARNING"),
            (2, "SUCCEEDED", 0, 0, 0, None),
            (3, "FAILED", None, None, None, None),
        ],
    )


def test_issue_can_be_resolved_and_reopened(spark):
    values_by_run = {1: "5", 2: "-1", 4: "5", 5: "-1"}
    rows = [report("a", value=value, run=run) for run, value in values_by_run.items()]
    rows += [report("b", time=None), report("b", run=3), report("", value="-1")]
    assert_rows_equal(
        issues.track_lifecycle(cleaning.clean(reports(spark, *rows))),
        [
            ("a", "VAL_001", day(2), 2, day(4), True),
            ("b", "VAL_005", day(1), 1, day(3), False),
        ],
    )


def test_stratified_sample_is_uniform_deterministic_and_complete_for_small_strata(
    spark,
):
    schema = (
        "rule_id string, source_system string, execution_date date, event_id string"
    )
    large_stratum = [("R", "crm", day(1 + i // 500), f"e{i:04d}") for i in range(2000)]
    small_stratum = [("R", None, day(1), None), ("R", "", day(1), "x")]
    sample = to_tuples(
        issues.stratified_sample(
            table(spark, schema, large_stratum + small_stratum), size=200
        )
    )
    shuffled_df = table(spark, schema, small_stratum + large_stratum[::-1]).repartition(
        5
    )
    assert_rows_equal(issues.stratified_sample(shuffled_df, size=200), sample)

    assert Counter((row[1], row[5]) for row in sample) == {
        ("crm", 2000): 200,
        (None, 2): 2,
    }
    crm_sample = [row for row in sample if row[1] == "crm"]
    assert sorted(row[2] for row in crm_sample) == list(range(1, 201))
    assert len({row[4] for row in crm_sample}) == 200
    assert all(
        30 <= count <= 70 for count in Counter(row[3] for row in crm_sample).values()
    )
