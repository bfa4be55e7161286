"""Tests for alarm evaluation and dashboard statistics over metric points."""

import pytest

from crosstally import schemas
from crosstally.operators import alarms, metrics
from crosstally.operators.alarms import Alarm
from crosstally.plans.alarm import evaluate_alarm, get_notification_table
from tests.compare import assert_rows_equal
from tests.rows import INF, NAN, at, make_metric_point, points, table


def test_breaches_separated_by_gap_notify_twice_without_duplicates(spark, tmp_path):
    values = {
        "10:00": 300.0,
        "10:04:59": 201.0,
        "10:10": 600.0,
        "10:15": 600.0,
        "10:20": 500.0,
    }
    ignored = [
        make_metric_point("09:00", NAN),
        make_metric_point("11:00", None),
        make_metric_point("10:05", 900.0, name="RowsRead"),
    ]
    points_df = points(
        spark, *(make_metric_point(*item) for item in values.items()), *ignored
    )
    path = str(tmp_path / "notifications")

    evaluate_alarm(
        points_df.filter("hour(point_ts) = 10 AND minute(point_ts) < 5"), path
    )
    assert_rows_equal(
        evaluate_alarm(points_df, path).drop("metric_namespace"),
        [
            (at("10:00"), 501.0, "ALARM", True),
            (at("10:05"), None, "OK", False),
            (at("10:10"), 600.0, "ALARM", True),
            (at("10:15"), 600.0, "ALARM", False),
            (at("10:20"), 500.0, "OK", False),
        ],
    )
    stored_df = get_notification_table(spark, path).read()
    assert_rows_equal(stored_df.select("period_start"), zip([at("10:00"), at("10:10")]))


def test_multi_period_alarm_requires_consecutive_breaches(spark):
    alarm = Alarm(period_seconds=3600, threshold=1.0, evaluation_periods=2)
    points_df = points(
        spark, *(make_metric_point(f"0{hour}:30", 2.0) for hour in (1, 3, 4, 5, 7, 8))
    )
    notifications_df = alarms.notifications(alarms.period_sums(points_df, alarm), alarm)
    assert_rows_equal(
        notifications_df.select("period_start"), zip([at("04:00"), at("08:00")])
    )


def test_every_period_in_long_data_gap_has_a_state(spark):
    points_df = points(
        spark,
        make_metric_point("2025-01-01 00:00", 1.0),
        make_metric_point("2025-03-02 00:00", 1.0),
    )
    states_df = alarms.evaluate_states(alarms.period_sums(points_df))
    assert (
        states_df.count()
        == states_df.select("period_start").distinct().count()
        == 60 * 288 + 1
    )


def test_alarm_requires_positive_period():
    with pytest.raises(ValueError):
        Alarm(period_seconds=0)


def test_contributors_are_ranked_by_sum_then_name(spark):
    sums = {"b": 200.0, None: 200.0, "a": 200.0, "c": 200.0, "d": -300.5}
    rows = [make_metric_point("10:00", value, source) for source, value in sums.items()]
    rows += [
        make_metric_point("10:05", value + 1, source) for source, value in sums.items()
    ]
    contributors_df = alarms.top_contributors(points(spark, *rows))
    assert_rows_equal(
        contributors_df.select(
            "period_start", "source_rank", "source_system", "issues_sum"
        ),
        [(at("10:05"), rank, source, 504.5) for rank, source in enumerate("abc", 1)],
    )


def test_point_is_late_only_after_grace_period(spark):
    late_arrival = "10:15:00.000001"
    rows = [
        make_metric_point("10:00", 400.0, arrived="10:15"),
        make_metric_point("10:01", 101.0, arrived=late_arrival),
    ]
    late_periods_df = alarms.find_late_point_periods(
        points(spark, *rows, make_metric_point("11:00", 900.0))
    )
    assert_rows_equal(
        late_periods_df,
        [("quality/prod", at("10:00"), 1, 400.0, 501.0, True, at(late_arrival))],
    )


def test_each_configured_alarm_uses_its_own_period_source_and_evaluation_periods(spark):
    configs = [
        ("any", "quality/prod", "IssuesCount", None, 600, 15.0, 1),
        ("crm twice", "quality/prod", "IssuesCount", "crm", 300, 5.0, 2),
        ("no period", "quality/prod", "IssuesCount", None, 0, 0.0, 1),
        ("no patience", "quality/prod", "IssuesCount", None, 300, 0.0, 0),
        ("elsewhere", "quality/dev", "IssuesCount", None, 300, -1.0, 1),
    ]
    values = {"10:00": 50.0, "10:05": 10.0, "10:10": 11.0, "10:20": 10.0}
    points_df = points(
        spark,
        *(make_metric_point(*item) for item in values.items()),
        make_metric_point("10:25", 9.0, "erp"),
    )
    assert_rows_equal(
        alarms.configured_episodes(
            points_df, table(spark, schemas.ALARM_CONFIGS_SCHEMA, configs)
        ),
        [
            ("any", at("10:00"), at("10:10"), 1, 60.0),
            ("any", at("10:20"), at("10:30"), 1, 19.0),
            ("crm twice", at("10:05"), at("10:15"), 2, 11.0),
        ],
    )


def test_first_matching_dimension_is_used_even_if_null(spark):
    def make_point_with_dimensions(value, *pairs):
        dimensions = [
            pair and {"dim_name": pair[0], "dim_value": pair[1]} for pair in pairs
        ]
        return "ns", "m", value, None, dimensions or None, at("10:59"), at("11:00")

    rows = [
        make_point_with_dimensions(
            1.0, None, ("Severity", "X"), ("SourceSystem", "a"), ("SourceSystem", "b")
        ),
        make_point_with_dimensions(
            2.0, ("SourceSystem", None), ("SourceSystem", "a"), ("severity", "X")
        ),
        make_point_with_dimensions(4.0),
        make_point_with_dimensions(INF),
    ]
    assert_rows_equal(
        metrics.compute_hourly_statistics(points(spark, *rows)).drop(
            "metric_namespace", "metric_name"
        ),
        [
            ("a", "X", at("10:00"), 1, 1.0, 1.0, 1.0, 1.0),
            (None, None, at("10:00"), 2, 6.0, 2.0, 4.0, 3.0),
        ],
    )


def test_backtest_episodes_end_at_non_breaching_or_empty_period(spark):
    values = {0: 9.0, 5: 9.0, 10: 3.0, 15: 9.0, 25: 9.0, 30: 2.0, 35: NAN}
    sums_df = alarms.period_sums(
        points(spark, *(make_metric_point(f"10:{m:02}", v) for m, v in values.items()))
    )
    assert_rows_equal(
        alarms.backtest(sums_df, [2, 3, 9], [1, 2]).drop("metric_namespace"),
        [
            (2.0, 1, 2, 5, 4),
            (2.0, 2, 1, 3, 3),
            (3.0, 1, 3, 4, 2),
            (3.0, 2, 1, 1, 1),
            (9.0, 1, 0, 0, 0),
            (9.0, 2, 0, 0, 0),
        ],
    )
