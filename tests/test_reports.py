"""Tests for the health, divergence and value distribution reports."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from crosstally.operators import distributions, divergence, health
from tests.compare import assert_rows_equal
from tests.rows import INF, NAN, day, silver, make_silver_row


def make_rows_with_negatives(source, day_num, negative_count, row_count):
    return [
        make_silver_row(source, day_num, -1.0 if i < negative_count else 1.0)
        for i in range(row_count)
    ]


def pairs_of(spark, *rows):
    return divergence.find_divergent_pairs(divergence.daily_means(silver(spark, *rows)))


def test_health_status_uses_unrounded_negative_rate(spark):
    counts_by_source = {
        "none": (0, 20),
        "few": (1, 21),
        "limit": (1, 20),
        "almost": (100, 2001),
    }
    rows = [
        row
        for source, counts in counts_by_source.items()
        for row in make_rows_with_negatives(source, 1, *counts)
    ]
    health_df = health.daily_health(silver(spark, *rows))
    assert_rows_equal(
        health_df.select("source_system", "issues_pct", "health_status"),
        [
            ("none", 0.0, "OK"),
            ("few", 4.76, "WARNING"),
            ("limit", 5.0, "CRITICAL"),
            ("almost", 5.0, "WARNING"),
        ],
    )


def test_nulls_are_counted_but_not_averaged_and_nan_sorts_highest(spark):
    rows = [make_silver_row("a", 1, value) for value in (None, 1.0, 2e6)]
    rows += [
        make_silver_row(None, 1, NAN),
        make_silver_row("", 1, 3.0),
        make_silver_row("b", 1, None),
        make_silver_row("a", None),
    ]
    assert_rows_equal(
        health.daily_health(silver(spark, *rows)),
        [
            ("a", day(1), 3, 1000000.5, 1.0, 2e6, 0, 1, 0.0, "OK"),
            (None, day(1), 2, NAN, 3.0, NAN, 0, 1, 0.0, "OK"),
            ("b", day(1), 1, None, None, None, 0, 0, 0.0, "OK"),
        ],
    )


@pytest.mark.parametrize(
    ("worst_first", "order"),
    [
        (False, ["warned", "big", "ok", None, "bad"]),
        (True, ["bad", "warned", "big", "ok", None]),
    ],
)
def test_single_day_health_is_ranked_by_status_then_volume(spark, worst_first, order):
    counts_by_source = {
        "bad": (1, 1),
        "warned": (1, 30),
        "ok": (0, 1),
        None: (0, 1),
        "big": (0, 2),
    }
    rows = [
        row
        for source, counts in counts_by_source.items()
        for row in make_rows_with_negatives(source, 2, *counts)
    ]
    health_df = health.daily_health(
        silver(spark, *rows, make_silver_row("other day", 1)), day(2)
    )
    ranked_df = health.rank_health(health_df, worst_first=worst_first)
    assert_rows_equal(
        ranked_df.select("report_rank", "source_system"), enumerate(order, 1)
    )


def test_rollup_distinguishes_subtotals_from_null_source(spark):
    rollup_df = health.monthly_rollup(
        silver(spark, make_silver_row(None, 2, 4.0), make_silver_row("a", 3, INF))
    )
    assert_rows_equal(
        rollup_df.select(
            "report_level", "source_system", "month_start", "record_count", "finite_avg"
        ),
        [
            ("source_month", None, day(1), 1, 4.0),
            ("source_month", "a", day(1), 1, None),
            ("source", None, None, 1, 4.0),
            ("source", "a", None, 1, None),
            ("month", None, day(1), 2, 4.0),
            ("total", None, None, 2, 4.0),
        ],
    )


def test_incident_ends_on_ok_day_or_date_gap(spark):
    counts_by_day = {1: (1, 30), 2: (1, 1), 4: (1, 30), 6: (0, 1), 7: (1, 1)}
    rows = [
        row
        for day_num, counts in counts_by_day.items()
        for row in make_rows_with_negatives(None, day_num, *counts)
    ]
    assert_rows_equal(
        health.find_incidents(health.daily_health(silver(spark, *rows))),
        [
            (None, day(1), day(2), 2, "CRITICAL", 31, 2, day(6)),
            (None, day(4), day(4), 1, "WARNING", 30, 1, day(6)),
            (None, day(7), day(7), 1, "CRITICAL", 1, 1, None),
        ],
    )


def test_baseline_uses_previous_seven_calendar_days(spark):
    rows = [
        make_silver_row("a", 1, 10.0),
        make_silver_row("a", 8, 20.0),
        make_silver_row("a", 8, NAN),
        make_silver_row("a", 9, 5.0),
    ]
    assert_rows_equal(
        health.compare_to_baseline(silver(spark, *rows)),
        [
            ("a", day(1), 1, 10.0, 0.0, None, None),
            ("a", day(8), 2, 20.0, 1 / 7, 10.0, 14.0),
            ("a", day(9), 1, 5.0, 2 / 7, 20.0, 3.5),
        ],
    )


def test_finds_data_gaps_between_first_report_and_last_complete_day(spark):
    days_by_source = {
        "gappy": [15, 18, 25],
        "steady": [18, 19],
        "": [1],
        "future": [30],
    }
    rows = [
        make_silver_row(source, day_num)
        for source, days in days_by_source.items()
        for day_num in days
    ]
    assert_rows_equal(
        health.find_data_gaps(silver(spark, *rows)),
        [("gappy", day(16), day(17), 2, False), ("gappy", day(19), day(19), 1, True)],
    )


def test_divergence_requires_diff_above_ten_and_reports_pct_of_first_system(spark):
    means = {
        1: (10.0, 20.0),
        2: (10.0, 20.01),
        3: (0.0, 50.0),
        4: (-50.0, 50.0),
        5: (16.01, 6.01),
    }
    rows = [
        make_silver_row(source, day_num, mean)
        for day_num, pair in means.items()
        for source, mean in zip("Ba", pair)
    ]
    assert_rows_equal(
        pairs_of(spark, *rows).select("event_date", "system_a", "pct_diff"),
        [
            (day(2), "B", 100.1),
            (day(3), "B", None),
            (day(4), "B", -200.0),
            (day(5), "B", 62.46),
        ],
    )


def test_divergence_excludes_missing_sources_and_non_finite_means(spark):
    means = {
        "a": 0.0,
        "b": 100.0,
        "c": 300.0,
        None: 900.0,
        "": 900.0,
        "n": NAN,
        "i": INF,
    }
    ranked_df = divergence.rank_pairs(
        pairs_of(spark, *(make_silver_row(s, 1, v) for s, v in means.items()))
    )
    assert_rows_equal(
        ranked_df.select("report_rank", "system_a", "system_b"),
        [(1, "b", "c"), (2, "a", "b"), (3, "a", "c")],
    )


def test_classify_causes_distinguishes_invalid_values_from_real_divergence(spark):
    values_by_day = {1: [10.0, 2e6], 2: [90.0], 3: [-90.0]}
    rows = [
        make_silver_row("a", day_num, value)
        for day_num, values in values_by_day.items()
        for value in values
    ]
    means_df = divergence.daily_means(
        silver(
            spark,
            *rows,
            *(make_silver_row("b", day_num, 12.0) for day_num in values_by_day),
        )
    )
    assert_rows_equal(
        divergence.classify_causes(means_df).select(
            "event_date", "valid_diff", "cause"
        ),
        [
            (day(1), 2.0, "bad_values"),
            (day(2), 78.0, "real_gap"),
            (day(3), None, "no_valid_values"),
        ],
    )


def test_longest_streak_ties_are_broken_by_earliest_start(spark):
    means = {1: 50.0, 2: 60.0, 3: 1.0, 4: 50.0, 5: 70.0, 6: NAN, 7: 50.0}
    rows = [
        row
        for day_num, mean in means.items()
        for row in (make_silver_row("a", day_num), make_silver_row("b", day_num, mean))
    ]
    actual_df = divergence.summarize_persistence(
        divergence.daily_means(silver(spark, *rows))
    )
    assert_rows_equal(actual_df, [("a", "b", 6, 5, 2, day(1), 69.0)])


def test_worst_values_returns_top_five_with_total_flagged_count(spark):
    amounts = [
        (-9.0, "b"),
        (-9.0, None),
        (-9.0, "a"),
        (-1.0, "c"),
        (-5.0, "d"),
        (-5.0, "d"),
    ]
    rows = [
        make_silver_row("", 1, *amount)
        for amount in (*amounts, (2e6, "e"), (-INF, "f"), (1e6, "g"))
    ]
    expected_negatives = [
        ("VAL_001", rank, event_id, 6)
        for rank, event_id in enumerate(["a", "b", None, *"dd"], 1)
    ]
    actual_df = distributions.worst_values(silver(spark, *rows))
    assert_rows_equal(
        actual_df.select("rule_id", "value_rank", "event_id", "flagged_rows"),
        [*expected_negatives, ("VAL_004", 1, "e", 1)],
    )


def test_weekly_drift_matches_kolmogorov_smirnov_statistic(spark):
    rng = random.Random(1)
    samples = [
        (rng.choice("aab"), rng.choice([1, 6, 11, 12, 27]), float(rng.randint(-20, 60)))
        for _ in range(900)
    ]
    weekly_values = defaultdict(list)
    for source, day_num, value in samples:
        weekly_values[source, day(day_num) - timedelta(day(day_num).weekday())].append(
            value
        )

    def ecdf(values, x):
        return sum(value <= x for value in values) / len(values)

    def ks_statistic(current, previous):
        return max(
            abs(ecdf(current, x) - ecdf(previous, x)) for x in current + previous
        )

    expected = [
        (source, week, len(current), len(previous), ks_statistic(current, previous))
        for (source, week), current in weekly_values.items()
        if (previous := weekly_values.get((source, week - timedelta(7))))
    ]
    ignored_rows = [
        make_silver_row("a", 6, NAN),
        make_silver_row("a", None),
        make_silver_row("", 6),
        make_silver_row("", 12),
    ]
    silver_df = silver(
        spark, *(make_silver_row(*sample) for sample in samples), *ignored_rows
    )
    assert_rows_equal(distributions.weekly_drift(silver_df), expected)
