"""Tests for event-level reconciliation, using pure-Python references on small random feeds."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, last, zeroifnull

from crosstally.operators import bridge, matching, ordered, reconciliation
from crosstally.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.rows import NAN, at, day, report, reports, table


def latest(spark, *rows):
    return reconciliation.get_latest_reports(reports(spark, *rows))


def test_keeps_latest_report_per_system_even_if_invalid(spark):
    rows = [
        report("a", "CRM ", "5", "2025-05-01", run=3),
        report("a", "crm", "n/a", "2025-05-02", run=2),
        report("a", "erp", "NaN", None),
        report("a", "erp", "9", None),
        report(""),
        report(None),
        report("a", " "),
    ]
    assert_rows_equal(
        latest(spark, *rows),
        [
            ("a", "crm", None, at("2025-05-02"), 2, day(2)),
            ("a", "erp", NAN, None, 2, day(1)),
        ],
    )


def test_mismatches_compare_finite_amounts_numerically(spark):
    amounts = {
        "equal": ["1.0", "1e0", "NaN"],
        "zero": ["0", "-0.0"],
        "apart": ["7", "-1", "7"],
    }
    rows = [
        report(event_id, *pair)
        for event_id, values in amounts.items()
        for pair in zip("cba", values)
    ]
    actual_df = reconciliation.find_value_mismatches(latest(spark, *rows))
    assert_rows_equal(actual_df, [("apart", 3, 2, -1.0, 7.0, "b", "a", 8.0)])


def test_missing_counterparts_consider_only_core_systems(spark):
    rows = [
        report("a", " ERP", None, None, 2),
        report("a", run=3),
        report("b", "pos", run=9),
    ]
    actual_df = reconciliation.find_missing_counterparts(reports(spark, *rows))
    assert_rows_equal(actual_df, [("a", "billing", "crm,erp", day(2), 7)])


def test_majority_requires_three_reports_and_more_than_half_agreeing(spark):
    amounts = {"decided": "5559", "split": "5599", "pair": "55", "low": "155"}
    rows = [
        report(event_id, *pair)
        for event_id, values in amounts.items()
        for pair in zip("abcd", values)
    ]
    assert_rows_equal(
        reconciliation.count_majority_disagreements(latest(spark, *rows)),
        [
            ("a", 2, 0, 1, 0.5),
            ("b", 2, 0, 0, 0.0),
            ("c", 2, 0, 0, 0.0),
            ("d", 1, 1, 0, 1.0),
        ],
    )


def test_bridge_components_sum_to_total_difference(spark):
    rows = [
        report("amount", "crm", "10"),
        report("amount", "erp", "9"),
        report("late", "crm", "20"),
        report("late", "erp", "20", "2025-05-02"),
        report("unusable", "crm", "300"),
        report("unusable", "erp", "NaN"),
        report("missing", "erp", "4000"),
        report("missing", "pos", "4000"),
    ]
    assert_rows_equal(
        bridge.daily_bridge(latest(spark, *rows), "crm", "erp"),
        [
            (day(1), 330.0, 4009.0, -3679.0, 300.0, -4000.0, 20.0, 1.0),
            (day(2), 0.0, 20.0, -20.0, 0.0, 0.0, -20.0, 0.0),
        ],
    )


def test_pair_agreement_matches_brute_force_comparison(spark):
    rng = random.Random(2)
    amounts = defaultdict(dict)
    for i in range(200):
        for system in rng.sample("abcde", rng.randint(1, 5)):
            amounts[system][f"e{i}"] = rng.choice(
                [1.0, 1.0, 2.5, -4.0, 0.0, -0.0, NAN, 1e7]
            )
    amounts["f"] = {"e0": NAN}

    expected = []
    for a, b in combinations(sorted(amounts), 2):
        if shared_ids := amounts[a].keys() & amounts[b].keys():
            abs_diffs = [
                abs(amounts[a][event_id] - amounts[b][event_id])
                for event_id in shared_ids
            ]
            abs_diffs = [diff for diff in abs_diffs if math.isfinite(diff)]
            unmatched_counts = len(amounts[a]) - len(shared_ids), len(amounts[b]) - len(
                shared_ids
            )
            mean_abs_diff = fmean(abs_diffs) if abs_diffs else None
            expected.append(
                (
                    a,
                    b,
                    len(shared_ids),
                    *unmatched_counts,
                    len(abs_diffs),
                    abs_diffs.count(0),
                    mean_abs_diff,
                )
            )
    rows = [
        report(e, s, str(v)) for s, events in amounts.items() for e, v in events.items()
    ]
    assert_rows_equal(
        reconciliation.compute_pair_agreement(latest(spark, *rows)), expected
    )


def test_pair_agreement_preserves_precision_for_hot_key_with_extreme_outlier(spark):
    rows = [report("unknown", str(i), str(i / 4)) for i in range(600)]
    pairs_df = reconciliation.compute_pair_agreement(
        latest(spark, *rows, report("unknown", "far", "-1e300"))
    )
    is_exact = (
        "mean_abs_diff = abs(try_cast(system_a AS int) - try_cast(system_b AS int)) / 4"
    )
    assert pairs_df.filter(is_exact).count() == math.comb(len(rows), 2)


@pytest.mark.parametrize("stretch_rows", [ordered.ROWS_PER_BUCKET, 1])
def test_version_history_has_contiguous_intervals_and_keeps_null_amounts(
    spark, stretch_rows
):
    versions = [
        ("10:00", "1"),
        ("10:00", "2"),
        ("10:01", None),
        ("2025-05-09 10:00", "2"),
    ]
    rows = [report(value=value, time=at(time).isoformat()) for time, value in versions]
    duplicated_df = reports(spark, *rows, *rows, report(time=None))
    assert_rows_equal(
        reconciliation.build_version_history(duplicated_df, stretch_rows),
        [
            ("e1", "crm", 1, at("10:00"), at("10:01"), 2.0, None),
            ("e1", "crm", 2, at("10:01"), at("2025-05-09 10:00"), None, 2.0),
            ("e1", "crm", 3, at("2025-05-09 10:00"), None, 2.0, None),
        ],
    )


def test_version_history_is_independent_of_skew_threshold(spark, data_dir):
    events_df = read_table(spark, data_dir, "metric_events")
    skewed_key_count = ordered.find_skewed_keys(
        events_df, ["event_id", "source_system"], 3
    ).count()
    assert 0 < skewed_key_count < events_df.select("event_id").distinct().count()
    assert_rows_equal(
        reconciliation.build_version_history(events_df, 3),
        reconciliation.build_version_history(events_df),
    )


@pytest.mark.parametrize(("seed", "step_seconds"), [(3, 1200), (4, 47)])
@pytest.mark.parametrize("stretch_rows", [ordered.ROWS_PER_BUCKET, 4])
def test_missing_id_matching_agrees_with_brute_force_search(
    spark, seed, step_seconds, stretch_rows
):
    rng = random.Random(seed)
    typed_rows = [
        (
            rng.choice([None, "", "hot", "hot", f"e{rng.randrange(40)}"]),
            rng.choice("aaabc"),
            rng.choice([1.0, 1.0, 2.0, 0.0, -0.0, float(rng.randrange(50))]),
            at("00:00") + timedelta(seconds=step_seconds * rng.randrange(400)),
        )
        for _ in range(600)
    ]
    expected = []
    for source, value, time in {row[1:] for row in typed_rows if not row[0]}:
        candidates = sorted(
            (diff_seconds, event_id, system)
            for event_id, system, amount, candidate_time in typed_rows
            if event_id and system != source and amount == value
            if (diff_seconds := abs((candidate_time - time).total_seconds())) <= 3600
        )
        diff_seconds, event_id, system = (
            candidates[0] if candidates else (None, None, None)
        )
        candidate_id_count = len({candidate[1] for candidate in candidates})
        expected.append(
            (source, value, time, event_id, system, diff_seconds, candidate_id_count)
        )

    rows = [
        report(i, source, str(value), time.isoformat())
        for i, source, value, time in typed_rows
    ]
    invalid_rows = [
        report(None, value="NaN"),
        report(None, time=None),
        report(None, " "),
    ]
    reports_df = reports(spark, *rows, *invalid_rows)
    assert_rows_equal(
        matching.match_missing_ids(reports_df, stretch_rows=stretch_rows), expected
    )


def test_bucketed_window_matches_single_window_per_group(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice("aab"), n, rng.choice([None, None, None, n])) for n in range(300)
    ]
    df = table(spark, "name string, n int, value int", rows)
    actual_df = ordered.with_bucketed_window(
        df.withColumn("stretch", floor(col("n") / 4)),
        ["name"],
        "n",
        sum_before={"total": col("value")},
        last_before={"before": col("value")},
        first_after={"after": col("value")},
    )
    window = Window.partitionBy("name").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "n",
        zeroifnull(F.sum("value").over(preceding_window)),
        last("value", ignorenulls=True).over(preceding_window),
        first("value", ignorenulls=True).over(following_window),
    )
    assert_rows_equal(actual_df.select("n", "total", "before", "after"), expected_df)
