"""Tests for fitted models, using pure-Python reference implementations or held-out rows."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, stdev

import pytest

from crosstally.models import attribution, clipping, clocks, consensus, limits, volume
from crosstally.operators import cleaning
from crosstally.sources.tables import read_table
from crosstally.support import sizing
from tests.compare import assert_rows_equal, to_tuples
from tests.rows import (
    INF,
    NAN,
    at,
    day,
    report,
    reports,
    silver,
    make_silver_row,
    table,
)

LATEST_SCHEMA = "event_id string, source_system string, metric_value double"


def make_silver_row_on_date(
    event_date: date, source: str, value: float | None = 1.0
) -> tuple:
    return (
        "e",
        value,
        at(f"{event_date} 10:00"),
        at("02:00"),
        "1.0.0",
        source,
        event_date,
    )


def compute_clipped_stats(values: list[float]) -> tuple:
    retained, iterations = values, 0
    while iterations < 10 and len(set(retained)) > 1:
        mean, stddev = fmean(retained), stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(values),
        len(retained),
        iterations,
        round(fmean(retained), 2),
        min(retained),
        max(retained),
    )


def test_clipped_means_match_reference_sigma_clipping_per_group(spark):
    rng = random.Random(6)
    groups = {
        "skewed": [round(rng.lognormvariate(4, 1), 1) for _ in range(500)]
        + [-3e4, 5e8],
        "endless": [1.0] * 30 + [100.0**power for power in range(1, 14)],
        "close": [1e9 + rng.randrange(9) for _ in range(99)] + [1e9 + 40],
        "equal": [0.1] * 50,
        "single": [-2.0],
        None: [0.0, -0.0, 1.0] * 9 + [77.0],
    }
    rows = [
        make_silver_row(source, 1, value)
        for source, values in groups.items()
        for value in values
    ]
    ignored_rows = [
        make_silver_row("single", 1, NAN),
        make_silver_row("single", None),
        make_silver_row("nothing", 1, INF),
    ]
    assert_rows_equal(
        clipping.clipped_means(silver(spark, *rows, *ignored_rows)),
        [
            (source, day(1), *compute_clipped_stats(values))
            for source, values in groups.items()
        ],
    )


@pytest.fixture(scope="module")
def shared_events():
    """Return amounts by event and system, where one system adds tax and another is noisy."""
    rng = random.Random(7)
    events = {}
    for i in range(120):
        true_value = rng.uniform(5, 500)
        amounts = {
            "a": true_value,
            "b": true_value,
            "taxed": 1.2 * true_value,
            "wild": rng.uniform(0.5, 2) * true_value,
        }
        events[f"e{i}"] = dict(rng.sample(sorted(amounts.items()), rng.randint(2, 4)))
    return events | {"island": {"x": 1.0, "y": 1e6}}


@pytest.fixture(scope="module")
def latest(spark, shared_events):
    valid_rows = [
        (event_id, *item)
        for event_id, amounts in shared_events.items()
        for item in amounts.items()
    ]
    invalid_rows = [("e1", "zero", 0.0), ("e1", "nan", NAN), ("e1", "null", None)]
    return table(
        spark,
        LATEST_SCHEMA,
        [*valid_rows, *invalid_rows, ("lone", "a", 5.0), ("lone", "b", 2e6)],
    )


def mean_per_system(events: dict, metric_fn) -> dict[str, float]:
    values_by_system = defaultdict(list)
    for event_id, amounts in events.items():
        for system, amount in amounts.items():
            values_by_system[system].append(metric_fn(event_id, amount))
    return {system: fmean(values) for system, values in values_by_system.items()}


@pytest.mark.parametrize("broadcast_limit", [sizing.BROADCAST_LIMIT_BYTES, 0])
def test_consensus_matches_reference_iterative_reweighting(
    shared_events, latest, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    weights, estimates = defaultdict(lambda: 1.0), {}
    for _ in range(10):
        for event_id, amounts in shared_events.items():
            estimates[event_id] = fmean(
                amounts.values(), [weights[system] for system in amounts]
            )
        distances = mean_per_system(
            shared_events,
            lambda event_id, amount: abs(amount - estimates[event_id])
            / (amount + estimates[event_id]),
        )
        weights = {
            system: 1 / (0.01 + distance) for system, distance in distances.items()
        }
    expected = [
        (event_id, len(shared_events[event_id]), value)
        for event_id, value in estimates.items()
    ]
    assert_rows_equal(consensus.estimate_consensus_values(latest), expected)


def test_scale_factors_match_reference_alternating_fit_and_recover_tax_rate(
    shared_events, latest
):
    offsets, log_levels = defaultdict(float), {}
    for _ in range(20):
        for event_id, amounts in shared_events.items():
            log_levels[event_id] = fmean(
                math.log(value) - offsets[s] for s, value in amounts.items()
            )
        offsets = mean_per_system(
            shared_events,
            lambda event_id, value: math.log(value) - log_levels[event_id],
        )
    counts = Counter(system for amounts in shared_events.values() for system in amounts)
    expected = [
        (system, counts[system], math.exp(offset)) for system, offset in offsets.items()
    ]
    assert_rows_equal(consensus.estimate_scale_factors(latest), expected)
    assert math.exp(offsets["taxed"] - offsets["a"]) == pytest.approx(1.2, rel=0.05)


def test_recovers_injected_clock_offsets_despite_outlier_timestamps(spark):
    offset_seconds = {"slow": -5, "exact": 0, "local": 7200}
    rows = [
        (f"e{i}", system, at("10:00") + timedelta(minutes=i, seconds=offset))
        for i in range(20)
        for system, offset in offset_seconds.items()
    ]
    rows[2] = ("e0", "local", at("1970-01-01"))
    ignored_rows = [
        ("pair", "slow", at("12:00")),
        ("pair", "lone", at("13:00")),
        ("pair", "x", None),
    ]
    schema = "event_id string, source_system string, event_ts timestamp"
    assert_rows_equal(
        clocks.clock_offsets(table(spark, schema, rows + ignored_rows)).drop(
            "offset_q1", "offset_q3"
        ),
        [
            ("slow", 20, -5.0, 0.0),
            ("exact", 20, 0.0, 0.05),
            ("local", 20, 7200.0, 0.95),
        ],
    )


def test_limits_require_thirty_samples_with_nonzero_variance_and_flag_zero(spark):
    history = {
        "fit": [10.0, 20.0] * 15 + [0.0, 2e6],
        "few": [10.0, 20.0] * 14,
        "flat": [0.3] * 40,
    }
    rows = [
        make_silver_row(source, None, value)
        for source, values in history.items()
        for value in values
    ]
    limits_df = limits.fit_limits(silver(spark, *rows))
    values = ["0", "15", "50", "NaN", "Infinity"]
    new_rows = [
        report(source + value, source, value) for source in history for value in values
    ]
    actual_df = limits.filter_outside_limits(
        cleaning.clean(reports(spark, *new_rows)), limits_df
    )
    assert_rows_equal(
        actual_df.select("event_id", "side"), [("fit0", "low"), ("fit50", "high")]
    )


def test_forecast_ignores_outages_and_data_after_training_cutoff(spark):
    last_training_day = date(2025, 4, 30)
    outage_date = date(2025, 4, 7)
    dates = [last_training_day - timedelta(days_ago) for days_ago in range(49)]
    counts = {
        event_date: 40 if event_date.weekday() < 5 else 5
        for event_date in dates
        if event_date != outage_date
    }
    training_rows = [
        make_silver_row_on_date(event_date, "crm")
        for event_date in Counter(counts).elements()
    ]
    future_rows = [make_silver_row("crm", 5)] * 500 + [
        make_silver_row("new", 5),
        make_silver_row("", 5),
    ]
    forecast_df = volume.forecast_volume(
        silver(spark, *training_rows, *future_rows), last_training_day
    )
    expected = [("crm", day(day_num), 0, 40.0, 40.0) for day_num in (1, 2, 6, 7)]
    expected += [("crm", day(day_num), 0, 5.0, 5.0) for day_num in (3, 4)]
    assert_rows_equal(forecast_df, [*expected, ("crm", day(5), 500, 240 / 7, 40.0)])


def test_attribution_falls_back_to_fewer_features_and_predicts_null_when_untrained(
    spark,
):
    labelled_rows = [
        report(f"txn-{n}", "CRM", time="2025-05-01 10:00:00") for n in range(3)
    ]
    labelled_rows += [
        report(f"shp-{n}", "depot", time="2025-05-01T10:00:00Z") for n in range(2)
    ]
    unlabelled_rows = [
        report("new-1", None),
        report("shp-9", " ", time="?"),
        report(None, "", "", None),
    ]
    reports_df = attribution.labelled_reports(
        reports(spark, *labelled_rows, *unlabelled_rows, *unlabelled_rows)
    )
    unlabelled_df = reports_df.filter("actual_source IS NULL")

    predictions_df = attribution.SourceModel.fit(reports_df).predict(unlabelled_df)
    expected = [("new-1", "depot"), ("shp-9", "depot"), (None, "crm")]
    assert_rows_equal(predictions_df.select("event_id", "predicted_source"), expected)
    untrained_predictions_df = attribution.SourceModel.fit(unlabelled_df).predict(
        unlabelled_df
    )
    assert_rows_equal(
        untrained_predictions_df.select("predicted_source"), [(None,)] * 3
    )
