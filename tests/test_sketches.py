"""Tests that approximate aggregates stay within their stated error bounds."""

import random
from collections import Counter, defaultdict

from crosstally.operators import sketches
from tests.compare import to_tuples
from tests.rows import INF, NAN, day, report, reports, silver, make_silver_row


def test_percentile_estimates_are_input_values_within_rank_error(spark):
    rng = random.Random(9)
    rows = [
        make_silver_row("crm", 1 + n % 2, rng.lognormvariate(3, 2) - 5)
        for n in range(20_000)
    ]
    rows += [
        make_silver_row(None, 1, 7.0),
        make_silver_row(None, 1, 7.0),
        make_silver_row(None, 2, -1.0),
    ]
    values_by_group = defaultdict(list)
    for _, value, *_, source, event_date in rows:
        values_by_group[source, event_date].append(value)
        values_by_group[source, None].append(value)

    ignored_rows = [
        make_silver_row("crm", 1, NAN),
        make_silver_row("crm", 3, INF),
        make_silver_row("crm", None),
    ]
    actual = to_tuples(
        sketches.estimate_value_percentiles(
            silver(spark, *rows, *ignored_rows).repartition(7)
        )
    )
    assert Counter(row[:2] for row in actual) == Counter(values_by_group.keys())
    for source, event_date, count, *estimates in actual:
        values = values_by_group[source, event_date]
        assert count == len(values)
        for quantile, estimate in zip(sketches.PERCENTILES.values(), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )


def test_distinct_event_estimate_counts_each_id_once_across_runs(spark):
    rows = [report(f"e{n}", "CRM", run=1) for n in range(30_000)]
    rows += [report(f"e{n}", " crm", run=3) for n in range(20_000, 40_000)]
    rows += [report(None, "", run=1), report("", None, run=2), report("", None, run=2)]
    expected = {
        (day(1), "crm"): (30_000, 30_000, 30_000),
        (day(3), "crm"): (20_000, 20_000, 40_000),
        (day(1), None): (1, 0, 0),
        (day(2), None): (2, 1, 1),
    }
    actual = to_tuples(sketches.estimate_distinct_events(reports(spark, *rows)))
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    for execution_date, source, count, *estimates in actual:
        expected_count, *distinct_counts = expected[execution_date, source]
        assert count == expected_count
        assert all(
            abs(estimate - exact) <= 0.03 * exact
            for estimate, exact in zip(estimates, distinct_counts)
        )


def test_hot_event_ids_include_frequent_ids_and_exclude_rare_ids(spark):
    counts_by_id = {"placeholder": 10_000, None: 900, "": 300, "rare": 149}
    event_ids = [
        *Counter(counts_by_id).elements(),
        *(f"e{n}" for n in range(30_000 - sum(counts_by_id.values()))),
    ]
    random.Random(10).shuffle(event_ids)
    reports_df = reports(
        spark, *map(report, event_ids), report(None, run=2)
    ).repartition(7)
    actual = {
        row[:2]: row[2:] for row in to_tuples(sketches.find_hot_event_ids(reports_df))
    }

    assert actual.pop((day(2), None)) == (1, 1)
    assert {event_id for _, event_id in actual} == {"placeholder", None, ""}
    for (_, event_id), (estimate, run_row_count) in actual.items():
        assert run_row_count == 30_000 and abs(estimate - counts_by_id[event_id]) <= 150
