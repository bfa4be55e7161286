"""End-to-end tests from raw lines to reports and alarm, using one day of synthetic data.

Expected results are calculated by hand.
"""

import pytest

from crosstally.operators import divergence, envelopes, reactions
from crosstally.queries import ingest
from tests.compare import assert_rows_equal
from tests.lake import Lake, make_raw_line
from tests.rows import at, day, raw_lines

LINES = [
    make_raw_line("order-001", "CRM", 850, "2025-05-01T08:30:00Z"),
    make_raw_line("order-002", "CRM", 1200, "2025-05-01T09:15:00Z"),
    make_raw_line("order-002", "CRM", 1250, "2025-05-01T09:45:00Z"),
    make_raw_line("order-003", "erp", 900, "2025-05-01T10:00:00Z"),
    make_raw_line("order-004", "erp", -50, "2025-05-01T10:30:00Z"),
    make_raw_line("order-005", "billing", 1100, "2025-05-01T11:00:00Z"),
    make_raw_line(None, "billing", 300, "2025-05-01T11:30:00Z"),
    make_raw_line("order-007", "crm", 1_500_000, "2025-05-01T12:00:00Z"),
    make_raw_line("order-008", "erp", 875, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write a raw lines table with the sample day and a next-day spike of undated reports."""
    tables_dir = tmp_path_factory.mktemp("tables")
    undated_df = raw_lines(
        spark, 2, *(make_raw_line(event_id, time=None) for event_id in range(501))
    )
    raw_lines(spark, 1, *LINES).union(undated_df).write.parquet(
        f"{tables_dir}/raw_lines.parquet"
    )
    return str(tables_dir)


def test_daily_run_produces_issue_counts_divergence_report_and_metric_point(
    spark, tmp_path
):
    lake = Lake(spark, tmp_path)
    lake.deliver(1, *LINES)
    report = lake.job.run(day(1))
    assert report.issues_by_rule == {
        "VAL_001": 1,
        "VAL_002": 1,
        "VAL_004": 1,
        "VAL_005": 1,
    }
    assert_rows_equal(
        lake.job.silver.read().groupBy("source_system", "event_date").count(),
        [
            ("crm", day(1), 3),
            ("billing", day(1), 2),
            ("erp", day(1), 2),
            ("erp", None, 1),
        ],
    )

    pairs_df = divergence.find_divergent_pairs(
        divergence.daily_means(lake.job.silver.read())
    )
    assert_rows_equal(
        divergence.rank_pairs(pairs_df).drop("event_date"),
        [
            ("billing", "crm", 700.0, 500700.0, 500000.0, 71428.57, 1),
            ("crm", "erp", 500700.0, 425.0, 500275.0, 99.92, 2),
            ("billing", "erp", 700.0, 425.0, 275.0, 39.29, 3),
        ],
    )

    parsed_df = envelopes.parse_envelopes(
        envelopes.wrap_messages(lake.job.outbox.read_all(), "dev")
    )
    (point,) = reactions.metric_points(parsed_df).collect()
    assert point[2:6] == ("quality/dev", "IssuesCount", 4.0, "Count")
    expected = {"SourceSystem": "all", "Severity": "WARNING", "Environment": "dev"}
    assert dict(point.dimensions) == expected


def test_health_report_summarizes_each_source_system(spark, tables):
    assert_rows_equal(
        ingest.raw_to_health_report(spark, tables).drop("event_date"),
        [
            ("crm", 3, 500700.0, 850.0, 1500000.0, 0, 1, 0.0, "OK", 1),
            ("billing", 2, 700.0, 300.0, 1100.0, 0, 0, 0.0, "OK", 2),
            ("erp", 2, 425.0, -50.0, 900.0, 1, 0, 50.0, "CRITICAL", 3),
        ],
    )


def test_only_issue_spike_triggers_alarm(spark, tables):
    assert_rows_equal(
        ingest.raw_to_alarm(spark, tables),
        [
            (day(1), 4, "WARNING", at("2025-05-02 02:00"), 4.0, "#FFA500", "OK"),
            (
                day(2),
                501,
                "CRITICAL",
                at("2025-05-03 02:00"),
                501.0,
                "#FF0000",
                "ALARM",
            ),
        ],
    )
