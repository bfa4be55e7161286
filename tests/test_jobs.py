"""Tests for the daily job and the backfill, using directories of synthetic JSON Lines files."""

from dataclasses import replace
from pathlib import Path

import pytest

from crosstally import schemas
from crosstally.operators import envelopes, lines
from crosstally.operators.rules import Rule
from crosstally.plans import backfill, drills
from crosstally.plans.daily import RunReport, run_daily
from crosstally.plans.handler import AlertHandler
from crosstally.plans.recovery import replay_quarantine
from crosstally.plans.requests import run_requests
from crosstally.sources.raw import MissingDayError
from crosstally.sources.silver import SilverStore
from tests.compare import assert_rows_equal
from tests.lake import FIRST_DAY_LINES, Lake, make_raw_line
from tests.rows import at, day, table


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def handled(lake):
    """Send all outbox messages to the alert handler and return its audit table."""
    handler = AlertHandler(lake.spark, str(lake.root / "handled"))
    handler.handle(envelopes.wrap_messages(lake.job.outbox.read_all(), "prod"))
    return handler.table("audit").read()


def test_daily_run_writes_silver_quarantine_and_alert_for_its_date_only(spark, lake):
    lake.deliver(1, *FIRST_DAY_LINES)
    lake.deliver(2, make_raw_line("other day"), "broken")
    report = run_daily(spark, "test", *lake.paths, day(1))

    issues_by_rule = dict.fromkeys(
        ["VAL_001", "VAL_002", "VAL_003", "VAL_004", "VAL_005"], 1
    )
    assert report == RunReport(day(1), "all", 1, 5, 4, issues_by_rule)
    expected = [("a", "crm"), ("b", "erp"), (None, "erp"), ("c", None)]
    assert_rows_equal(lake.rows(), [(day(1), *row) for row in expected])
    assert_rows_equal(lake.alerts(), [("2025-05-01", "all", 5)])
    quarantine_df = spark.read.parquet(f"{lake.paths[0]}/_quarantine/2025-05-01")
    assert_rows_equal(
        quarantine_df.select("execution_date", "line_text"),
        [(day(1), FIRST_DAY_LINES[5])],
    )
    assert lake.job.feed.read_quarantine().count() == 1


@pytest.mark.parametrize("days_per_pass", [1, 2])
def test_rule_error_does_not_affect_other_rules_or_days(lake, caplog, days_per_pass):
    lake.deliver(1, make_raw_line("700"))
    lake.deliver(2, make_raw_line("700"), make_raw_line("seven"))
    rules = [
        Rule("raises", schemas.WARNING, "to_number(event_id, '999') > 5", "A high id"),
        Rule("good", schemas.WARNING, "event_id = '700'", "A reserved id"),
    ]
    job = replace(lake.job, rules=rules)
    reports = backfill.run_backfill(job, [day(1), day(2)], days_per_pass=days_per_pass)
    assert [report.issues_by_rule for report in reports] == [
        {"raises": 1, "good": 1},
        {"good": 1},
    ]
    assert [report.silver_rows for report in reports] == [1, 2]
    assert "rule raises in None failed on a row" in caplog.text


def test_corrected_rerun_removes_stale_rows_rejects_and_alerts(lake):
    lake.deliver(1, *FIRST_DAY_LINES)
    lake.deliver(2, make_raw_line("late", value=-1), "broken")
    backfill.run_backfill(lake.job, [day(2), day(1)], days_per_pass=1)
    lake.deliver(1, make_raw_line("a"))

    assert lake.job.run(day(1)) == RunReport(day(1), "all", 0, 1, 1)
    assert_rows_equal(lake.rows(), [(day(1), "a", "crm"), (day(2), "late", "crm")])
    assert_rows_equal(lake.alerts(), [("2025-05-02", "all", 1)])
    assert_rows_equal(
        lake.job.feed.read_quarantine().select("line_text"), [("broken",)]
    )


def test_single_source_run_filters_before_cleaning(lake):
    lake.deliver(1, *FIRST_DAY_LINES)
    assert lake.job.run(day(1), "nobody") == RunReport(day(1), "nobody", 1)
    assert lake.job.run(day(1), "crm").rows_read == 1
    assert lake.job.run(day(1), "erp").issues_count == 2
    assert_rows_equal(
        lake.rows(), [(day(1), "b", "crm"), (day(1), "b", "erp"), (day(1), None, "erp")]
    )
    assert_rows_equal(lake.alerts(), [("2025-05-01", "erp", 2)])


def test_options_keep_source_variants_extra_fields_and_null_ids(lake):
    lake.deliver(
        1, *FIRST_DAY_LINES, make_raw_line(None, " Crm"), make_raw_line(None, "crm")
    )
    job = lake.job_with(any_spelling=True, keep_null_ids=True)
    assert job.run(day(1), "crm").issues_by_rule == {"VAL_002": 2}
    expected = [("a", "EUR"), ("b", None), (None, None), (None, None)]
    actual_df = job.silver.read().selectExpr(
        "event_id", "further_fields.currency::string"
    )
    assert_rows_equal(actual_df, expected)


def test_rerun_for_one_source_variant_preserves_other_variants(lake):
    variant_lines = [
        make_raw_line("upper", "CRM"),
        make_raw_line("padded", " crm", time="2025-05-09"),
    ]
    lake.deliver(1, make_raw_line("gone", time="2025-05-02"), *variant_lines)
    lake.job.run(day(1))
    lake.deliver(1, make_raw_line("new"), *variant_lines)
    lake.job.run(day(1), "crm")
    assert_rows_equal(lake.rows().select("event_id"), zip(["new", "upper", "padded"]))


def test_handles_long_source_names_many_fields_and_many_rules_without_truncation(lake):
    source = "S" * 300
    extra_fields = {f"key{i}": i for i in range(1500)}
    rules = [
        Rule(f"R{n}", "WARNING", f"further_fields.key{n}::int < 7", "")
        for n in range(1500)
    ]
    lake.deliver(
        1,
        make_raw_line("a", source, **extra_fields),
        '{"event_id": 1.10}',
        '{"event_id": 1.1}',
    )
    assert lake.job_with(rules=rules).run(day(1)).issues_count == 7
    expected = [("a", source.lower()), ("1.10", None), ("1.1", None)]
    assert_rows_equal(lake.rows().drop("execution_date"), expected)
    extra_fields_df = lines.explode_extra_fields(lake.job.silver.read())
    assert_rows_equal(
        extra_fields_df.selectExpr("field_name", "int(number_value)"),
        extra_fields.items(),
    )
    lake.deliver(1, "")
    lake.job.run(day(1), source)
    assert_rows_equal(lake.rows().drop("execution_date"), expected[1:])


def test_new_runs_alert_on_repeated_results_but_retries_are_deduplicated(lake):
    for issue_count in (600, 7, 600):
        lake.deliver(1, *(make_raw_line(i, value=-1) for i in range(issue_count)))
        last_report = lake.job.run(day(1))
    assert_rows_equal(handled(lake).select("issues_count"), zip([600, 7, 600]))
    lake.job.run(day(1), run_id=last_report.run_id, started_at=last_report.started_at)
    assert handled(lake).count() == 3
    assert_rows_equal(lake.alerts(), [("2025-05-01", "all", 600)])


def test_requests_run_in_order_and_continue_after_failure(spark, lake):
    lake.deliver(
        1,
        make_raw_line("a", value=-1),
        make_raw_line("a", "erp", time="2025-05-02"),
        make_raw_line(None, "erp"),
    )
    lake.deliver(2, make_raw_line("b"))
    request_args = [("2025-05-01", "all"), ("2025-5-1", "all"), ("2025-05-02", "crm")]
    rows = [
        (request_id, at("09:00"), *args) for request_id, args in enumerate(request_args)
    ]
    rows += [
        (8, at("08:00"), "2025-05-01", "crm"),
        (9, at("08:00"), "2025-05-01", "crm"),
    ]
    _, failed_ids = run_requests(
        lake.job, table(spark, schemas.RUN_REQUESTS_SCHEMA, rows)
    )
    assert failed_ids == [1]
    assert_rows_equal(
        lake.rows(), [(day(1), "a", "erp"), (day(1), None, "erp"), (day(2), "b", "crm")]
    )
    expected = [("crm", at("08:00")), ("crm", at("08:00")), ("all", at("09:00"))]
    assert_rows_equal(handled(lake).select("source_system", "handled_at"), expected)


def test_replay_recovers_object_arrays_idempotently_without_rewriting_other_days(lake):
    array_elements = [
        make_raw_line("moved", "erp", time="2025-05-02"),
        make_raw_line("tied", "a"),
        '{"event_id": 1.10}',
    ]
    unrecoverable = [
        "[]",
        '[{}, "{}"]',
        "[{}, null]",
        "[{}] [{}]",
        "[{}",
        "[[{}]]",
        "text",
    ]
    lake.deliver(
        1,
        make_raw_line("moved"),
        make_raw_line("tied", "Z"),
        f" [{', '.join(array_elements)}] ",
        *unrecoverable,
    )
    lake.deliver(2, make_raw_line("other day"), "[1]")
    days = lake.job.feed.days()
    backfill.run_backfill(lake.job, days)
    other_day_files = set(lake.job.silver.read_runs([day(2)]).inputFiles())

    assert replay_quarantine(lake.job, days) == [day(1)]
    assert replay_quarantine(lake.job, days) == []
    expected = [("moved", "erp"), ("tied", "z"), ("1.10", None), ("other day", "crm")]
    assert_rows_equal(lake.rows().drop("execution_date"), expected)
    assert_rows_equal(
        lake.job.feed.read_quarantine().select("line_text"),
        zip([*unrecoverable, "[1]"]),
    )
    assert other_day_files <= set(lake.job.silver.read().inputFiles())


def test_failed_run_raises_and_sends_no_alert(lake):
    lake.deliver(1, *FIRST_DAY_LINES)
    with pytest.raises(MissingDayError, match="2025-05-02"):
        lake.job.run(day(2))
    Path(lake.paths[1]).write_text("a file where the silver folder should be")
    with pytest.raises(Exception, match="silver"):
        lake.job.run(day(1))
    assert lake.alerts().isEmpty()


def test_backfill_resumes_after_alert_failure_without_rewriting_silver(lake):
    lake.deliver(1, "only a broken line")
    lake.deliver(2, make_raw_line("a", value=-1))
    lake.deliver(4, make_raw_line("a", value=-1), make_raw_line("b", time=None))
    days = lake.job.feed.days()
    progress_path = str(lake.root / "progress")
    failing_job = drills.with_alert_outage(lake.job, [day(4)])
    with pytest.raises(drills.SimulatedOutageError):
        backfill.run_backfill(
            failing_job, days, progress_path=progress_path, days_per_pass=2
        )
    assert lake.rows().count() == 3
    assert_rows_equal(lake.alerts(), [("2025-05-02", "all", 1)])
    assert handled(lake).count() == 1
    silver_files = set(lake.job.silver.read().inputFiles())

    assert backfill.run_backfill(lake.job, days, progress_path=progress_path) == [
        RunReport(day(1), "all", 1),
        RunReport(day(2), "all", 0, 1, 1, {"VAL_001": 1}),
        RunReport(day(4), "all", 0, 2, 2, {"VAL_001": 1, "VAL_005": 1}),
    ]
    assert set(lake.job.silver.read().inputFiles()) == silver_files
    assert_rows_equal(
        lake.alerts(), [("2025-05-02", "all", 1), ("2025-05-04", "all", 2)]
    )
    assert handled(lake).count() == 2


def test_backfill_rejects_shared_layout_where_runs_overwrite_each_other(lake):
    lake.deliver(1, make_raw_line("a"), make_raw_line("b"), make_raw_line("c", "erp"))
    lake.deliver(2, make_raw_line("late"))
    job = lake.job_with(layout=SilverStore)
    job.run(day(1))
    with pytest.raises(ValueError, match="per-run layout"):
        backfill.run_backfill(job, job.feed.days())
    assert_rows_equal(job.silver.read().select("event_id"), zip("abc"))
    assert (
        lake.root / "silver" / "source_system=crm" / "event_date=2025-05-01"
    ).is_dir()


def test_batch_days_respects_size_and_day_count_limits(spark, lake, monkeypatch):
    monkeypatch.setattr(backfill, "PASS_BYTES_PER_CORE", 10)
    for day_num, size in enumerate([30, 6, 4, 1, 1, 1, 1], 1):
        lake.deliver(day_num, "x" * size * spark.sparkContext.defaultParallelism)
    batches = backfill.batch_days(lake.job.feed, lake.job.feed.days(), days_per_pass=3)
    assert [[run_date.day for run_date in batch] for batch in batches] == [
        [1],
        [2, 3],
        [4, 5, 6],
        [7],
    ]


def test_backfill_with_missing_day_fails_before_writing(lake):
    lake.deliver(1, make_raw_line("a"))
    with pytest.raises(MissingDayError, match="2025-05-02"):
        backfill.run_backfill(lake.job, [day(1), day(2)], days_per_pass=1)
    assert lake.rows().isEmpty()


def test_empty_partition_directory_produces_empty_run(lake):
    (lake.root / "raw" / f"event_date={day(1)}").mkdir(parents=True)
    assert lake.job.run(day(1)) == RunReport(day(1), "all")
