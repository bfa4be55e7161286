"""End-to-end tests that run the CLI commands in sequence on two days of synthetic JSON Lines."""

import pytest

from crosstally import cli, schemas
from crosstally.plans.handler import AlertHandler
from crosstally.plans.health_refresh import StoredHealthReport
from crosstally.plans.quality_gate import QualityGate
from crosstally.plans.upsert import MergedSilver
from crosstally.sources.silver import SilverStore
from crosstally.streaming.alarms import AlarmWindowStream, AlarmNotificationStream
from crosstally.streaming.alerts import AlertDeduplicationStream
from crosstally.streaming.silver import SilverStream
from tests.compare import assert_rows_equal
from tests.lake import FIRST_DAY_LINES, Lake, make_raw_line
from tests.messages import make_envelope, make_envelopes_df, message, record
from tests.rows import (
    at,
    day,
    make_metric_point,
    points,
    silver,
    make_silver_row,
    table,
)

FOLDER_ARGS = "--raw @/raw --silver @/silver --alerts @/alerts"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("lake")


@pytest.fixture(scope="module")
def run(spark, root):
    """Load two days into silver and return a CLI runner that expands ``@`` to the lake root."""

    def run_command(command: str) -> None:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(cli, "build_session", lambda name: spark)
            cli.main([arg.replace("@", str(root)) for arg in command.split()])

    lake = Lake(spark, root)
    lake.deliver(1, *FIRST_DAY_LINES)
    lake.deliver(2, make_raw_line("d", "crm", 60, **{"tax.rate": 19}))
    run_command(f"daily {FOLDER_ARGS} --date 2025-05-01")
    run_command(f"backfill {FOLDER_ARGS} --first 2025-05-02")
    return run_command


def test_registered_table_exposes_synced_runs(spark, run):
    for run_args, expected_count in (
        ("--runs 2025-05-01", 4),
        ("--runs 2025-05-01 2025-05-09", 4),
        ("", 5),
    ):
        run(f"register --silver @/silver --database from_command_line {run_args}")
        assert spark.table("from_command_line.silver_metrics").count() == expected_count


def test_extra_fields_propagate_to_all_tables_and_rules(spark, run, root):
    catalog = [
        ("TAX", "team", "WARNING", "further_fields['tax.rate']::int = 19", "taxed")
    ]
    table(spark, schemas.VALIDATION_RULES_SCHEMA, catalog).write.parquet(
        f"{root}/tax/rules"
    )
    run("merge --silver @/silver --into @/tax/merged --fold")
    run("publish --silver @/silver --rules @/tax/rules --into @/tax/gate")
    run("stream silver --input @/raw --state @/tax/live --finish")
    run("register --silver @/silver --database with_tax")
    for df in (
        MergedSilver(spark, f"{root}/tax/merged").read().filter("event_id = 'd'"),
        QualityGate(spark, f"{root}/tax/gate").held(),
        spark.read.parquet(f"{root}/tax/live/silver").filter("event_id = 'd'"),
        spark.table("with_tax.silver_metrics").filter("event_id = 'd'"),
    ):
        assert_rows_equal(
            df.selectExpr("to_json(further_fields)"), [('{"tax.rate":19}',)]
        )


def test_run_requests_replay_quarantine_and_compact_commands(spark, run, root):
    lake = Lake(spark, root / "more")
    folder_args = FOLDER_ARGS.replace("@", "@/more")
    lake.deliver(
        1,
        make_raw_line("a", time=1746093600),
        f"[{make_raw_line('b', time=1746180000)}]",
    )
    requests = [(1, at("02:00"), "2025-05-01", "all"), (2, at("01:00"), "never", "all")]
    table(spark, schemas.RUN_REQUESTS_SCHEMA, requests).write.parquet(
        f"{root}/requests"
    )
    with pytest.raises(FileNotFoundError, match=r"\[2\]"):
        run(f"run-requests {folder_args} --epoch-times --requests @/requests")
    run(f"replay-quarantine {folder_args} --epoch-times")
    assert_rows_equal(
        lake.job.silver.read().select("event_date"), zip([day(1), day(2)])
    )

    store = SilverStore(spark, f"{root}/loads")
    store.append_loads(
        silver(spark, make_silver_row(), make_silver_row(processed="2025-05-21"))
    )
    run("compact --silver @/loads")
    assert len(store.read().inputFiles()) == 1


def test_reports_are_exported(spark, run, root):
    run("health --silver @/silver --date 2025-05-01 --output @/health --format csv")
    run("divergence --silver @/silver --output @/divergence")
    run("issues --silver @/silver --date 2025-05-01 --output @/issues")
    health_df = spark.read.csv(f"{root}/health", header=True).select(
        "source_system", "health_status"
    )
    assert_rows_equal(health_df, [("crm", "OK"), ("erp", "CRITICAL")])
    assert_rows_equal(
        spark.read.parquet(f"{root}/divergence"),
        [(day(1), "crm", "erp", 50.0, 5.0, 45.0, 90.0, 1)],
    )
    issues_df = spark.read.parquet(f"{root}/issues").select("event_id", "rule_id")
    assert_rows_equal(issues_df, [("b", "VAL_001"), (None, "VAL_002")])


@pytest.mark.parametrize("command", ["health", "merge --into @/unused"])
def test_missing_silver_path_raises_instead_of_reading_as_empty(run, command):
    with pytest.raises(FileNotFoundError, match="sliver"):
        run(f"{command} --silver @/sliver")


def test_query_command_prints_predefined_query_result(run, data_dir, capsys):
    run(f"query run_counts --data {data_dir}")
    assert "rows_read" in capsys.readouterr().out


def test_catalog_rules_can_be_dry_run_and_applied(spark, run, root):
    catalog = [("HIGH", "team", "WARNING", "metric_value > 50", "high")]
    table(spark, schemas.VALIDATION_RULES_SCHEMA, catalog).write.parquet(
        f"{root}/rules"
    )
    run("try-rules --silver @/silver --rules @/rules --output @/tried")
    run("publish --silver @/silver --rules @/rules --rule-set team --into @/gate")
    assert_rows_equal(
        spark.read.parquet(f"{root}/tried").select("flagged_rows"), [(2,)]
    )
    assert_rows_equal(
        QualityGate(spark, f"{root}/gate").held().select("event_id"), zip("cd")
    )
    with pytest.raises(ValueError, match="needs --rules"):
        run("issues --silver @/silver --rule-set team")


def test_fitted_limits_detect_outliers_in_another_store(spark, run, root):
    history_df = silver(
        spark, *(make_silver_row("crm", 1, value) for value in [38.0, 42.0] * 15)
    )
    SilverStore(spark, f"{root}/history").overwrite_partitions(history_df)
    run("fit-limits --silver @/history --layout shared --output @/limits")
    run("check-limits --silver @/silver --limits @/limits --output @/unusual")
    assert_rows_equal(
        spark.read.parquet(f"{root}/unusual").select("event_id", "side"),
        [("d", "high")],
    )


def test_merge_and_refresh_health_process_runs_incrementally(spark, run, root):
    for run_args, event_ids, crm_count in (
        ("--last 2025-05-01", "abc", 1),
        ("", "abcd", 2),
    ):
        run(f"merge --silver @/silver --into @/merged {run_args}")
        run(f"refresh-health --silver @/silver --into @/kept {run_args}")
        assert_rows_equal(
            MergedSilver(spark, f"{root}/merged").read().select("event_id"),
            zip(event_ids),
        )
        crm_df = (
            StoredHealthReport(spark, f"{root}/kept")
            .read()
            .filter("source_system = 'crm'")
        )
        assert_rows_equal(crm_df.select("record_count"), [(crm_count,)])


def test_handle_route_and_alarm_commands_are_idempotent(spark, run, root):
    subscribers = [(1, "prod", "email", "team@example.org", None, None)]
    table(spark, schemas.ALERT_SUBSCRIBERS_SCHEMA, subscribers).write.parquet(
        f"{root}/subscribers"
    )
    outbox_args = "--alerts @/alerts --environment prod"
    for _ in range(2):
        run(f"handle {outbox_args} --chat prod --handled @/handled")
        run(
            f"route {outbox_args} --subscribers @/subscribers --deliveries @/deliveries"
        )
        run("alarm --points @/handled/points --notifications @/entries --threshold 4")
    notices_df = AlertHandler(spark, f"{root}/handled").table("notices").read()
    assert_rows_equal(notices_df.select("channel"), [("chat",)])
    assert_rows_equal(
        spark.read.parquet(f"{root}/deliveries").select("channel"), [("email",)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/entries").select("issues_sum"), [(5.0,)]
    )


def test_stream_processes_backlog_in_batches_of_configured_size(spark, run, root):
    run("stream silver --input @/raw --state @/live --batch-bytes 1")
    job = SilverStream(spark, f"{root}/live")
    assert job.read().count() == 5
    assert job.quarantine.latest_batch_ids() == [0, 1]


def test_stream_applies_alarm_options(spark, run, root):
    points(spark, make_metric_point("10:00", 5.0)).write.parquet(f"{root}/points")
    run("stream alarm-windows --input @/points --state @/windows --threshold 4")
    assert_rows_equal(
        AlarmWindowStream(spark, f"{root}/windows").read().select("breached"), [(True,)]
    )


@pytest.mark.parametrize("size, batches", [(1, 2), (10**9, 1)])
def test_files_with_overlapping_time_ranges_give_same_output_at_any_batch_size(
    spark, run, tmp_path, size, batches
):
    for envelope_id, (early, late) in enumerate(
        [("10:02", "11:00"), ("10:01", "10:30")]
    ):
        points_df = points(
            spark, make_metric_point(early, 300.0), make_metric_point(late, 1.0)
        )
        points_df.coalesce(1).write.parquet(f"{tmp_path}/alarm", "append")
        envelope_df = make_envelopes_df(
            spark, make_envelope(envelope_id, record(message(), "same"), time=early)
        )
        envelope_df.coalesce(1).write.parquet(f"{tmp_path}/first-deliveries", "append")
    for name in ("alarm", "first-deliveries"):
        folder_args = f"--input {tmp_path}/{name} --state {tmp_path}/job/{name}"
        run(f"stream {name} {folder_args} --batch-bytes {size}")
    alarm_stream = AlarmNotificationStream(spark, f"{tmp_path}/job/alarm")
    assert len(alarm_stream.periods.latest_batch_ids()) == batches
    assert_rows_equal(alarm_stream.read().select("issues_sum"), [(600.0,)])
    deduplicated_df = AlertDeduplicationStream(
        spark, f"{tmp_path}/job/first-deliveries"
    ).read()
    assert_rows_equal(deduplicated_df.select("envelope_id"), [(1,)])
