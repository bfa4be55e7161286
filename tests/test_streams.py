"""Tests for streaming jobs, covering restarts between micro-batches and retries after a crash.

All raw lines and messages are synthetic.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, sha2, struct, to_json, unix_seconds

from crosstally.operators.alarms import Alarm
from crosstally.sources.raw import RawFeed
from crosstally.streaming.alarms import AlarmWindowStream, AlarmNotificationStream
from crosstally.streaming.alerts import AlertDeduplicationStream, AlertHandlerStream
from crosstally.streaming.job import StreamJob
from crosstally.streaming.replay import replay
from crosstally.streaming.reports import (
    DivergenceStream,
    HealthStream,
    IssueCountStream,
    ReconciliationStream,
)
from crosstally.streaming.silver import SilverStream
from crosstally.streaming.tables import BatchTable, KeyedTable
from tests import event_log
from tests.compare import assert_rows_equal
from tests.messages import make_envelope, make_envelopes_df, message, record
from tests.rows import (
    NAN,
    at,
    day,
    make_metric_point,
    points,
    raw_lines,
    report,
    reports,
    silver,
    make_silver_row,
    table,
)


def crash_then_resume(job: StreamJob, stream_df: DataFrame) -> None:
    """Fail after the batch is stored but before Spark commits it, then restart to retry it."""
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "store", store_and_fail)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up(stream_df)
    job.catch_up(stream_df)


@dataclass
class Inbox:
    """Parquet source that feeds each DataFrame to a streaming job as one micro-batch."""

    job: StreamJob
    folder: Path

    def deliver(self, df: DataFrame, *, crash: bool = False) -> DataFrame:
        df.write.mode("append").parquet(str(self.folder))
        stream_df = df.sparkSession.readStream.schema(df.schema).parquet(
            str(self.folder)
        )
        if crash:
            crash_then_resume(self.job, stream_df)
        else:
            self.job.catch_up(stream_df)
        return self.job.read()


@pytest.fixture
def inbox_of(spark, tmp_path):
    return lambda job_cls, *args: Inbox(
        job_cls(spark, f"{tmp_path}/job", *args), tmp_path / "inbox"
    )


def test_alert_handler_stores_each_record_once_after_crash(spark, inbox_of):
    inbox = inbox_of(AlertHandlerStream)
    inbox.deliver(
        make_envelopes_df(spark, make_envelope(1, record(message()), record("{")))
    )
    second_envelope = make_envelope(
        2, record(message(severity="CRITICAL", issues_count=None))
    )
    assert_rows_equal(
        inbox.deliver(make_envelopes_df(spark, second_envelope), crash=True).select(
            "point_value", "color"
        ),
        [(7.0, "#FFA500"), (None, "#FF0000")],
    )
    assert_rows_equal(
        inbox.job.table("rejects").read().select("reason"), [("not_object",)]
    )


def test_deduplication_keeps_first_delivery_of_each_message_id(spark, inbox_of):
    def make_delivery(envelope_id, *message_ids, **kwargs):
        return make_envelope(
            envelope_id,
            *(record(message(), message_id) for message_id in message_ids),
            **kwargs,
        )

    inbox = inbox_of(AlertDeduplicationStream)
    inbox.deliver(
        make_envelopes_df(
            spark, make_delivery(2, "a", "a", None), make_delivery(1, "a", time="03:00")
        )
    )
    late_delivery = make_delivery(3, "a", "b", None, 17, time="2030-01-01")
    other_env_delivery = make_delivery(4, "a", environment="dev")
    result_df = inbox.deliver(
        make_envelopes_df(spark, late_delivery, other_env_delivery), crash=True
    )
    assert_rows_equal(
        result_df.select("envelope_id", "record_pos", "message_id"),
        [
            (2, 0, "a"),
            (2, 2, None),
            (3, 1, "b"),
            (3, 2, None),
            (3, 3, None),
            (4, 0, "a"),
        ],
    )


def test_alarm_window_counts_arbitrarily_late_points(spark, inbox_of):
    inbox = inbox_of(AlarmWindowStream)
    inbox.deliver(
        points(
            spark,
            make_metric_point("10:00", 500.0),
            make_metric_point("2030-01-01", 1.0),
        )
    )
    result_df = inbox.deliver(
        points(spark, make_metric_point("10:04", 0.5), make_metric_point("10:04", NAN)),
        crash=True,
    )
    assert_rows_equal(
        result_df.select("period_start", "point_count", "breached"),
        [(at("10:00"), 2, True), (at("2030-01-01"), 1, False)],
    )


def test_alarm_notifies_once_after_period_closes(spark, inbox_of):
    def deliver_points(*rows, **kwargs):
        return inbox.deliver(points(spark, *rows), **kwargs).select(
            "period_start", "issues_sum"
        )

    inbox = inbox_of(AlarmNotificationStream)
    future_point = make_metric_point("2030-01-01", 1.0, arrived="10:01")
    assert_rows_equal(
        deliver_points(
            make_metric_point("10:00", 400.0),
            future_point,
            make_metric_point("10:15", 1.0),
        ),
        [],
    )
    on_time_point = make_metric_point("10:01", 101.0, arrived="10:15")
    late_point = make_metric_point("10:02", 9.0, arrived="10:16")
    first_notification = (at("10:00"), 501.0)
    assert_rows_equal(
        deliver_points(
            on_time_point,
            late_point,
            make_metric_point("10:05", 600.0, arrived="10:16"),
        ),
        [first_notification],
    )
    closed_period_point = make_metric_point("10:10", 900.0, arrived="10:30")
    assert_rows_equal(
        deliver_points(
            make_metric_point("10:30", 700.0), closed_period_point, crash=True
        ),
        [first_notification],
    )
    inbox.job.finish()
    assert_rows_equal(
        inbox.job.read().drop("metric_namespace"),
        [first_notification, (at("10:30"), 700.0)],
    )

    deliver_points(make_metric_point("10:03", 5.0))
    assert_rows_equal(
        inbox.job.late_points.read().select("point_value"), zip([9.0, 900.0, 5.0])
    )


def test_multi_period_alarm_retains_breaches_across_batches(spark, inbox_of):
    inbox = inbox_of(
        AlarmNotificationStream,
        Alarm(threshold=0.0, evaluation_periods=3, grace_seconds=0),
    )
    for times in (["10:01", "10:06"], ["10:11"], ["10:16"], ["10:21", "11:00"]):
        result_df = inbox.deliver(
            points(spark, *(make_metric_point(time, 1.0) for time in times))
        )
    assert_rows_equal(result_df.select("period_start"), [(at("10:10"),)])


def test_health_status_can_improve_across_batches(spark, inbox_of):
    inbox = inbox_of(HealthStream)
    columns = ["source_system", "record_count", "health_status"]
    result_df = inbox.deliver(
        silver(spark, make_silver_row(None, 1, -1.0), make_silver_row("a", None))
    )
    assert_rows_equal(result_df.select(*columns), [(None, 1, "CRITICAL")])
    result_df = inbox.deliver(silver(spark, *[make_silver_row("", 1)] * 20), crash=True)
    assert_rows_equal(result_df.select(*columns), [(None, 21, "WARNING")])


def test_divergent_pair_is_retracted_when_converged_or_not_comparable(spark, inbox_of):
    inbox = inbox_of(DivergenceStream)
    divergent_rows = [
        row
        for day_num in (1, 2, 3)
        for row in (
            make_silver_row("a", day_num, 0.0),
            make_silver_row("b", day_num, 20.0),
        )
    ]
    assert inbox.deliver(silver(spark, *divergent_rows)).count() == 3
    result_df = inbox.deliver(
        silver(spark, make_silver_row("b", 1, 0.0), make_silver_row("a", 2, NAN)),
        crash=True,
    )
    assert_rows_equal(result_df, [(day(3), "a", "b", 0.0, 20.0, 20.0, None)])


def test_reconciliation_updates_differences_across_batches(spark, inbox_of):
    def deliver_reports(*rows, **kwargs):
        return inbox.deliver(reports(spark, *rows), **kwargs).select(
            "event_id", "difference"
        )

    inbox = inbox_of(ReconciliationStream)
    first_batch = [
        report("a", "CRM"),
        report("b", "crm"),
        report("b", "erp"),
        report("c", "erp", None),
    ]
    assert_rows_equal(
        deliver_reports(*first_batch), [("a", "only_crm"), ("c", "only_erp")]
    )
    older_report = report("a", "crm", "5", "2025-04-01")
    newer_report = report("b", "erp", "2", "2025-06-01")
    assert_rows_equal(
        deliver_reports(
            report("a", "erp"),
            older_report,
            newer_report,
            report("c", "crm"),
            crash=True,
        ),
        [("b", "value_differs"), ("c", "unusable_value")],
    )


def test_silver_upserts_newer_records_and_ignores_older_ones(spark, tmp_path):
    def make_line(event_id, source, day_num=None):
        event_ts = day_num and str(day(day_num))
        return json.dumps(
            {"event_id": event_id, "source_system": source, "event_ts": event_ts}
        )

    feed = RawFeed(spark, f"{tmp_path}/raw")
    job = SilverStream(spark, f"{tmp_path}/job")
    first_batch = [
        make_line("moved", "a", 1),
        make_line("kept", "b", 9),
        make_line("tied", "Z"),
    ]
    feed.land(raw_lines(spark, 1, *first_batch, "broken"))
    job.catch_up(feed.stream_lines())
    second_batch = [
        make_line("moved", "c", 2),
        make_line("kept", "c", 8),
        make_line("tied", "a"),
    ]
    feed.land(
        raw_lines(spark, 1, *second_batch, "broken").union(
            raw_lines(spark, 2, "broken")
        )
    )
    crash_then_resume(job, feed.stream_lines())

    expected = [("moved", "c"), ("kept", "b"), ("tied", "z")]
    assert_rows_equal(job.read().select("event_id", "source_system"), expected)
    assert_rows_equal(
        job.quarantine.read().select("execution_date"), zip([day(1), day(1), day(2)])
    )


def test_keyed_table_reads_from_latest_snapshot(spark, tmp_path):
    schema = "name string, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["name"], snapshot_every=2)
    batches = [[("a", 1), (None, 1), ("c", 1)], [("a", None)], [(None, 2)], [("d", 3)]]
    for batch_id, rows in enumerate(batches):
        keyed_table.update(
            table(spark, schema, rows), batch_id, withdrawn=isnull("value")
        )
    assert_rows_equal(keyed_table.read(), [(None, 2), ("c", 1), ("d", 3)])
    assert_rows_equal(keyed_table.read(before=2), [(None, 1), ("c", 1)])
    partition_dirs = {
        Path(file).parent.name for file in keyed_table.read().inputFiles()
    }
    assert partition_dirs == {"batch_id=2", "batch_id=3"}


def test_batch_table_compacts_completed_span_into_one_file(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint", span=3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        batch_table.write(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert_rows_equal(batch_table.read(), zip(range(5)))
    partition_dirs = sorted(
        Path(file).parent.name for file in batch_table.read().inputFiles()
    )
    assert partition_dirs == ["batch_id=3", "batch_id=4", "compacted=0"]


def test_silver_stream_limits_write_amplification(spark, tmp_path):
    job = SilverStream(spark, str(tmp_path))
    rows_written = []
    line_text = to_json(struct(sha2(col("id").cast("string"), 256).alias("event_id")))
    for batch_id in range(20):
        ids_df = spark.range(500 * batch_id, 500 * batch_id + 500, numPartitions=1)
        lines_df = ids_df.select(
            lit(day(1)).alias("execution_date"), line_text.alias("line_text")
        )
        with event_log.recorded(spark) as metrics:
            job.store(job.plan(lines_df), batch_id)
        rows_written.append(metrics.rows_written)
    assert rows_written.count(500) >= 14 and sum(rows_written) < 5 * 10_000
    assert job.read().count() == 10_000
    job.finish()
    assert job.silver.store.read().count() == 10_000


def test_issues_are_counted_before_deduplication_and_summed_over_batches(
    spark, inbox_of
):
    inbox = inbox_of(IssueCountStream)
    inbox.deliver(
        reports(spark, *[report(value="-1")] * 100, report(None, " ", "NaN", "?"))
    )
    result_df = inbox.deliver(
        reports(spark, report(source=" CRM", time=None), report(source="erp"))
    )
    assert_rows_equal(
        result_df.drop("execution_date"),
        [
            ("crm", 101, 100, 0, 0, 0, 1, 101, "CRITICAL"),
            (None, 1, 0, 1, 1, 1, 1, 4, "WARNING"),
            ("erp", 1, 0, 0, 0, 0, 0, 0, None),
        ],
    )


def test_replay_restarts_job_when_all_rows_share_arrival_time(
    spark, tmp_path, monkeypatch
):
    job = HealthStream(spark, str(tmp_path))
    start_calls = []
    original_start = job.start
    monkeypatch.setattr(
        job, "start", lambda *args: start_calls.append(args) or original_start(*args)
    )
    silver_df = silver(spark, *(make_silver_row(event_id=str(i)) for i in range(30)))
    replay(job, silver_df, unix_seconds("processed_at"))
    assert len(start_calls) == len([*tmp_path.glob("checkpoint/commits/[0-9]")]) == 3
    assert_rows_equal(job.read().select("record_count"), [(30,)])
