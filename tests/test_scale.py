"""Tests that tasks stay balanced when a third of rows are duplicates and a third share a hot key."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, lit, repeat, timestamp_add

from crosstally.operators import cleaning, health, lines, rules
from crosstally.plans.upsert import RunUpsertStore, MergedSilver
from crosstally.queries import all_queries
from crosstally.session import configure
from crosstally.sources import parquet
from crosstally.sources.silver import RunPartitionedStore
from crosstally.sources.tables import read_table
from crosstally.support import sizing
from crosstally.support.scratch import materialize
from tests import event_log
from tests.compare import assert_rows_equal
from tests.rows import at, day, report, reports

ROWS_PER_GROUP = 100_000

# Disable auto-broadcast so only the library's size checks can trigger a broadcast, and scale
# the AQE size thresholds down to match the test data.
SCALED_DOWN_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def build_skew_expr(duplicate_expr: str, hot_expr: str, default_expr: str) -> str:
    return f"CASE id % 3 WHEN 0 THEN {duplicate_expr} WHEN 1 THEN {hot_expr} ELSE {default_expr} END"


@pytest.fixture(scope="module")
def scaled(spark):
    session = spark.newSession()
    for key, value in SCALED_DOWN_CONFIG.items():
        session.conf.set(key, value)
    return configure(session)


@pytest.fixture(scope="module")
def hot_tables(spark, tmp_path_factory):
    """Write skewed test tables and return their directory.

    The hot third of the rows shares one source system, metric value and event ID (or a null ID).
    Most of those rows have timestamps within a single burst.
    """
    tables_dir = tmp_path_factory.mktemp("hot")
    uniform_ts_expr = (
        "timestamp_micros(1746057600000000 + pmod(xxhash64(id), 86400000000))"
    )
    burst_ts_expr = (
        f"if(id % 5 = 1, {uniform_ts_expr}, timestamp_micros(1746057600000000 + id))"
    )
    column_exprs = {
        "event_id": build_skew_expr(
            "'copy'", "if(id % 10 = 0, NULL, 'hot')", "concat('e', id DIV 9)"
        ),
        "source_system": build_skew_expr("'erp'", "'crm'", "concat('system ', id % 7)"),
        "metric_value": build_skew_expr("-5d", "-5d", "id DIV 9 + id % 2"),
        "event_ts": build_skew_expr(
            "timestamp'2025-05-01'", burst_ts_expr, uniform_ts_expr
        ),
    }
    events_df = spark.range(3 * ROWS_PER_GROUP, numPartitions=24)
    events_df = events_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    string_columns = [col(name).cast("string") for name in column_exprs]
    raw_df = events_df.select(*string_columns, lit(day(1)).alias("execution_date"))
    raw_df.write.parquet(f"{tables_dir}/metric_events.parquet")

    # For silver, vary the hot rows' values slightly and backdate some of those rows by a week.
    is_hot = expr("id % 3 = 1")
    is_backdated = expr("id % 300 = 1")
    perturbed_df = events_df.withColumns(
        {
            "metric_value": col("metric_value") - is_hot.cast("int") * col("id") * 1e-9,
            "event_ts": timestamp_add("WEEK", -is_backdated.cast("int"), "event_ts"),
        }
    )
    cleaning.add_metadata(perturbed_df).drop("id").write.parquet(
        f"{tables_dir}/silver_metrics.parquet"
    )
    return str(tables_dir)


def collect_execution_metrics(build_df, spark) -> event_log.ExecutionMetrics:
    with event_log.recorded(spark) as metrics:
        build_df().write.format("noop").mode("overwrite").save()
    return metrics


def get_max_task_rows(metrics: event_log.ExecutionMetrics) -> int:
    return max(
        row_count
        for task_counts in metrics.rows_by_stage.values()
        for row_count in task_counts
    )


@pytest.mark.parametrize(
    "name",
    [
        "find_issues",
        "duplicate_audit",
        "event_value_mismatches",
        "event_version_history",
        "match_missing_ids",
        "overwrite_loss_preview",
        "scan_silver_day",
        "value_drift",
        "worst_values",
    ],
)
def test_no_task_receives_all_rows_for_hot_key(scaled, hot_tables, name):
    metrics = collect_execution_metrics(
        lambda: all_queries()[name](scaled, hot_tables), scaled
    )
    assert 0 < get_max_task_rows(metrics) < 0.6 * ROWS_PER_GROUP


def test_naive_window_sends_hot_key_to_single_task(scaled, hot_tables):
    counts_df = read_table(scaled, hot_tables, "metric_events").selectExpr(
        "count(*) OVER (PARTITION BY event_id)"
    )
    assert (
        get_max_task_rows(collect_execution_metrics(lambda: counts_df, scaled))
        >= ROWS_PER_GROUP
    )


@pytest.mark.parametrize("limit", [sizing.BROADCAST_LIMIT_BYTES, 0])
def test_join_broadcasts_small_lookup_or_splits_skewed_partitions(
    scaled, hot_tables, monkeypatch, limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", limit)
    silver_df = read_table(scaled, hot_tables, "silver_metrics").filter(
        "source_system <> 'erp'"
    )
    counts_df = materialize(
        silver_df.groupBy("event_id", "source_system").count(), "counts"
    )
    lookup_df = sizing.broadcast_if_small(counts_df.groupBy("event_id").count())
    metrics = collect_execution_metrics(
        lambda: silver_df.join(lookup_df, "event_id"), scaled
    )
    assert ("BroadcastExchange" in metrics.nodes) == (limit > 0)
    assert get_max_task_rows(metrics) < 0.3 * ROWS_PER_GROUP


def test_dataframe_of_unknown_size_is_not_broadcast(spark):
    assert not sizing.fits_broadcast(spark.range(10**12))


def test_small_files_with_large_decoded_size_are_not_broadcast(spark):
    many_rows_df = spark.range(2_000_000).select(lit(1).alias("same"))
    long_strings_df = spark.range(50).select(repeat(lit("x"), 1_000_000).alias("same"))
    assert not any(
        sizing.fits_broadcast(materialize(df, "packed"))
        for df in (many_rows_df, long_strings_df)
    )


@pytest.mark.parametrize("limit", [sizing.DECODED_LIMIT_BYTES, 0])
def test_pending_version_ids_are_broadcast_only_within_size_limit(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(sizing, "DECODED_LIMIT_BYTES", limit)
    first_batch = [report(event_id) for event_id in ("bystander", "updated", "newer")]
    second_batch = [
        report(event_id, value="2", time="2025-05-20")
        for event_id in ("updated", "new")
    ]
    second_batch.append(report("newer", value="2", time="2025-04-01"))
    first_batch, second_batch = (
        cleaning.clean(reports(spark, *rows)) for rows in (first_batch, second_batch)
    )
    expected = [("bystander", 1.0), ("updated", 2.0), ("newer", 1.0), ("new", 2.0)]
    merged_store = MergedSilver(spark, str(tmp_path / "merged"))
    upsert_store = RunUpsertStore(RunPartitionedStore(spark, str(tmp_path / "runs")))
    merged_store.merge(first_batch)
    upsert_store.add(first_batch)
    for store in (merged_store, upsert_store):
        for _ in range(2):
            store.pending.add(second_batch)
        with event_log.recorded(spark) as metrics:
            assert_rows_equal(store.read().select("event_id", "metric_value"), expected)
            store.fold()
        assert_rows_equal(store.read().select("event_id", "metric_value"), expected)
        join_nodes = {node for node in metrics.nodes if "Join" in node}
        assert join_nodes == {"BroadcastHashJoin" if limit else "SortMergeJoin"}


@pytest.mark.parametrize("weeks", [3, 60])
def test_merge_writes_one_file_per_week_without_sorting(
    spark, tmp_path, monkeypatch, weeks
):
    original_overwrite = parquet.overwrite_partitions
    plan_nodes = []

    def overwrite_and_record_plan(*args):
        with event_log.recorded(spark) as metrics:
            original_overwrite(*args)
        plan_nodes.extend(metrics.nodes)

    monkeypatch.setattr(parquet, "overwrite_partitions", overwrite_and_record_plan)
    dates_by_id = {f"e{i}": day(1) + timedelta(weeks=i % weeks) for i in range(120)}
    reports_df = reports(
        spark,
        *(
            report(event_id, time=str(event_date))
            for event_id, event_date in dates_by_id.items()
        ),
    )
    store = MergedSilver(spark, str(tmp_path))
    store.merge(cleaning.clean(reports_df))
    assert "WriteFiles" in plan_nodes and "Sort" not in plan_nodes
    assert len(store.read().inputFiles()) == weeks
    assert_rows_equal(
        store.read().select("event_id", "event_date"), dates_by_id.items()
    )


def test_only_tables_with_few_files_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for num_files in (1, parallelism):
        spark.range(100, numPartitions=num_files).write.parquet(
            f"{tmp_path}/{num_files}", "ignore"
        )
        stored_df = spark.read.parquet(f"{tmp_path}/{num_files}")
        assert (sizing.spread(stored_df) is stored_df) == (num_files == parallelism)


def test_cleaning_and_many_rules_use_one_scan_and_one_shuffle(spark, data_dir):
    threshold_rules = [
        rules.Rule(f"R{n}", "WARNING", f"metric_value > {n}", "") for n in range(300)
    ]
    cleaned_df = cleaning.clean(read_table(spark, data_dir, "metric_events"))
    node_counts = Counter(
        collect_execution_metrics(
            lambda: rules.find_issues(cleaned_df, threshold_rules), spark
        ).nodes
    )
    assert (node_counts["Scan parquet "], node_counts["Exchange"]) == (1, 1)


def test_json_line_is_parsed_once_unless_numbers_need_reparsing(
    spark, data_dir, capsys
):
    lines.get_accepted_reports(
        lines.parse_lines(read_table(spark, data_dir, "raw_lines"))
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("from_json"), plan.count("THEN from_json")) == (2, 1)


def test_daily_report_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    health.daily_health(read_table(spark, data_dir, "silver_metrics"), day(1)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(event_date,2025-05-01)" in plan
    assert "struct<metric_value:double,source_system:string,event_date:date>" in plan


def test_task_retries_do_not_lose_or_duplicate_rows(spark, data_dir, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    def inject_task_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    reports_df = read_table(spark, data_dir, "metric_events").filter(
        "source_system = 'crm'"
    )
    reports_df = reports_df.withColumn("execution_date", lit(day(1)))
    baseline_store, retry_store = (
        RunPartitionedStore(spark, str(tmp_path / name))
        for name in ("steady", "shaken")
    )
    baseline_store.replace_runs(cleaning.clean(reports_df, now=at("02:00")), [day(1)])
    with event_log.recorded(spark) as metrics:
        retry_store.replace_runs(
            inject_task_failure(
                cleaning.clean(inject_task_failure(reports_df), now=at("02:00"))
            ),
            [day(1)],
        )
    assert metrics.failed_tasks >= 2
    assert_rows_equal(retry_store.read(), baseline_store.read())
