"""Tests for silver stores, catalog registration, exports and incrementally updated tables."""

import os
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import AnalysisException

from crosstally.operators import cleaning, health, overwrites
from crosstally.plans.health_refresh import StoredHealthReport
from crosstally.plans.quality_gate import QualityGate
from crosstally.plans.upsert import MergedSilver
from crosstally.schemas import DETAIL_COLUMNS
from crosstally.session import temporary_settings
from crosstally.sources import parquet
from crosstally.sources.append_once import AppendOnceTable
from crosstally.sources.catalog import scratch_table
from crosstally.sources.exports import export_report
from crosstally.sources.silver import RunPartitionedStore, SilverStore
from crosstally.support import scratch
from tests.compare import assert_rows_equal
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

EDGE_CASE_NAMES = [
    "a/b=c",
    "tab\there",
    "two words",
    "expedição",
    "50%2F",
    "*[x]{y}",
    "007",
    "..",
]
EDGE_CASE_NAMES += [
    "x" * 300,
    "x" * 301,
    "/" * 80,
    "/" * 81,
    "nul\0",
    "__HIVE_DEFAULT_PARTITION__",
]


@pytest.fixture
def root(tmp_path):
    """Return a path with special characters that must not be glob-expanded or URL-decoded."""
    return str(tmp_path / "store [1] 50%")


def cleaned(spark, *rows):
    return cleaning.clean(reports(spark, *rows), now=at("2025-05-20 02:00"))


def select_base_columns(rows):
    """Drop the detail columns, leaving the seven columns common to all silver rows."""
    return rows.drop(*DETAIL_COLUMNS)


def crash_in_the_commit(rows, root, partition_by):
    """Simulate an overwrite that fails after removing old files but before committing new ones."""
    for partition_dir in {file.parent for file in Path(root).glob("*=*/**/*.parquet")}:
        parquet.overwrite_folder(rows.sparkSession.range(0), str(partition_dir))
    raise ConnectionError("made-up crash")


def list_data_files(root):
    return set(Path(root).rglob("*.parquet"))


def test_rows_round_trip_with_edge_case_source_names(spark, root):
    rows = [make_silver_row(name, 2, NAN) for name in EDGE_CASE_NAMES] + [
        make_silver_row(None, 2, INF, None)
    ] * 2
    store = SilverStore(spark, root)
    other_day_rows = [make_silver_row("a", 3), make_silver_row("a", None)]
    store.overwrite_partitions(
        silver(spark, *rows, make_silver_row("", 2), *other_day_rows)
    )

    day_df = store.read_day(day(2))
    assert_rows_equal(select_base_columns(day_df), [*rows, make_silver_row(None, 2)])
    assert all("event_date=2025-05-02" in path for path in day_df.inputFiles())
    assert (
        store.read_day(day(9)).dtypes == day_df.dtypes
        and store.read_day(day(9)).isEmpty()
    )
    (file,) = Path(root, "source_system=a", "event_date=2025-05-03").glob("*.parquet")
    assert (
        pyarrow.parquet.read_metadata(file).row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_partition_overwrite_is_dynamic_even_when_session_mode_is_static(spark, root):
    store = SilverStore(spark, root)
    store.overwrite_partitions(
        silver(
            spark,
            make_silver_row("a", 1),
            make_silver_row("a", 1),
            make_silver_row("a", 2),
        )
    )
    unaffected_files = list_data_files(f"{root}/source_system=a/event_date=2025-05-02")
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "static"}
    ):
        store.overwrite_partitions(
            silver(spark, make_silver_row("a", 1, 9.0), make_silver_row("b", 1))
        )
    assert_rows_equal(
        select_base_columns(store.read()),
        [
            make_silver_row("a", 1, 9.0),
            make_silver_row("a", 2),
            make_silver_row("b", 1),
        ],
    )
    assert unaffected_files <= list_data_files(root)


def test_overwrite_loss_preview_counts_stored_rows_missing_from_incoming_run(spark):
    history_rows = [
        make_silver_row("", None, event_id=event_id)
        for event_id in ("again", "again", "gone", None)
    ]
    incoming_rows = [
        report(event_id, None, time=None, run=5) for event_id in ("again", "new", None)
    ]
    preview_df = overwrites.preview_overwrite_losses(
        silver(spark, *history_rows, make_silver_row()), cleaned(spark, *incoming_rows)
    )
    assert_rows_equal(preview_df, [(day(5), None, None, 3, 4, 2)])


def test_rerun_clears_stale_partitions(spark, root):
    store = RunPartitionedStore(spark, root)
    first_run_rows = [report(name, name) for name in EDGE_CASE_NAMES[:5]] + [
        report("undated", time=None)
    ]
    second_run_row = report("late", "a/b=c", run=2)
    store.replace_runs(
        cleaned(spark, *first_run_rows, second_run_row), [day(1), day(2)]
    )

    single_source_df = cleaned(spark, report("moved", "a/b=c", time="2025-05-03"))
    store.replace_runs(single_source_df, [day(1)], "A/B=C ")
    expected_ids = [*EDGE_CASE_NAMES[1:5], "undated", "moved", "late"]
    assert_rows_equal(store.read().select("event_id"), zip(expected_ids))
    store.replace_runs(cleaned(spark), [day(1)])
    assert_rows_equal(store.read().select("event_id"), [("late",)])


def test_catalog_partitions_are_visible_after_add_or_sync(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "it's silver"))
    rows = [make_silver_row(name, 1) for name in EDGE_CASE_NAMES] + [
        make_silver_row(None, None)
    ]
    with scratch_table(store) as catalog_table:
        catalog_table.sync_partitions()
        store.overwrite_partitions(silver(spark, *rows))
        assert catalog_table.read().isEmpty()

        catalog_table.add_partition(source_system="a/b=c", event_date=day(1))
        catalog_table.add_partition(source_system=None, event_date=None)
        catalog_table.add_partition(source_system="x" * 300, event_date=day(1))
        assert_rows_equal(
            select_base_columns(catalog_table.read()), [rows[0], rows[8], rows[-1]]
        )

        for _ in range(2):
            catalog_table.register()
            catalog_table.sync_partitions()
        assert_rows_equal(
            select_base_columns(
                store.restored(spark.sql(f"SELECT * FROM {catalog_table.name}"))
            ),
            rows,
        )
    assert not spark.catalog.databaseExists(catalog_table.database)
    assert store.read().count() == len(rows)


def test_catalog_table_resolves_relative_store_path(spark, tmp_path):
    store = SilverStore(spark, os.path.relpath(tmp_path))
    store.overwrite_partitions(silver(spark, make_silver_row()))
    with scratch_table(store) as catalog_table:
        catalog_table.sync_partitions()
        assert_rows_equal(
            select_base_columns(catalog_table.read()), [make_silver_row()]
        )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_export_is_lossless_and_fails_if_path_exists(spark, root, file_format):
    rows = [
        (' a,"b"\n', NAN, at("10:00:00.000001")),
        ("é\\", -INF, None),
        (None, 0.1, None),
    ]
    report_df = table(spark, "name string, value double, time timestamp", rows)
    assert_rows_equal(export_report(report_df, root, file_format), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        export_report(report_df, root, file_format)


def test_scratch_paths_are_unique_and_under_checkpoint_directory(spark):
    first_path, second_path = (
        scratch.new_scratch_path(spark, "work") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    history_rows = [
        make_silver_row("old", 1, event_id=event_id)
        for event_id in ("moved", "moved", "tied", None)
    ]
    history_rows.append(make_silver_row("old", 9, event_id="newer"))
    earlier_batch = cleaned(
        spark, report("moved", "b", time="2025-05-20", run=2), report("tied", run=2)
    )
    later_batch = [
        report(event_id, "z", run=3) for event_id in ("moved", "tied", "newer", None)
    ]
    later_batch = cleaned(spark, *later_batch, report("new", "", time=None, run=3))
    expected = [
        ("moved", "b", day(20), day(2)),
        ("tied", "z", day(1), day(3)),
        ("newer", "old", day(9), None),
        ("new", None, None, day(3)),
    ]
    for scenario, batches in {
        "together": [earlier_batch.union(later_batch)],
        "apart": [later_batch, earlier_batch, later_batch],
    }.items():
        store = MergedSilver(spark, str(tmp_path / scenario))
        store.start(silver(spark, *history_rows))
        for batch_df in batches:
            store.merge(batch_df)
        columns = ["event_id", "source_system", "event_date", "execution_date"]
        assert_rows_equal(store.read().select(*columns), expected)
        store.fold()
        assert_rows_equal(
            spark.read.parquet(f"{store.root}/events").select(*columns), expected
        )
        assert_rows_equal(
            store.read_without_id().select("source_system"), zip(["old", "z"])
        )
    with pytest.raises(ValueError, match="already been merged"):
        store.start(silver(spark, *history_rows))


def test_merge_rewrites_only_week_partitions_with_updated_records(spark, root):
    store = MergedSilver(spark, root)
    store.start(
        silver(
            spark,
            make_silver_row(on=9, event_id="stays"),
            make_silver_row(on=20, event_id="moves"),
        )
    )
    original_files = list_data_files(f"{root}/events")
    store.merge(cleaned(spark, report("stays"), report("moves")))
    store.fold()
    assert list_data_files(f"{root}/events") == original_files

    store.merge(cleaned(spark, report("stays"), report("moves", time="2025-06-01")))
    store.fold()
    assert {file.parent.name for file in original_files - list_data_files(root)} == {
        "home_week=2025-05-19"
    }


def test_merge_commit_failure_does_not_lose_data(spark, root, monkeypatch):
    store = MergedSilver(spark, root)
    expected = [("bystander", 1.0), ("e1", 2.0)]
    store.start(silver(spark, make_silver_row(event_id="bystander"), make_silver_row()))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        store.pending.add(cleaned(spark, report(value="2")))
        patch.setattr(parquet, "overwrite_partitions", crash_in_the_commit)
        store.fold()
    assert_rows_equal(store.read().select("event_id", "metric_value"), expected)
    store.fold()
    assert store.pending.read() is None
    assert_rows_equal(store.read().select("event_id", "metric_value"), expected)


def test_compaction_merges_files_to_target_size_and_skips_single_file_partitions(
    spark, root
):
    load_times = [f"2025-05-{20 + i} 02:00" for i in range(4)]
    fragmented_partitions = [("007", 1), (None, None)]
    rows = [
        make_silver_row(*partition, NAN, processed=load_time)
        for partition in fragmented_partitions
        for load_time in load_times
    ]
    rows += [
        rows[0],
        make_silver_row("single"),
        make_silver_row("x" * 300),
        make_silver_row("x" * 300, processed=load_times[1]),
    ]
    store = SilverStore(spark, root)
    store.append_loads(silver(spark, *rows))
    unaffected_files = list_data_files(f"{root}/source_system=single")
    target_bytes = (
        sum(
            file.stat().st_size for file in list_data_files(f"{root}/source_system=007")
        )
        * 0.6
    )

    assert_rows_equal(
        store.compaction.run(int(target_bytes)).select("files"), zip([4, 4, 1, 2])
    )
    assert store.compaction.run().filter("files > 2").isEmpty()
    assert_rows_equal(store.compaction.file_counts().select("files"), zip([1] * 4))
    assert_rows_equal(select_base_columns(store.read()), rows)
    assert unaffected_files <= list_data_files(root)


def test_interrupted_compaction_is_completed_by_next_writer(spark, root, monkeypatch):
    rows = [make_silver_row(processed=f"2025-05-{20 + i} 02:00") for i in range(3)]
    store = SilverStore(spark, root)
    store.append_loads(silver(spark, *rows[:2]))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(parquet, "overwrite_partitions", crash_in_the_commit)
        store.compaction.run()
    store.append_loads(silver(spark, rows[2]))
    store.compaction.run()
    assert_rows_equal(select_base_columns(store.read()), rows)


def test_append_reads_only_date_partitions_of_incoming_rows(spark, root):
    schema = "id bigint, time timestamp"
    log_table = AppendOnceTable(spark, root, schema, ["id"], "time")
    existing_row = (1, at("2025-05-02"))
    new_row = (9, at("2025-05-02"))
    log_table.append(table(spark, schema, [existing_row]))
    Path(root, "day=2025-05-01").mkdir()
    Path(root, "day=2025-05-01", "part.parquet").write_text(
        "made up, to fail whoever opens it"
    )
    log_table.append(table(spark, schema, [existing_row, new_row]))
    assert_rows_equal(
        parquet.read_or_empty(spark, schema, f"{root}/day=2025-05-02"),
        [existing_row, new_row],
    )


def test_stored_health_report_handles_repeated_and_corrected_runs(spark, root):
    history_df = silver(
        spark,
        make_silver_row("crm", 1, 3.0),
        make_silver_row("erp", 1),
        make_silver_row("erp", 2),
    )
    stored_report = StoredHealthReport(spark, root)
    stored_report.start(history_df)
    unaffected_files = list_data_files(f"{root}/report/event_date=2025-05-02")

    faulty_df = cleaned(
        spark, report("a", "crm", "-1", run=5), report("b", "typo", run=5)
    )
    for _ in range(2):
        stored_report.apply(faulty_df, [day(5)])
    assert_rows_equal(
        stored_report.read()
        .filter("refreshed")
        .drop("event_date", "outlier_count", "refreshed"),
        [("crm", 2, 1.0, 1, "CRITICAL", "OK"), ("typo", 1, 1.0, 0, "OK", None)],
    )

    corrected_df = cleaned(spark, report("a", "crm", "1", run=5))
    stored_report.apply(corrected_df, [day(5)])
    recomputed_df = health.daily_health(
        history_df.unionByName(corrected_df.drop("execution_date"))
    )
    common_columns = [
        name for name in stored_report.read().columns if name in recomputed_df.columns
    ]
    assert_rows_equal(
        stored_report.read().select(*common_columns),
        recomputed_df.select(*common_columns),
    )
    assert unaffected_files <= list_data_files(root)


def test_quality_gate_quarantines_row_once_and_releases_it_when_corrected(spark, root):
    quality_gate = QualityGate(spark, root)
    rows = [report("no amount", value=None), report("twice", value="-1", time=None)]
    quality_gate.sort_out(cleaned(spark, *rows, report("large", value="2e6")), [day(1)])
    assert_rows_equal(
        quality_gate.held().select("event_id", "broken_rule_ids"),
        [("twice", ["VAL_001", "VAL_005"]), ("large", ["VAL_004"])],
    )
    assert_rows_equal(quality_gate.audit(), [(day(1), "crm", 1, 2, 1, 0)])

    quality_gate.sort_out(cleaned(spark, report("twice"), report("large")), [day(1)])
    assert_rows_equal(quality_gate.audit(), [(day(1), "crm", 2, 0, 0, 0)])
