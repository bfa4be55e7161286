"""Tests for Spark session configuration, scratch storage and concurrent writes."""

import pytest

from crosstally import session
from crosstally.support import files, scratch


def test_configure_enforces_required_settings_and_preserves_user_tuning(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    new_session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    session.configure(new_session)
    assert new_session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert new_session.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"


def test_configure_skips_local_mode_settings_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    new_session = session.configure(spark.newSession())
    assert new_session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_configure_preserves_filesystem_settings(spark):
    new_session = spark.newSession()
    original_settings = new_session.conf.getAll
    changed_settings = (
        session.configure(new_session).conf.getAll.items() - original_settings.items()
    )
    assert not [
        key
        for key, _ in changed_settings
        if "fs.file" in key or "checkpointFileManager" in key
    ]


def test_workspace_deletes_only_its_own_tables(spark):
    with scratch.workspace(spark, "work") as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        result_df = scratch.materialize(temp_df, "result")
        temp_paths = temp_df.inputFiles()
    assert temp_paths and not files.filter_existing_paths(spark, temp_paths)
    assert result_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "a.setting.without.value")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.new_scratch_path(spark, "work")


def test_concurrent_write_error_is_raised_after_other_writes_finish(spark):
    completed_writes = []

    def write(divisor):
        completed_writes.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        session.write_concurrently(spark, write, range(20))
    assert len(completed_writes) == 19
