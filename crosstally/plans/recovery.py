"""Quarantine replay: recover reports wrapped in JSON arrays and upsert them into silver."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql.functions import col, explode

from crosstally.functions import strict_json
from crosstally.operators import lines
from crosstally.plans.daily import DailyJob
from crosstally.plans.upsert import RunUpsertStore
from crosstally.support.frames import collect_distinct_dates
from crosstally.support.scratch import workspace


def replay_quarantine(job: DailyJob, days: Sequence[date]) -> list[date]:
    """Recover quarantined lines that are non-empty arrays of objects and return their run dates.

    Each object is deduplicated against the day's stored rows like any other line. Lines are removed
    from quarantine only after silver is updated, so an interrupted replay is safe to retry.
    Other days are unaffected, and the raw folders are not read.
    """
    if job.keep_null_ids:
        raise ValueError(
            "a replay merges by event id, so it cannot keep every row without one"
        )
    silver_store = RunUpsertStore(job.run_store("a replay"))
    with workspace(job.feed.spark, "replay") as materialize:
        objects = strict_json.split_object_array(col("line_text"))
        quarantined_df = materialize(
            job.feed.read_quarantine(days).withColumn("objects", objects)
        )
        if recovered_days := collect_distinct_dates(
            quarantined_df.filter("objects IS NOT NULL")
        ):
            exploded_df = quarantined_df.select(
                "execution_date", explode("objects").alias("line_text")
            )
            parsed_df = lines.parse_lines(exploded_df, epoch_times=job.epoch_times)
            silver_store.add(lines.silver_rows(lines.deduplicate_lines(parsed_df)))
            silver_store.fold()
            job.feed.quarantine(
                quarantined_df.filter("objects IS NULL").drop("objects"), recovered_days
            )
    return recovered_days
