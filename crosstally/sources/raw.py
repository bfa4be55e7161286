"""The raw feed of date-partitioned JSON Lines files and its quarantine for rejected lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally.session import write_concurrently
from crosstally.sources import parquet
from crosstally.sources.tables import BATCH_BYTES, create_stream_reader
from crosstally.support import files
from crosstally.support.frames import create_empty_df
from crosstally.support.scratch import workspace

QUARANTINE_SCHEMA = "execution_date date, line_text string, reason string"

_LINES_SCHEMA = "execution_date date, line_text string"
_FILE_LINES_SCHEMA = "value string, event_date date"
_DATE_COLUMNS = ["execution_date"]


class MissingDayError(FileNotFoundError):
    """Raised when a requested date has no partition in the raw feed."""


@dataclass(frozen=True)
class RawFeed:
    """Raw files under ``<root>/event_date=<day>/``; rejects go to ``<root>/_quarantine/<day>/``.

    The partition value is the delivery date rather than the date of the events, so it is
    read as ``execution_date``.
    """

    spark: SparkSession
    root: str

    def land(self, lines_df: DataFrame) -> None:
        """Append rows of ``execution_date`` and ``line_text`` to the feed as text files."""
        to_file_lines(lines_df).write.mode("append").partitionBy("event_date").text(
            self.root
        )

    def days(self) -> list[date]:
        """Return the sorted partition dates."""
        return files.list_partition_dates(self.spark, self.root, "event_date")

    def sizes(self, days: Sequence[date]) -> dict[date, int]:
        """Return the size in bytes of each date's partition. Raise if a partition is missing."""
        paths = self._folders(days)
        return {
            day: files.size_in_bytes(self.spark, path) for day, path in paths.items()
        }

    def read_lines(self, days: Sequence[date]) -> DataFrame:
        """Read the given date partitions without listing the others. Raise if one is missing."""
        paths = self._folders(days).values()
        if paths:
            reader = self.spark.read.option("basePath", self.root)
            lines_df = reader.text([*map(files.literal, paths)], lineSep="\n")
            # Spark infers no partition column if all the directories are empty.
            if "event_date" in lines_df.columns:
                return _from_file_lines(lines_df)
        return create_empty_df(self.spark, _LINES_SCHEMA)

    def stream_lines(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream lines from all partitions, picking up new files as they land."""
        reader = create_stream_reader(self.spark, _FILE_LINES_SCHEMA, batch_bytes)
        return _from_file_lines(reader.text(self.root, lineSep="\n"))

    def quarantine(
        self, rejects_df: DataFrame, days: Sequence[date]
    ) -> dict[date, int]:
        """Overwrite the quarantine for the given dates and return the reject count per date.

        A partitioned write cannot produce directories named by a bare date, so ``rejects_df`` is
        materialized once as a small date-sorted table, then copied and counted per date.
        """
        with workspace(self.spark, "rejects") as materialize:
            staged_df = materialize(
                parquet.rebalance_by_partition(
                    rejects_df, _DATE_COLUMNS
                ).sortWithinPartitions(*_DATE_COLUMNS)
            )

            def write_rejects(day: date) -> None:
                day_df = staged_df.filter(col("execution_date") == day)
                parquet.overwrite_folder(day_df, self._quarantine_of(day))

            write_concurrently(self.spark, write_rejects, days)
            return dict.fromkeys(days, 0) | dict(
                staged_df.groupBy(*_DATE_COLUMNS).count().collect()
            )

    def quarantined_days(self) -> list[date]:
        """Return the sorted dates that have a quarantine directory."""
        paths = files.find(self.spark, self.root, f"_quarantine/{files.DATE_GLOB}")
        return [date.fromisoformat(path.rpartition("/")[2]) for path in paths]

    def read_quarantine(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the rejected lines for the given dates, or for all dates by default."""
        days = self.quarantined_days() if days is None else days
        if not (
            paths := files.filter_existing_paths(
                self.spark, [*map(self._quarantine_of, days)]
            )
        ):
            return create_empty_df(self.spark, QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            *map(files.literal, paths)
        )

    def _quarantine_of(self, day: date) -> str:
        return f"{self.root}/_quarantine/{day.isoformat()}"

    def _folders(self, days: Sequence[date]) -> dict[date, str]:
        paths = {
            day: files.build_partition_path(self.root, {"event_date": day})
            for day in days
        }
        if missing_paths := [
            path for path in paths.values() if not files.exists(self.spark, path)
        ]:
            raise MissingDayError(f"no raw folder at {', '.join(missing_paths)}")
        return paths


def to_file_lines(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select lines with the raw feed's on-disk column names, plus ``extra_cols``."""
    return lines_df.select(
        "line_text", col("execution_date").alias("event_date"), *extra_cols
    )


def _from_file_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "date(event_date) AS execution_date", "value AS line_text"
    )
