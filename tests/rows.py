"""Helpers for building test rows and small DataFrames."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from crosstally import schemas
from crosstally.support.frames import create_literal_df as table
from tests.compare import to_tuples

NAN, INF = float("nan"), float("inf")


def day(day_of_month: int) -> date:
    """Return a date in May 2025. May 1 is a Thursday."""
    return date(2025, 5, day_of_month)


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC timestamp, defaulting the date to 2025-05-01."""
    text = text if "-" in text else f"2025-05-01 {text}"
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def report(
    event_id="e1", source="crm", value="1", time="2025-05-01T10:00:00Z", run=1
) -> tuple:
    """Build a raw metric event row."""
    return event_id, source, value, time, day(run)


def reports(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, schemas.METRIC_EVENTS_SCHEMA, rows)


def make_silver_row(
    source="crm", on=1, value=1.0, event_id="e1", processed="2025-05-20 02:00"
) -> tuple:
    """Build a silver row for day ``on`` of May 2025; ``None`` gives a null event date and time."""
    event_date = day(on) if on else None
    event_ts = at(f"{event_date} 10:00") if on else None
    return event_id, value, event_ts, at(processed), "1.0.0", source, event_date


def silver(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, schemas.SILVER_SCHEMA, rows)


def make_metric_point(
    time,
    value,
    source="crm",
    *,
    arrived=None,
    namespace="quality/prod",
    name="IssuesCount",
):
    """Build a metric point row whose arrival time defaults to its event time."""
    dimensions = [{"dim_name": "SourceSystem", "dim_value": source}]
    return namespace, name, value, "Count", dimensions, at(time), at(arrived or time)


def points(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, schemas.METRIC_POINTS_SCHEMA, rows)


def raw_lines(spark: SparkSession, run: int, *lines: str) -> DataFrame:
    rows = [
        ("part-0.jsonl", line_no, day(run), text)
        for line_no, text in enumerate(lines, 1)
    ]
    return table(spark, schemas.RAW_LINES_SCHEMA, rows)


def apply_column_function(
    spark: SparkSession, data_type: str, function, inputs: list
) -> list:
    """Apply a column function to ``inputs`` and return the results in input order."""
    df = table(spark, f"position int, value {data_type}", list(enumerate(inputs)))
    result: Column = function(col("value"))
    return [value for _, value in sorted(to_tuples(df.select("position", result)))]
