"""Profile the raw feed for data quality problems that cleaning would mask."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    inline,
    lit,
    regexp_replace,
    struct,
    to_date,
    when,
)

from crosstally.functions.fields import (
    empty_as_null,
    normal_source,
    to_amount,
    to_instant,
)
from crosstally.functions.numbers import is_finite
from crosstally.schemas import REPORT_FIELDS

# Common parse errors for each field. The first matching pattern determines the error type.
PARSE_ERROR_PATTERNS = {
    "metric_value": {
        "blank": r"^\s*$",
        "decimal comma": r"^\s*[+-]?[\d.]+,\d+\s*$",
        "currency sign": r"\p{Sc}",
    },
    "event_ts": {
        "blank": r"^\s*$",
        "epoch digits": r"^\s*\d{9,13}\s*$",
        "year last": r"^\s*\d\d?[./]\d\d?[./]\d{4}",
        "no such time": r"^\s*\d{4}-\d\d-\d\d",
    },
}


def profile_feed(reports: DataFrame) -> DataFrame:
    """Count missing fields, source name variants and invalid values per run and system."""
    event_id = col("event_id")
    value = col("metric_value")
    event_ts = col("event_ts")
    amount = col("amount")
    defect_conditions = {
        "null_ids": event_id.isNull(),
        "empty_ids": event_id == "",
        "null_values": value.isNull(),
        "unreadable_values": value.isNotNull() & amount.isNull(),
        "nonfinite_values": ~is_finite(amount),
        "null_times": event_ts.isNull(),
        "unreadable_times": event_ts.isNotNull() & to_instant(event_ts).isNull(),
    }
    per_raw_source = (
        reports.withColumn("amount", to_amount(value))
        .groupBy("execution_date", col("source_system").alias("spelling"))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ),
        )
    )
    return per_raw_source.groupBy("execution_date", _normalize_system("spelling")).agg(
        F.sum("row_count").alias("row_count"),
        count("spelling").alias("spellings"),
        *(F.sum(name).alias(name) for name in defect_conditions),
    )


def summarize_parse_errors(reports: DataFrame) -> DataFrame:
    """Count unparseable values per system, field and error type, with an example of each."""
    parsers = {"metric_value": to_amount, "event_ts": to_instant}

    def classify_error(field: str) -> Column:
        text = col(field)
        matches = (
            when(text.rlike(pattern), error)
            for error, pattern in PARSE_ERROR_PATTERNS[field].items()
        )
        error_details = struct(
            lit(field).alias("field_name"),
            coalesce(*matches, lit("other")).alias("fault"),
            text.alias("text"),
        )
        return when(text.isNotNull() & parsers[field](text).isNull(), error_details)

    return (
        reports.select(
            _normalize_system(), inline(array(*map(classify_error, parsers)))
        )
        .filter("field_name IS NOT NULL")
        .groupBy("source_system", "field_name", "fault")
        .agg(count("*").alias("row_count"), F.min("text").alias("example"))
    )


def find_source_aliases(reports: DataFrame) -> DataFrame:
    """Find likely source system aliases, which split one system's reports across multiple names.

    Names match if they differ only in whitespace or punctuation left after normalization, such as
    a tab. The name with the most rows is treated as canonical and returned as ``usual_name``.
    """
    match_key = regexp_replace("source_system", r"[^\p{L}\p{N}]", "")
    alias_window = Window.partitionBy(match_key).orderBy(
        desc("row_count"), "source_system"
    )
    return (
        reports.groupBy(_normalize_system())
        .agg(count("*").alias("row_count"), F.max("execution_date").alias("last_seen"))
        .withColumn("usual_name", first("source_system").over(alias_window))
        .filter("source_system <> usual_name")
    )


def count_late_arrivals(reports: DataFrame) -> DataFrame:
    """Count on-time, late, future-dated and undated rows per run and system."""
    lag = col("lag")
    lag_days = datediff("execution_date", to_date(to_instant(col("event_ts"))))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    per_lag = reports.groupBy(
        "execution_date", _normalize_system(), lag_days.alias("lag")
    ).count()
    return per_lag.groupBy("execution_date", "source_system").agg(
        count_rows_where(lag == 0).alias("on_time_rows"),
        count_rows_where(lag > 0).alias("late_rows"),
        count_rows_where(lag < 0).alias("future_rows"),
        count_rows_where(lag.isNull()).alias("undated_rows"),
        F.max(when(lag > 0, lag)).alias("max_lag_days"),
        count_if(lag > 0).alias("earlier_dates"),
    )


def duplicate_audit(reports: DataFrame) -> DataFrame:
    """Count the rows that deduplication drops in each run, by reason.

    Also counts cross-source duplicates, which it masks, and cross-run duplicates, which it misses.
    """
    day = col("execution_date")
    has_id = col("event_id").isNotNull()
    system = _normalize_system()
    per_event = (
        reports.groupBy(day, *REPORT_FIELDS)
        .count()
        .select(day, "event_id", system, "count")
        .groupBy("event_id", day)
        .agg(
            F.sum("count").alias("raw_rows"),
            count("*").alias("versions"),
            (F.min("source_system") != F.max("source_system")).alias("cross_source"),
        )
        .withColumn(
            "seen_before", day > F.min(day).over(Window.partitionBy("event_id"))
        )
    )
    dropped_versions = col("versions") - 1
    return per_event.groupBy(day).agg(
        F.sum("raw_rows").alias("raw_rows"),
        count("*").alias("kept_rows"),
        F.sum(col("raw_rows") - col("versions")).alias("exact_repeats"),
        F.sum(when(has_id, 0).otherwise(dropped_versions)).alias("null_id_drops"),
        F.sum(when(has_id, dropped_versions).otherwise(0)).alias("superseded_rows"),
        count_if(has_id & col("cross_source")).alias("cross_source_ids"),
        count_if(has_id & col("seen_before")).alias("ids_seen_before"),
    )


def _normalize_system(source_column: str = "source_system") -> Column:
    return empty_as_null(normal_source(source_column)).alias("source_system")
