"""Clean and deduplicate raw reports for the silver layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    struct,
    timestamp_micros,
    to_date,
)

from crosstally.functions.clock import timestamp_or_now
from crosstally.functions.fields import normal_source, to_amount, to_instant
from crosstally.schemas import ALL_SOURCES
from crosstally.support.frames import quoted

PIPELINE_VERSION = "1.0.0"

# Deduplication keeps the minimum by these sort keys. Negation gives descending order, but NaN
# would still sort highest, so it needs its own key.
_NEWEST_FIRST = ("event_ts IS NULL", "-unix_micros(event_ts) AS negated_time")
_SOURCE_THEN_LARGEST = (
    "source_system IS NULL",
    "source_system AS source",
    "metric_value IS NULL",
    "NOT isnan(metric_value)",
    "-metric_value AS negated_value",
)


def clean(
    reports: DataFrame,
    *,
    now: datetime | None = None,
    keep_null_ids: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Cast types, keep the latest report per event, normalize sources and add metadata.

    Rows that violate quality rules are retained. ``keep_null_ids`` and ``count_as`` are passed to
    :func:`keep_latest`.
    """
    return (
        reports.transform(cast_types)
        .transform(keep_latest, keep_null_ids=keep_null_ids, count_as=count_as)
        .transform(normalize_sources)
        .transform(add_metadata, now)
    )


def cast_reports(reports: DataFrame) -> DataFrame:
    """Cast types and normalize sources without deduplicating."""
    return normalize_sources(cast_types(reports))


def select_source(
    reports: DataFrame, source: str, *, any_spelling: bool = False
) -> DataFrame:
    """Filter raw reports to one source system, or keep every report for ``"all"``.

    Matching is exact by default; ``any_spelling`` ignores case and leading or trailing spaces.
    """
    return reports.filter(is_selected(lit(source), any_spelling))


def is_selected(source: Column, any_spelling: bool) -> Column:
    """Return whether a raw report matches the run's ``source`` filter."""
    if any_spelling:
        return (source == ALL_SOURCES) | (normal_source() == normal_source(source))
    return (source == ALL_SOURCES) | (col("source_system") == source)


def cast_types(reports: DataFrame) -> DataFrame:
    """Cast ``metric_value`` to double and ``event_ts`` to timestamp; invalid values become null."""
    dtypes = dict(reports.dtypes)
    value = col("metric_value")
    ts = col("event_ts")
    amount = (
        to_amount(value)
        if dtypes["metric_value"] == "string"
        else value.try_cast("double")
    )
    parsed_ts = (
        to_instant(ts) if dtypes["event_ts"] == "string" else ts.try_cast("timestamp")
    )
    return reports.withColumns({"metric_value": amount, "event_ts": parsed_ts})


def normalize_sources(reports: DataFrame) -> DataFrame:
    """Lowercase and trim ``source_system`` so that each system has one canonical name."""
    return reports.withColumn("source_system", normal_source())


def add_metadata(reports: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the UTC event date, processing timestamp and pipeline version."""
    return reports.withColumns(
        {
            "event_date": to_date("event_ts"),
            "processed_at": timestamp_or_now(now),
            "pipeline_version": lit(PIPELINE_VERSION),
        }
    )


def keep_latest(
    reports: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    tie_breaks: Sequence[Column] = (),
    keep_null_ids: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate typed reports to the latest ``event_ts`` per key; null timestamps rank last.

    Ties are broken by ``tie_breaks`` ascending, then source ascending and value descending with
    nulls last. Partial aggregation runs before the shuffle, so even a skewed id that makes up a
    third of the input shuffles only one row per task.

    :param keys: deduplication keys; defaults to ``event_id``, plus ``execution_date`` if present.
    :param keep_null_ids: keep every report with a null id instead of treating them as one event.
    :param count_as: name of an output column counting the input reports behind each row.
    """
    columns = reports.columns
    if keys is None:
        keys = [name for name in ("event_id", "execution_date") if name in columns]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    candidates = reports.filter("event_id IS NOT NULL") if keep_null_ids else reports
    deduped = (
        candidates.groupBy(*keys)
        .agg(*_dedup_aggregates(reports, keys, tie_breaks), *count_aggs)
        .select(*map(quoted, columns), *([count_as] if count_as else []))
    )
    if not keep_null_ids:
        return deduped
    null_ids = reports.filter("event_id IS NULL")
    return deduped.unionByName(
        null_ids.withColumn(count_as, lit(1)) if count_as else null_ids
    )


def _dedup_aggregates(
    reports: DataFrame, keys: Sequence[str], tie_breaks: Sequence[Column]
) -> list[Column]:
    """Build aggregates that select every non-key column from a group's top-ranked report.

    Each report is packed into one sortable struct and the columns are unpacked from the minimum,
    so each value is shuffled once. The remaining columns act as final tie-breakers, which keeps
    the result deterministic across task retries.
    """
    dtypes = {name: dtype for name, dtype in reports.dtypes if name not in keys}
    unsortable = [
        name for name, dtype in dtypes.items() if "map<" in dtype or "variant" in dtype
    ]
    extra_cols = [
        c for c in dtypes if c not in ("event_ts", "source_system", "metric_value")
    ]
    aliases = {name: f"further_{index}" for index, name in enumerate(extra_cols)}
    extra_exprs = (
        col(quoted(name)).cast("string") if name in unsortable else col(quoted(name))
        for name in extra_cols
    )
    sort_key = struct(
        *map(F.expr, _NEWEST_FIRST),
        *tie_breaks,
        *map(F.expr, _SOURCE_THEN_LARGEST),
        *(
            expr.alias(alias)
            for expr, alias in zip(extra_exprs, aliases.values(), strict=True)
        ),
    )
    latest = F.min(sort_key)
    aggregates = {
        "event_ts": timestamp_micros(-latest["negated_time"]),
        "source_system": latest["source"],
        "metric_value": -latest["negated_value"],
        **{name: latest[alias] for name, alias in aliases.items()},
        **{name: min_by(quoted(name), sort_key) for name in unsortable},
    }
    return [aggregates[name].alias(name) for name in dtypes]
