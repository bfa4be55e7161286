"""Parse JSON Lines input into raw reports, silver rows and rejected lines."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    map_filter,
    monotonically_increasing_id,
    regexp_extract,
    schema_of_variant,
    to_json,
    when,
)

from crosstally.functions import strict_json
from crosstally.functions.fields import empty_as_null, epoch_to_iso
from crosstally.operators import cleaning
from crosstally.schemas import REPORT_FIELDS
from crosstally.support.frames import computed_once

# Allow a trailing carriage return left over from a CRLF line ending.
_BLANK_LINE = r"^[ \t]*\r?\z"

_MALFORMED_LINE_ID = r'"event_id"\s*:\s*"([^"\\]*)"'

# Matches the start of a parsed value that may contain a number reformatted by the parser.
_MAYBE_RESERIALIZED = r'^(?:-?\d++\.|[\[{"]|0$)'

_REPORT_SCHEMA = ", ".join(f"{name} string" for name in REPORT_FIELDS)


def parse_lines(lines: DataFrame, *, epoch_times: bool = False) -> DataFrame:
    """Parse the four report fields as strings, skipping blank lines.

    A line is ``accepted`` if it is a single JSON object; otherwise its fields are null. Numbers
    keep their original formatting, which requires parsing a few lines a second time. With
    ``epoch_times``, numeric JSON timestamps are converted from epoch seconds to ISO strings.
    """
    text, parsed, marked, accepted = map(
        col, ("line_text", "parsed", "marked", "accepted")
    )
    needs_reparse = (
        parsed["event_id"].rlike(_MAYBE_RESERIALIZED)
        | parsed["source_system"].rlike(_MAYBE_RESERIALIZED)
        | parsed["metric_value"].startswith('"')
    )
    verbatim = {
        name: strict_json.unmark_numbers(marked[name], text) for name in REPORT_FIELDS
    }
    if epoch_times:
        needs_reparse |= ~parsed["event_ts"].rlike(r"^\s*\d{4}-")
        is_number = marked["event_ts"].startswith(strict_json.number_marker(text))
        epoch = regexp_extract(marked["event_ts"], ">(.*)<", 1)
        verbatim["event_ts"] = when(is_number, epoch_to_iso(epoch)).otherwise(
            verbatim["event_ts"]
        )
    fields = (
        when(marked.isNotNull(), verbatim[name])
        .when(accepted, parsed[name])
        .alias(name)
        for name in REPORT_FIELDS
    )
    reparsed = strict_json.parse_object(strict_json.mark_numbers(text), _REPORT_SCHEMA)
    return (
        lines.filter(text.startswith("{") | ~text.rlike(_BLANK_LINE))
        .withColumn("readable", strict_json.quote_long_numbers(text))
        .withColumn("parsed", strict_json.parse_object(col("readable"), _REPORT_SCHEMA))
        .withColumn("accepted", strict_json.is_object(col("readable"), parsed))
        .withColumn("marked", when(accepted & needs_reparse, reparsed))
        .transform(computed_once, "parsed", "accepted", "marked")
        .select("execution_date", *fields, text, accepted)
    )


def get_accepted_reports(parsed_lines: DataFrame) -> DataFrame:
    """Return one untyped report for each line that is a valid JSON object."""
    return parsed_lines.filter("accepted").select("execution_date", *REPORT_FIELDS)


def deduplicate_lines(
    parsed_lines: DataFrame, keep_null_ids: bool = False
) -> DataFrame:
    """Return the latest typed line per event and run with its ``raw_rows`` count, plus all rejects.

    Remaining ties are broken by the smallest line text. Rejected lines go through the same shuffle,
    each with a unique key, so one result feeds both silver and the quarantine.
    """
    reject_key = when(~col("accepted"), monotonically_increasing_id())
    typed = cleaning.cast_types(parsed_lines).withColumn("reject_no", reject_key)
    keys = ["event_id", "execution_date", "reject_no"]
    latest = cleaning.keep_latest(
        typed, keys, keep_null_ids=keep_null_ids, count_as="raw_rows"
    )
    return latest.drop("reject_no")


def silver_rows(
    deduplicated_lines: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build silver rows from the accepted lines returned by :func:`deduplicate_lines`.

    Adds ``raw_source`` and collects extra fields in ``further_fields``. Numbers in extra fields
    that exceed 1,000 characters fit no numeric type and are kept as strings.
    """
    fields = strict_json.parse_variant_fields(
        strict_json.quote_long_numbers(col("line_text"))
    )
    extra_fields = map_filter(fields, lambda name, _: ~name.isin(*REPORT_FIELDS))
    return (
        deduplicated_lines.filter("accepted")
        .withColumns(
            {"raw_source": col("source_system"), "further_fields": extra_fields}
        )
        .drop("line_text", "accepted")
        .transform(cleaning.normalize_sources)
        .transform(cleaning.add_metadata, now)
    )


def explode_extra_fields(silver: DataFrame) -> DataFrame:
    """Explode non-null extra fields into rows, with each value in the column for its JSON type."""
    json_type = col("json_type")
    value = col("value")
    fields = explode("further_fields").alias("field_name", "value")
    return (
        silver.select("execution_date", "event_id", fields)
        .withColumn("json_type", strict_json.json_type(schema_of_variant(value)))
        .filter(value.isNotNull() & (json_type != "null"))
        .withColumns(
            {
                "text_value": when(json_type == "string", value.try_cast("string")),
                "number_value": when(json_type == "number", value.try_cast("double")),
                "boolean_value": when(
                    json_type == "boolean", value.try_cast("boolean")
                ),
                "json_value": when(json_type.isin("array", "object"), to_json(value)),
            }
        )
        .drop("value")
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines, unchanged, with a rejection reason."""
    first_char = regexp_extract("line_text", r"\S", 0)
    reason = (
        when(first_char == "{", "broken JSON object")
        .when(first_char == "[", "an array, not an object")
        .otherwise("not a JSON object")
    )
    rejects = parsed_lines.filter("NOT accepted")
    return rejects.select("execution_date", "line_text", reason.alias("reason"))


def find_quarantine_losses(parsed_lines: DataFrame) -> DataFrame:
    """Check whether events in rejected lines still reached silver, per day and event id.

    The ``outcome`` is ``covered`` if an accepted line from any day has the id, otherwise ``lost``.
    Lines with no complete id to extract are grouped under a null id as ``unidentified``.
    """
    event_id = col("event_id")
    is_rejected = ~col("accepted")
    extracted_id = when(is_rejected, regexp_extract("line_text", _MALFORMED_LINE_ID, 1))
    accepted_on = when(col("accepted_lines") > 0, col("execution_date"))
    first_accepted_on = F.min(accepted_on).over(Window.partitionBy(event_id))
    outcome = (
        when(event_id.isNull(), "unidentified")
        .when(isnull("first_accepted_on"), "lost")
        .otherwise("covered")
    )
    return (
        parsed_lines.withColumn(
            "event_id", empty_as_null(coalesce(event_id, extracted_id))
        )
        .filter(is_rejected | event_id.isNotNull())
        .groupBy("execution_date", event_id)
        .agg(
            count_if(is_rejected).alias("rejected_lines"),
            count_if(~is_rejected).alias("accepted_lines"),
        )
        .withColumn("first_accepted_on", first_accepted_on)
        .filter("rejected_lines > 0")
        .withColumn("outcome", outcome)
        .drop("accepted_lines")
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count each day's top-level keys by JSON type, and flag those that are new on that day."""
    text = strict_json.zero_long_numbers(col("line_text"))
    day = col("execution_date")
    fields = strict_json.parse_variant_fields(text)
    counts = (
        lines.filter(strict_json.has_no_trailing_content(text))
        .select(day, explode(fields).alias("field_name", "value"))
        .withColumn("json_type", strict_json.json_type(schema_of_variant("value")))
        .groupBy(day, "field_name", "json_type")
        .agg(count("*").alias("line_count"))
    )
    feed_start_date = lines.select(F.min(day)).scalar()
    return counts.withColumns(
        {
            "expected": col("field_name").isin(*REPORT_FIELDS),
            "first_seen": F.min(day).over(
                Window.partitionBy("field_name", "json_type")
            ),
        }
    ).withColumn("is_new", (day == col("first_seen")) & (day > feed_start_date))
