"""Tests for cleaning and deduplicating raw metric events into silver rows."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.operators import cleaning
from tests.compare import assert_rows_equal
from tests.rows import NAN, at, day, report, reports, table

EARLY = "2025-05-01T10:00:00Z"
LATE = "2025-05-01T12:00:00Z"


def cleaned(spark, *rows, **options):
    result_df = cleaning.clean(reports(spark, *rows), **options)
    return result_df.select("event_id", "source_system", "metric_value")


def test_keeps_latest_record_across_sources_with_null_timestamps_last(spark):
    rows = [
        report("a", "crm", "1", EARLY),
        report("a", "ERP", "2", LATE),
        report("a", "crm", "3", None),
        report("undated", "crm", "4", "soon"),
    ]
    assert_rows_equal(
        cleaned(spark, *rows), [("a", "erp", 2.0), ("undated", "crm", 4.0)]
    )


def test_breaks_ties_by_smallest_raw_source_then_largest_value(spark):
    rows = [
        *(report("source", source) for source in (None, "crm", "ERP")),
        *(report("value", value=value) for value in (None, "-1", "9", "10")),
        *(report("nan", value=value) for value in ("Infinity", "NaN", "n/a")),
    ]
    expected = [("source", "erp", 1.0), ("value", "crm", 10.0), ("nan", "crm", NAN)]
    assert_rows_equal(cleaned(spark, *rows), expected)


def test_deduplicates_on_exact_id_within_each_run(spark):
    rows = [report("a"), report("A"), report(" a"), report(""), report("a", run=2)]
    assert cleaned(spark, *rows).count() == 5


def test_null_ids_are_deduplicated_unless_keep_null_ids_is_set(spark):
    rows = [
        report(None, value="1", time=EARLY),
        report(None, value="2", time=LATE),
        report("a"),
    ]
    assert_rows_equal(cleaned(spark, *rows), [(None, "crm", 2.0), ("a", "crm", 1.0)])
    result_df = cleaning.clean(
        reports(spark, *rows, report("a")), keep_null_ids=True, count_as="rows"
    )
    assert_rows_equal(
        result_df.select("event_id", "rows"), [(None, 1), (None, 1), ("a", 2)]
    )


def test_adds_utc_event_date_processing_time_and_pipeline_version(spark):
    events_df = reports(
        spark, report("a", time="2025-05-01T23:30:00-03:00"), report("b", time=None)
    )
    now = at("2025-05-02 02:00")
    assert_rows_equal(
        cleaning.clean(events_df, now=now).select(
            "event_date", "processed_at", "pipeline_version"
        ),
        [(day(2), now, "1.0.0"), (None, now, "1.0.0")],
    )


def test_typed_input_without_execution_date_preserves_extra_columns(spark):
    schema = """
        event_id string, source_system string, metric_value int, event_ts timestamp,
        `unit.name` string, tags map<string, string>
    """
    older = ("a", "X", 1, at("10:00"), "g", {})
    newer = ("a", "X", 2, at("11:00"), "kg", {"k": "v"})
    result_df = cleaning.clean(table(spark, schema, [older, newer]))
    assert_rows_equal(
        result_df.select("metric_value", "`unit.name`", "tags.k"), [(2.0, "kg", "v")]
    )


def test_source_filter_matches_exactly_unless_any_spelling_is_set(spark):
    events_df = reports(
        spark, *(report(source=name) for name in ("crm", "CRM", " crm", "erp", None))
    )
    assert cleaning.select_source(events_df, "crm").count() == 1
    assert cleaning.select_source(events_df, "Crm ", any_spelling=True).count() == 3
    assert cleaning.select_source(events_df, "all").count() == 5


versions = st.tuples(
    st.sampled_from([None, "", "a"]),
    st.sampled_from([None, "", "B", "a", "é"]),
    st.sampled_from([None, "-1", "0", "2.5", "NaN", "Infinity", "-Infinity"]),
    st.sampled_from([None, "1969-12-31 10:00:00", "2025-05-01 10:00:00"]),
    st.sampled_from([day(1), day(2)]),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(versions, min_size=15, max_size=40))
def test_deduplication_equals_sorting_by_precedence_and_is_idempotent(spark, rows):
    typed_rows = [
        (event_id, source, value and float(value), time and at(time), run)
        for event_id, source, value, time, run in rows
    ]

    def precedence_key(row):
        _, source, value, time, _ = row
        time_key = (time is None, -time.timestamp() if time else 0)
        value_key = (
            (2, 0) if value is None else (0, 0) if math.isnan(value) else (1, -value)
        )
        return time_key, (source is None, source or ""), value_key

    expected_by_key = {
        (row[0], row[4]): row
        for row in sorted(typed_rows, key=precedence_key, reverse=True)
    }
    deduplicated_df = cleaning.keep_latest(
        cleaning.cast_types(reports(spark, *rows, *reversed(rows)))
    )
    assert_rows_equal(deduplicated_df, expected_by_key.values())
    assert_rows_equal(cleaning.keep_latest(deduplicated_df), expected_by_key.values())
