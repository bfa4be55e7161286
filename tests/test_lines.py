"""Tests for JSON Lines parsing and raw feed profiling. All malformed lines are synthetic."""

from crosstally.functions import strict_json
from crosstally.operators import cleaning, lines, profiling
from tests.compare import assert_rows_equal
from tests.rows import INF, at, day, raw_lines, report, reports


def test_each_line_is_skipped_accepted_or_rejected(spark):
    blank = ["", " \t ", "\r"]
    accepted = ['{"event_id": "a"}', ' {"other": 1} ', '{"event_id": "b"}\r', "{}"]
    rejected = [
        '{"event_id": "a',
        "17",
        "null",
        '[{"event_id": "a"}]',
        "\xa0",
        "{}{}",
        "17",
    ]
    parsed_df = lines.parse_lines(raw_lines(spark, 1, *blank, *accepted, *rejected))
    assert_rows_equal(
        lines.get_accepted_reports(parsed_df).select("event_id"),
        zip(["a", None, "b", None]),
    )
    rejected_df = lines.rejected_lines(parsed_df)
    assert_rows_equal(
        rejected_df.filter("reason <> ''").select("line_text"), zip(rejected)
    )


def test_extracts_top_level_fields_case_sensitively_as_strings(spark):
    json_lines = [
        '{"event_id": 17, "source_system": "caf\\u00e9", "metric_value": "2.50", "event_ts": 5}',
        '{"event_id": "old", "event_id": "new", "Source_System": "x", "in": {"event_ts": "y"}}',
        '{"event_id": true, "source_system": ["a"], "metric_value": 1.25e2, "event_ts": null}',
    ]
    actual_df = lines.get_accepted_reports(
        lines.parse_lines(raw_lines(spark, 1, *json_lines))
    )
    assert_rows_equal(
        actual_df.selectExpr(
            "event_id", "source_system", "double(metric_value)", "event_ts"
        ),
        [
            ("17", "café", 2.5, "5"),
            ("new", None, None, None),
            ("true", '["a"]', 125.0, None),
        ],
    )


def test_preserves_original_number_formatting(spark):
    tokens = [
        "1.10",
        "1e3",
        "12345678.5",
        "-0",
        "1E400",
        '[1.10,{"a":2e0,"b":"3.0\\""}]',
    ]
    long_string = "\\n1.0" * 50_000
    json_lines = [
        f'{{"x": "{long_string}", "event_id": {t}, "source_system" :{t}}}'
        for t in tokens
    ]
    json_lines.append(
        '{"event_id": "1.50", "source_system": "\\"2\\"", "metric_value": -1e400}'
    )
    actual_df = lines.get_accepted_reports(
        lines.parse_lines(raw_lines(spark, 1, *json_lines))
    )
    assert_rows_equal(
        cleaning.cast_types(actual_df).select(
            "event_id", "source_system", "metric_value"
        ),
        [*((token, token, None) for token in tokens), ("1.50", '"2"', -INF)],
    )


def test_accepts_numbers_over_parser_length_limit_but_rejects_malformed_json(spark):
    digits = "7" * 1200
    ids = [
        digits[:1000],
        digits[:1001],
        f"-0.{digits}e+2",
        f'[1.10,{digits},"{digits}"]',
    ]
    valid = [
        f'{{"event_id": {token}, "metric_value": 2.5{"0" * 1200} }}' for token in ids
    ]
    valid.append(f'{{"event_id": "a", "ok": true, "serial": {digits}}}')
    invalid_values = [
        f"0{digits}",
        f"{digits}.",
        f"+{digits}",
        f"{digits} 1",
        f"[{digits}",
    ]
    malformed = [
        *(f'{{"event_id": {value}}}' for value in invalid_values),
        f"{{{digits}: 1}}",
    ]
    raw_df = raw_lines(spark, 1, *valid, *malformed)
    deduplicated_df = lines.deduplicate_lines(lines.parse_lines(raw_df))
    assert_rows_equal(
        lines.rejected_lines(deduplicated_df).select("line_text"), zip(malformed)
    )
    silver_df = lines.silver_rows(deduplicated_df)
    assert_rows_equal(
        silver_df.select("event_id", "metric_value"),
        [*zip(ids, [2.5] * 4), ("a", None)],
    )
    extra_fields_df = lines.explode_extra_fields(silver_df).select(
        "field_name", "text_value"
    )
    assert_rows_equal(extra_fields_df, [("ok", None), ("serial", digits)])
    drift_df = lines.detect_schema_drift(raw_df).filter("field_name = 'serial'")
    assert_rows_equal(drift_df.select("json_type"), [("number",)])


def test_split_object_array_preserves_long_numbers(spark):
    objects = [f'{{"event_id":{"7" * 1200}}}', '{"event_id":1.10}']
    raw_df = raw_lines(spark, 1, f"[{', '.join(objects)}]")
    assert (
        raw_df.select(strict_json.split_object_array(raw_df.line_text)).first()[0]
        == objects
    )


def test_parses_numeric_timestamps_as_epoch_seconds_when_enabled(spark):
    expected_by_token = {
        "1746093600": at("10:00"),
        "1746093600.1234569999999999999999999999": at("10:00:00.123456"),
        "17460936005e-1": at("10:00:00.5"),
        "-0.0000019": at("1969-12-31 23:59:59.999999"),
        "1e-999999999": at("1970-01-01"),
        "-62135596800": at("0001-01-01"),
        "253402300799.999999": at("9999-12-31 23:59:59.999999"),
        '"2025-05-01T12:00:00+02:00"': at("10:00"),
        **dict.fromkeys(
            ["-62135596801", "1746093600000", "1e400", '"1746093600"', "[1]", "null"]
        ),
    }
    json_lines = [
        f'{{"event_id": {i}, "event_ts": {token}}}'
        for i, token in enumerate(expected_by_token)
    ]
    parsed_df = lines.parse_lines(raw_lines(spark, 1, *json_lines), epoch_times=True)
    actual_df = cleaning.cast_types(parsed_df).selectExpr("int(event_id)", "event_ts")
    assert_rows_equal(actual_df, enumerate(expected_by_token.values()))


def test_deduplication_keeps_typed_extra_fields_of_retained_line(spark):
    retained_line = '{"Tax": "1", "tax": 9, "tax": 1.5, "": true, "event_date": [1,{"a":null}],"n":null}'
    parsed_df = lines.parse_lines(
        raw_lines(spark, 1, '{"superseded": 1}', retained_line, '{"cut": 1')
    )
    assert_rows_equal(
        lines.explode_extra_fields(
            lines.silver_rows(lines.deduplicate_lines(parsed_df))
        ),
        [
            (day(1), None, "Tax", "string", "1", None, None, None),
            (day(1), None, "tax", "number", None, 1.5, None, None),
            (day(1), None, "", "boolean", None, None, True, None),
            (day(1), None, "event_date", "array", None, None, None, '[1,{"a":null}]'),
        ],
    )


def test_schema_drift_flags_new_fields_and_type_changes(spark):
    day1_df = raw_lines(
        spark, 1, '{"event_id": "a"}', '{"event_id": 1, "event_id": "b"}', "[1]"
    )
    day2_df = raw_lines(
        spark, 2, '{"event_id": 2.5, "Geo": {"x": 1}}', '{"event_id": "c"}', "{}x"
    )
    assert_rows_equal(
        lines.detect_schema_drift(day1_df.union(day2_df)),
        [
            (day(1), "event_id", "string", 2, True, day(1), False),
            (day(2), "event_id", "string", 1, True, day(1), False),
            (day(2), "event_id", "number", 1, True, day(2), True),
            (day(2), "Geo", "object", 1, False, day(2), True),
        ],
    )


def test_profile_distinguishes_missing_from_unparseable_values(spark):
    reports_df = reports(
        spark,
        report(None, "CRM", None, None),
        report("", " crm", "", "yesterday"),
        report("a", "crm", "NaN"),
        report(source=" "),
        report(source=None),
    )
    assert_rows_equal(
        profiling.profile_feed(reports_df),
        [
            (day(1), "crm", 3, 3, 1, 1, 1, 1, 1, 1, 1),
            (day(1), None, 2, 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_quarantined_event_is_lost_unless_a_valid_line_has_its_id(spark):
    malformed = [
        '{"event_id": "resent", "so',
        '{"event_id": "gone",',
        '{"event_id": "go',
        "text",
    ]
    day1_df = raw_lines(spark, 1, *malformed, "{}")
    day2_df = raw_lines(spark, 2, '{"event_id": "resent"}')
    assert_rows_equal(
        lines.find_quarantine_losses(lines.parse_lines(day1_df.union(day2_df))),
        [
            (day(1), "resent", 1, day(2), "covered"),
            (day(1), "gone", 1, None, "lost"),
            (day(1), None, 2, None, "unidentified"),
        ],
    )


def test_parse_errors_are_grouped_by_cause(spark):
    invalid_inputs = [
        ("1.200,50", "1746093600"),
        ("9,5", "01/05/2025"),
        ("$5", None),
        ("n/a", "2025-02-30"),
    ]
    reports_df = reports(
        spark,
        report(),
        *(report(value=value, time=time) for value, time in invalid_inputs),
    )
    assert_rows_equal(
        profiling.summarize_parse_errors(reports_df).drop("source_system"),
        [
            ("metric_value", "decimal comma", 2, "1.200,50"),
            ("metric_value", "currency sign", 1, "$5"),
            ("metric_value", "other", 1, "n/a"),
            ("event_ts", "epoch digits", 1, "1746093600"),
            ("event_ts", "year last", 1, "01/05/2025"),
            ("event_ts", "no such time", 1, "2025-02-30"),
        ],
    )


def test_source_aliases_map_whitespace_and_punctuation_variants_to_most_common_name(
    spark,
):
    names = ["Web_Shop", "web_shop ", "web shop", "\tweb_shop", "web_shop2", "", None]
    actual_df = profiling.find_source_aliases(
        reports(spark, *(report(source=name) for name in names))
    )
    assert_rows_equal(
        actual_df,
        [(alias, 1, day(1), "web_shop") for alias in ("web shop", "\tweb_shop")],
    )


def test_lateness_is_measured_in_utc_days(spark):
    timestamps = [
        "2025-05-04T23:00:00-03:00",
        "2025-05-04",
        "2025-05-01",
        "2025-05-01",
        "2099-01-01",
    ]
    reports_df = reports(
        spark, *(report(time=time, run=5) for time in [*timestamps, "?"])
    )
    assert_rows_equal(
        profiling.count_late_arrivals(reports_df), [(day(5), "crm", 1, 3, 1, 1, 4, 2)]
    )


def test_duplicate_audit_accounts_for_every_row(spark):
    first_run = [
        report("a"),
        report("a"),
        report("a", "erp"),
        report(None),
        report(None, "erp"),
    ]
    second_run = [report("a", run=2), report("a", "CRM ", run=2), report(None, run=2)]
    assert_rows_equal(
        profiling.duplicate_audit(reports(spark, *first_run, *second_run)),
        [(day(1), 5, 2, 1, 1, 1, 1, 0), (day(2), 3, 2, 0, 0, 1, 0, 1)],
    )
