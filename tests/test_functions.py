"""Tests for string casting, rounding, time periods and strict JSON parsing."""

from datetime import datetime

from pyspark.sql.functions import parse_json

from crosstally.functions import periods, strict_json
from crosstally.functions.clock import timestamp_or_now
from crosstally.functions.fields import normal_source, to_amount, to_instant
from crosstally.functions.numbers import is_finite, round_reported
from tests.compare import assert_rows_equal
from tests.rows import INF, NAN, at, apply_column_function


def assert_function_outputs(spark, data_type, function, cases: dict):
    actual = apply_column_function(spark, data_type, function, list(cases))
    assert_rows_equal(
        zip(map(repr, cases), actual), zip(map(repr, cases), cases.values())
    )


def test_to_amount_parses_decimal_and_scientific_notation(spark):
    valid = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "\t7\n": 7.0,
        "+.5": 0.5,
        "1E3": 1e3,
        "2.": 2.0,
    }
    non_finite = {"NaN": NAN, "Infinity": INF, "-Infinity": -INF, "1e999": INF}
    invalid = dict.fromkeys(
        [None, "", "12,50", "n/a", "1d", "0x1p3", "inf", "1e", "1 000"]
    )
    invalid |= dict.fromkeys(["-", ".", "1.2.3", "--1", "1-2", "e5", "+NaN"])
    assert_function_outputs(spark, "string", to_amount, valid | non_finite | invalid)


def test_to_instant_parses_iso_timestamps_and_defaults_to_utc(spark):
    valid = {
        "2025-05-01T10:00:00Z": at("10:00"),
        " 2025-05-01 10:00:00.123456\t": at("10:00:00.123456"),
        "2025-05-01T23:30:00-03:00": at("2025-05-02 02:30"),
        "2025-05-01T10:00+05:30": at("04:30"),
        "2025-05-01T10:00:00+0100": at("09:00"),
        "2025-05-01": at("00:00"),
        "1969-12-31T23:59:59.5Z": at("1969-12-31 23:59:59.5"),
    }
    invalid = [
        None,
        "",
        "1746093600",
        "2025",
        "2025-02-30",
        "10:00",
        "01/05/2025",
        "now",
    ]
    assert_function_outputs(spark, "string", to_instant, valid | dict.fromkeys(invalid))


def test_source_normalization_lowercases_and_trims_only_spaces(spark):
    cases = {
        " CRM ": "crm",
        "EXPEDIÇÃO": "expedição",
        "\tErp": "\terp",
        "\xa0a": "\xa0a",
        " ": "",
    }
    assert_function_outputs(spark, "string", normal_source, cases | {None: None})


def test_rounding_is_half_away_from_zero_after_removing_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        1.00499999: 1.01,
        1.004999: 1.0,
        1e300: 1e300,
        INF: INF,
    }
    assert_function_outputs(
        spark, "double", round_reported, cases | {NAN: NAN, None: None}
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    cases = {0.0: True, -1e308: True, INF: False, -INF: False, NAN: False, None: None}
    assert_function_outputs(spark, "double", is_finite, cases)


def test_period_start_is_inclusive_even_before_epoch(spark):
    cases = {
        at("10:04:59.999999"): at("10:00"),
        at("10:05"): at("10:05"),
        at("1969-12-31 23:59:59.5"): at("1969-12-31 23:55"),
    }

    def floor_to_period(timestamp):
        return periods.period_start(periods.period_index(timestamp, 300), 300)

    assert_function_outputs(spark, "timestamp", floor_to_period, cases)


def test_is_object_accepts_only_a_single_well_formed_json_object(spark):
    # The malformed strings are synthetic test data.
    objects = [
        "{}",
        ' {"a": 1} \r',
        '{"a": "}"}',
        '{"a": {"b": [1]}}',
        '{"a": 1, "a": 2}',
    ]
    malformed = [
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"b": tru}',
    ]
    trailing = [
        '{"a": 1}{"a": 2}',
        '{"a": 1} x',
        '{"a": 1}, 2',
        '{"a": 1}}',
        '{"a": 1}]',
    ]
    non_objects = [None, "", "17", "null", '"{}"', "[]", '[{"a": 1}]']

    def is_object(text):
        return strict_json.is_object(text, strict_json.parse_object(text, "a string"))

    cases = dict.fromkeys(objects, True) | dict.fromkeys(
        malformed + trailing + non_objects, False
    )
    assert_function_outputs(spark, "string", is_object, cases)


def test_integer_or_null_accepts_only_64_bit_json_integers(spark):
    integers = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(['"7"', "7.0", "7e0", "true", "null", "[7]", str(2**63)])

    def parse_integer(text):
        return strict_json.integer_or_null(parse_json(text))

    assert_function_outputs(spark, "string", parse_integer, integers | invalid)


def test_naive_datetime_is_treated_as_utc(spark):
    assert_rows_equal(
        spark.range(1).select(timestamp_or_now(datetime(2025, 5, 1, 2))),
        [(at("02:00"),)],
    )
