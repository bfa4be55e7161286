"""Tests for alert creation, parsing, routing and handling. Messages and addresses are synthetic."""

import json

from pyspark.sql.functions import lit

from crosstally import schemas
from crosstally.operators import alerts, envelopes, handler_logs, reactions
from crosstally.plans.handler import AlertHandler
from tests.compare import assert_rows_equal, to_tuples
from tests.messages import ALERT, make_envelope, make_envelopes_df, message, record
from tests.rows import at, day, table


def parsed(spark, *records):
    return envelopes.parse_envelopes(
        make_envelopes_df(spark, make_envelope(1, *records))
    )


def test_alert_requires_an_issue_and_is_critical_above_100(spark):
    counts = [(day(1), 0), (day(2), 1), (day(3), 100), (day(4), 101)]
    runs_df = table(spark, "execution_date date, issues_count bigint", counts)
    assert_rows_equal(
        alerts.build_alerts(runs_df).select(
            "execution_date", "source_system", "severity"
        ),
        [
            ("2025-05-02", "all", "WARNING"),
            ("2025-05-03", "all", "WARNING"),
            ("2025-05-04", "all", "CRITICAL"),
        ],
    )


def test_published_message_round_trips_through_envelope(spark):
    runs_df = table(
        spark, "execution_date date, issues_count bigint", [(day(1), 2**40)]
    )
    outgoing_df = alerts.with_messages(alerts.build_alerts(runs_df, 'say "é"\\'))
    ((*alert, subject, body),) = to_tuples(outgoing_df)
    assert json.loads(body) == dict(zip(schemas.ALERT_FIELDS, alert))
    assert str(2**40) in subject and "2025-05-01" in subject

    with_metadata_df = outgoing_df.withColumns(
        {"run_id": lit(1), "started_at": lit(at("02:00"))}
    )
    received_df = envelopes.parse_envelopes(
        envelopes.wrap_messages(with_metadata_df, "prod")
    )
    assert_rows_equal(
        envelopes.accepted(received_df).select(*schemas.ALERT_FIELDS), [alert]
    )


def test_alerts_by_source_report_most_frequent_rule_with_ties_to_lowest_id(spark):
    issues = [(day(1), None, "B"), (day(1), "", "A"), *[(day(1), "crm", "B")] * 101]
    issues_df = table(
        spark, "execution_date date, source_system string, rule_id string", issues
    )
    assert_rows_equal(
        alerts.alerts_by_source(issues_df),
        [(day(1), None, 2, "WARNING", "A"), (day(1), "crm", 101, "CRITICAL", "B")],
    )


def test_each_record_gets_its_own_outcome(spark):
    incomplete_alert = {
        key: value for key, value in ALERT.items() if key not in ("event", "severity")
    }
    cases = [
        (None, "no_message", None),
        ({"Sns": None}, "no_message", None),
        ({"sns": {"Message": message()}}, "no_message", None),
        ({"Sns": {"Message": ALERT}}, "no_message", None),
        ("text", "no_message", None),
        (record(""), "not_object", None),
        (record(message()[:-1]), "not_object", None),
        (record(message() + "{}"), "not_object", None),
        (record(str(ALERT)), "not_object", None),
        (record(json.dumps(message())), "not_object", None),
        (record(f"[{message()}]"), "not_object", None),
        (
            record(json.dumps(incomplete_alert | {"Event": "x"})),
            "missing_keys",
            "event,severity",
        ),
        (record(json.dumps(ALERT, indent=2)), "accepted", None),
        (record(json.dumps(dict.fromkeys([*ALERT, "extra"]))), "accepted", None),
    ]
    parsed_df = parsed(spark, *(case[0] for case in cases))
    expected = [(position, *case[1:]) for position, case in enumerate(cases)]
    assert_rows_equal(
        parsed_df.select("record_pos", "outcome", "missing_keys"), expected
    )
    assert envelopes.rejected(parsed_df).count() == 12


def test_type_mismatches_are_coerced_to_json_text_or_null_count(spark):
    messages = [
        message(issues_count="7", source_system={"b": [1, 2.5], "a": None}, severity=3),
        message(issues_count=7.0, source_system=None, severity=False),
        message(issues_count=2**63, source_system="\N{SNOWMAN}\n", severity=""),
        message(issues_count=-(2**63), source_system="null", severity=["x"]),
    ]
    parsed_df = parsed(spark, *map(record, messages))
    assert_rows_equal(
        parsed_df.select("issues_count", "source_system", "severity"),
        [
            (None, '{"b":[1,2.5],"a":null}', "3"),
            (None, None, "false"),
            (None, "\N{SNOWMAN}\n", ""),
            (-(2**63), "null", '["x"]'),
        ],
    )


def test_envelope_without_records_array_yields_no_records(spark):
    valid_json = make_envelope(0, record(message()))[-1]
    payloads = [
        None,
        "",
        "{}",
        '{"Records": null}',
        '{"Records": "[1]"}',
        '{"Records": {"Sns": 1}}',
    ]
    payloads += [
        valid_json[:-1],
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace("Records", "records"),
    ]
    envelopes_df = make_envelopes_df(
        spark,
        *((n, "prod", at("02:00"), payload) for n, payload in enumerate(payloads)),
    )
    outcomes_df = envelopes.summarize_outcomes(
        envelopes_df, envelopes.parse_envelopes(envelopes_df)
    )
    assert_rows_equal(
        outcomes_df, [(envelope_id, 0, 0) for envelope_id in range(len(payloads))]
    )


def test_routing_honours_environment_filter_and_webhook(spark):
    subscribers = [
        (1, "prod", "email", "ops@example.com", None, None),
        (2, "prod", "handler", "chat-bot", "CRITICAL", "https://chat.example.com/hook"),
        (3, "prod", "handler", "logger", "critical", ""),
        (4, "dev", "email", "dev@example.com", None, None),
    ]
    records = [
        record(message(severity=severity))
        for severity in ("CRITICAL", "critical", None)
    ]
    accepted_df = envelopes.accepted(parsed(spark, *records))
    deliveries_df = alerts.route(
        accepted_df, table(spark, schemas.ALERT_SUBSCRIBERS_SCHEMA, subscribers)
    )
    assert_rows_equal(
        deliveries_df.select("record_pos", "subscriber_id", "channel"),
        [
            (0, 1, "email"),
            (1, 1, "email"),
            (2, 1, "email"),
            (0, 2, "chat"),
            (1, 3, "log"),
        ],
    )


def test_chat_payload_round_trips_as_json_and_renders_nulls(spark):
    source = 'a "quoted" \\ \N{SNOWMAN} 100%s'
    messages = [
        message(source_system=source, severity="CRITICAL"),
        message(severity=None),
    ]
    notices_df = reactions.notices(parsed(spark, *map(record, messages)))
    payloads = sorted(
        to_tuples(
            reactions.with_chat_payloads(notices_df).select("record_pos", "payload")
        )
    )
    (critical,), (null_severity,) = (
        json.loads(payload)["attachments"] for _, payload in payloads
    )

    values = [source, "2025-05-01", "7", "CRITICAL", "prod"]
    assert [(field["value"], field["short"]) for field in critical["fields"]] == [
        (value, True) for value in values
    ]
    assert all(value in critical["text"] for value in values[:3])
    assert (critical["color"], critical["title"][0]) == (
        "#FF0000",
        "\N{LARGE RED CIRCLE}",
    )
    assert critical["ts"] == at("02:00").timestamp()
    assert (null_severity["color"], null_severity["title"][0]) == (
        "#FFA500",
        "\N{LARGE YELLOW CIRCLE}",
    )
    assert null_severity["title"].endswith("None")


def test_reprocessing_envelope_writes_only_missing_rows(spark, tmp_path):
    first_df = make_envelopes_df(
        spark, make_envelope(1, record(message()), None, record(message()))
    )
    second_df = make_envelopes_df(
        spark, make_envelope(2, record(message()), environment="dev")
    )
    handler = AlertHandler(spark, str(tmp_path), on_chat=["prod"])
    # Simulate an earlier attempt that failed after writing its first table.
    audit_df = reactions.build_audit_records(
        envelopes.accepted(envelopes.parse_envelopes(first_df))
    )
    handler.table("audit").append(audit_df)

    assert_rows_equal(handler.handle(first_df), [(1, 2, 1)])
    assert_rows_equal(handler.handle(first_df.union(second_df)), [(1, 2, 1), (2, 1, 0)])
    for name in ("audit", "points"):
        stored_df = handler.table(name).read().select(*envelopes.RECORD_KEY)
        assert_rows_equal(stored_df, [(1, 0), (1, 2), (2, 0)])
    assert_rows_equal(
        handler.table("notices").read().select("channel"), zip(["chat", "chat", "log"])
    )
    assert_rows_equal(
        handler.table("rejects").read().select("record_pos", "reason"),
        [(1, "no_message")],
    )


def test_log_reports_deduplicate_redelivered_lines(spark):
    def make_audit_message(count, severity):
        return message(
            issues_count=count, severity=severity, environment="x", handled_at=None
        )

    lines = [
        (
            1,
            at("23:59:59.9996"),
            "prod",
            "call-1",
            "INFO",
            make_audit_message(500, "CRITICAL"),
        ),
        (2, at("2025-05-02 00:00:01"), "prod", "call-1", "ERROR", "failed {badly}"),
        (
            3,
            at("2025-05-02 03:00"),
            "prod",
            "call-2",
            "INFO",
            make_audit_message(9, "WARNING"),
        ),
        (
            4,
            at("2025-05-02 03:00"),
            "prod",
            "call-2",
            "INFO",
            make_audit_message("many", "WARNING"),
        ),
        (5, at("2025-05-02 03:00"), "prod", "call-2", "INFO", message()),
        (6, at("2025-05-02 03:00"), "prod", "call-2", None, "END"),
    ]
    logs_df = table(spark, schemas.HANDLER_LOGS_SCHEMA, lines * 2)
    assert_rows_equal(
        handler_logs.alert_history(logs_df),
        [("prod", "2025-05-01", "crm", 3, 1, lines[0][1], lines[3][1], 500, None)],
    )
    assert_rows_equal(
        handler_logs.error_report(logs_df),
        [("prod", day(1), 1, 1, 1, 1, 1000), ("prod", day(2), 1, 0, 0, 0, 0)],
    )
