"""Sample tables extended with edge-case rows. All malformed strings are synthetic test data.

Each added row is a copy of a sample row with some fields replaced from the short lists below, so
edge cases occur in every combination, and keys, amounts and timestamps collide often.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

from crosstally.schemas import TABLE_SCHEMAS
from tests.messages import ALERT, message, record
from tests.rows import INF, NAN, at

IDS = [
    None,
    "",
    " ",
    "hot",
    "hot",
    "HOT",
    "17",
    "\N{GRINNING FACE}",
    "\uffee",
    "x" * 300,
]
SOURCES = [
    None,
    "",
    "  ",
    "crm",
    " CRM",
    "erp",
    "Billing",
    "\terp",
    "a/b=c",
    "É",
    "all",
    "007",
]
AMOUNTS = [None, 0.0, -0.0, 5.0, 5.0, -5.0, 1e6, 1e6 + 0.5, 1e-7, 3e9, NAN, INF, -INF]
AMOUNT_TEXTS = [
    None,
    "",
    "0",
    "-0.0",
    "5",
    " 5e0 ",
    "-5",
    "1000000.5",
    "NaN",
    "-Infinity",
    "1,5",
]
TIME_TEXTS = [
    None,
    "",
    "2025-03-13",
    "2025-03-13T00:00:00Z",
    "2025-03-12T21:00:00-03:00",
    "2025-03-13 01:00:00",
    "2025-03-13T01:00:00.000001Z",
    "1969-12-31T23:59:59.5Z",
    "2025-02-30",
    "1741824000",
]
LINES = [
    *(
        "",
        " \t",
        "{}",
        "null",
        "17",
        "[{}]",
        "{}{}",
        '{"event_id": "cut',
        "{'event_id': 1}",
    ),
    '{"event_id": 17, "metric_value": "5", "event_ts": 1741824000, "more": {"event_id": "}"}}',
    ' {"event_id": true, "source_system": ["a"], "metric_value": -5, "Event_TS": null} ',
    *(
        json.dumps({"event_id": event_id, "source_system": source, "event_ts": time})
        for event_id in (None, "hot")
        for source, time in zip(SOURCES, TIME_TEXTS)
    ),
]
MESSAGES = [
    message(),
    message(
        issues_count=2**40, severity="CRITICAL", source_system='"\\é\N{GRINNING FACE}'
    ),
    message(issues_count="7", severity=None, execution_date={"b": 1, "a": [True]}),
    message(issues_count=7.0, event=None, severity="critical"),
    message(issues_count=2**63, source_system=17),
    message() + "x",
    json.dumps(message()),
    json.dumps({"event": None}),
    "",
]
RECORDS = [
    *(None, 17, [], {"Sns": None}, {"Sns": "text"}, {"Sns": {"Message": ALERT}}),
    *(
        record(text, message_id)
        for text in MESSAGES
        for message_id in (None, "same", 17)
    ),
]
ENVELOPES = [
    *(
        None,
        "",
        "[]",
        "{}",
        '{"Records": {}}',
        '{"Records": "text"}',
        '{"Records": [null',
    ),
    json.dumps({"Records": RECORDS}),
    json.dumps({"Records": RECORDS[::-2]}, indent=1),
    json.dumps({"Records": RECORDS[-9:]}) + "}",
]
AUDIT_RECORDS = [
    message(environment=None, handled_at=1, **overrides)
    for overrides in (
        {},
        {"issues_count": None},
        {"source_system": None, "severity": "CRITICAL"},
    )
]
DIMENSIONS = [
    None,
    [],
    [
        None,
        {"dim_name": None, "dim_value": "crm"},
        {"dim_name": "Severity", "dim_value": ""},
    ],
    [{"dim_name": "SourceSystem", "dim_value": value} for value in (None, "erp")],
]
TIMESTAMPS = [
    at("2025-03-01 10:00") + timedelta(seconds=n) for n in (-0.000001, 0, 300, 900, 901)
]

EDGE_CASE_VALUES = {
    "metric_events": {
        "event_id": IDS,
        "source_system": SOURCES,
        "metric_value": AMOUNT_TEXTS,
        "event_ts": TIME_TEXTS,
        "execution_date": [date(2025, 3, 13), date(2025, 3, 26)],
    },
    "raw_lines": {"line_text": LINES, "execution_date": [date(2025, 3, 26)]},
    "silver_metrics": {
        "event_id": IDS,
        "source_system": [None, "", "crm", "\terp", "a/b=c", "é", "007"],
        "metric_value": AMOUNTS,
        "event_ts": [
            None,
            at("2025-03-09 23:59:59.999999"),
            at("2025-03-10"),
            at("2025-03-13"),
        ],
    },
    "alert_envelopes": {
        "envelope_json": ENVELOPES,
        "environment": ["prod", "Prod", ""],
    },
    "handler_logs": {
        "log_text": ["", "END", "END ", "{", *MESSAGES, *AUDIT_RECORDS],
        "log_level": [None, "ERROR", "error"],
        "invocation_id": ["hot", ""],
        "logged_at": TIMESTAMPS,
    },
    "metric_points": {
        "point_value": [None, -600.0, 0.0, 250.0, 500.0, 501.0, NAN, INF],
        "dimensions": DIMENSIONS,
        "point_ts": TIMESTAMPS,
        "arrived_at": TIMESTAMPS,
    },
    "run_requests": {
        "source_arg": SOURCES[1:],
        "date_arg": ["2025-03-13", "2025-3-13", ""],
    },
    "validation_rules": {"rule_set": ["finance"]},
    "alert_subscribers": {
        "severity_filter": [None, "", "critical"],
        "webhook_url": [None, ""],
    },
    "alarm_configs": {
        "period_seconds": [0, -5, 1, 7, 86_400],
        "threshold": [-1.0, 0.0, NAN],
        "evaluation_periods": [0, 1, 2],
    },
}

# Each table's unique key column, which gets a new value in every added row.
ID_COLUMNS = {
    "raw_lines": "line_no",
    "alert_envelopes": "envelope_id",
    "handler_logs": "log_id",
    "run_requests": "request_id",
    "alert_subscribers": "subscriber_id",
    "alarm_configs": "alarm_name",
}
TABLES_ALLOWING_DUPLICATES = (
    {*TABLE_SCHEMAS}.difference(ID_COLUMNS).union(["handler_logs"])
)


def write_rough_tables(sample_dir: str, output_dir: Path, seed: int = 0) -> None:
    """Write each sample table with 50% extra edge-case rows, plus duplicates where allowed."""
    rng = random.Random(seed)
    for name in TABLE_SCHEMAS:
        sample = pyarrow.parquet.read_table(f"{sample_dir}/{name}.parquet")
        rows = sample.to_pylist()
        rows += [
            _inject_edge_cases(name, rng.choice(rows), n, rng)
            for n in range(len(rows) // 2)
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        augmented = pyarrow.Table.from_pylist(rows, sample.schema)
        pyarrow.parquet.write_table(augmented, output_dir / f"{name}.parquet")


def write_empty_tables(sample_dir: str, output_dir: Path) -> None:
    """Write an empty table with the schema of each sample table."""
    for name in TABLE_SCHEMAS:
        schema = pyarrow.parquet.read_schema(f"{sample_dir}/{name}.parquet")
        pyarrow.parquet.write_table(
            schema.empty_table(), output_dir / f"{name}.parquet"
        )


def _inject_edge_cases(
    table_name: str, row: dict, row_index: int, rng: random.Random
) -> dict:
    edge_cases = EDGE_CASE_VALUES[table_name].items()
    row = row | {
        column: rng.choice(values)
        for column, values in edge_cases
        if rng.random() < 0.7
    }
    if id_column := ID_COLUMNS.get(table_name):
        row[id_column] = type(row[id_column])(10**9 + row_index)
    if table_name == "silver_metrics":
        row["event_date"] = row["event_ts"] and row["event_ts"].date()
    return row
