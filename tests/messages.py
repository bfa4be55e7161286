"""Builders for synthetic alert messages and their SNS envelopes."""

import json

from pyspark.sql import DataFrame, SparkSession

from crosstally import schemas
from tests.rows import at, table

ALERT = {
    "event": "INCONSISTENCY_DETECTED",
    "execution_date": "2025-05-01",
    "source_system": "crm",
    "issues_count": 7,
    "severity": "WARNING",
}


def message(**overrides) -> str:
    return json.dumps(ALERT | overrides)


def record(text: str, message_id: object = None) -> dict:
    return {"Sns": {"MessageId": message_id, "Message": text}}


def make_envelope(
    envelope_id: int, *records, environment="prod", time="02:00"
) -> tuple:
    return envelope_id, environment, at(time), json.dumps({"Records": records})


def make_envelopes_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, schemas.ALERT_ENVELOPES_SCHEMA, rows)
