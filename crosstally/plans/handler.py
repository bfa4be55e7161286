"""The alert handler: process envelopes into audit records, metric points, notices and rejects."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from crosstally.operators import envelopes, reactions
from crosstally.schemas import METRIC_POINTS_SCHEMA
from crosstally.session import write_concurrently
from crosstally.sources.append_once import AppendOnceTable, rebalance_by_day
from crosstally.support.scratch import materialize


class Output(NamedTuple):
    """The schema and time column of one of the handler's output tables."""

    schema: str
    time_column: str


_RECORD_KEY_SCHEMA = "envelope_id bigint, record_pos int"
OUTPUTS = {
    "audit": Output(
        f"""{_RECORD_KEY_SCHEMA}, event string, execution_date string, source_system string,
        issues_count bigint, severity string, environment string, handled_at timestamp""",
        "handled_at",
    ),
    "points": Output(f"{_RECORD_KEY_SCHEMA}, {METRIC_POINTS_SCHEMA}", "point_ts"),
    "notices": Output(
        f"""{_RECORD_KEY_SCHEMA}, environment string, received_at timestamp, marker string, color string,
        title string, summary string, field_values array<string>, epoch_seconds bigint,
        payload string, channel string""",
        "received_at",
    ),
    "rejects": Output(
        f"{_RECORD_KEY_SCHEMA}, environment string, received_at timestamp, reason string, message string",
        "received_at",
    ),
}


def build_outputs(
    records: DataFrame, chat_environments: Collection[str]
) -> dict[str, DataFrame]:
    """Build the rows to append to each output table from the parsed records."""
    alerts = envelopes.accepted(records)
    notices = reactions.with_chat_payloads(reactions.notices(alerts))
    return {
        "audit": reactions.build_audit_records(alerts),
        "points": reactions.metric_points(alerts),
        "notices": reactions.with_channels(notices, chat_environments),
        "rejects": envelopes.rejected(records),
    }


def join_alert_outputs(
    audit: DataFrame, points: DataFrame, notices: DataFrame
) -> DataFrame:
    """Left join stored audit records to their metric point values and chat payload colors."""
    join_keys = list(envelopes.RECORD_KEY)
    color = get_json_object("payload", "$.attachments[0].color").alias("color")
    values_df = points.select(*join_keys, "point_value")
    colors_df = notices.select(*join_keys, color)
    return audit.join(values_df, join_keys, "left").join(colors_df, join_keys, "left")


@dataclass(frozen=True)
class AlertHandler:
    """Writes the output tables under ``root``. It does not send notices itself.

    ``on_chat`` lists the environments that have a chat webhook. The webhook URLs are secrets,
    needed only by the service that sends the notices.
    """

    spark: SparkSession
    root: str
    on_chat: Collection[str] = ()

    def handle(self, envelopes_df: DataFrame) -> DataFrame:
        """Write the output tables and return the processed records and errors per envelope.

        An invalid record does not block the others. Reprocessing an envelope is idempotent: it
        appends only the rows that an interrupted attempt did not write.
        """
        records = materialize(
            rebalance_by_day(envelopes.parse_envelopes(envelopes_df), "received_at"),
            "records",
        )
        outputs = build_outputs(records, self.on_chat)

        def write_output(name: str) -> None:
            self.table(name).append(outputs[name], gathered=True)

        write_concurrently(self.spark, write_output, outputs)
        return envelopes.summarize_outcomes(envelopes_df, records)

    def table(self, name: str) -> AppendOnceTable:
        """Return an output table by name: ``audit``, ``points``, ``notices`` or ``rejects``."""
        schema, time_column = OUTPUTS[name]
        path = f"{self.root}/{name}"
        return AppendOnceTable(
            self.spark, path, schema, envelopes.RECORD_KEY, time_column
        )
