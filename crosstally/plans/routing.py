"""Fan out alerts to their subscribers."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import alerts, envelopes
from crosstally.sources.append_once import AppendOnceTable, rebalance_by_day
from crosstally.support.scratch import materialize

DELIVERY_SCHEMA = """
    envelope_id bigint, record_pos int, subscriber_id bigint, severity string, endpoint string,
    channel string, received_at timestamp
"""


def get_delivery_table(spark: SparkSession, path: str) -> AppendOnceTable:
    """Return the table of alert deliveries. A separate service sends them."""
    keys = [*envelopes.RECORD_KEY, "subscriber_id"]
    return AppendOnceTable(spark, path, DELIVERY_SCHEMA, keys, "received_at")


def store_deliveries(
    envelopes_df: DataFrame, subscribers_df: DataFrame, path: str
) -> None:
    """Append one delivery per alert and matching subscriber, skipping existing deliveries."""
    accepted_df = envelopes.accepted(envelopes.parse_envelopes(envelopes_df))
    alerts_df = accepted_df.select(
        *envelopes.RECORD_KEY, "environment", "severity", "received_at"
    )
    # Rebalance the alerts before the subscriber join multiplies the row count.
    rebalanced_df = materialize(rebalance_by_day(alerts_df, "received_at"), "alerts")
    deliveries_df = alerts.route(rebalanced_df, subscribers_df, keep=["received_at"])
    get_delivery_table(envelopes_df.sparkSession, path).append(
        deliveries_df, gathered=True
    )
