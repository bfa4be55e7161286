"""Streaming jobs that process alert envelopes."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, current_timestamp, isnull, struct, when

from crosstally.operators import envelopes
from crosstally.operators.envelopes import RECORD_KEY
from crosstally.plans.handler import OUTPUTS, build_outputs, join_alert_outputs
from crosstally.session import write_concurrently
from crosstally.streaming.job import StateSize, StreamJob
from crosstally.streaming.tables import BatchTable
from crosstally.support.frames import cached

FIRST_DELIVERIES_SCHEMA = """
    envelope_id bigint, record_pos int, environment string, message_id string,
    received_at timestamp, source_system string, issues_count bigint, severity string
"""

_RECORDS_PER_FILE = 250_000


class AlertHandlerStream(StreamJob):
    """Runs the alert handler on incoming envelopes. It is stateless and sends no messages."""

    def __init__(
        self, spark: SparkSession, root: str, on_chat: Collection[str] = ()
    ) -> None:
        super().__init__(spark, root)
        self.on_chat = on_chat

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return envelopes.parse_envelopes(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as records_df:
            # count() populates the cache at full parallelism before coalescing to fewer files.
            num_partitions = records_df.count() // _RECORDS_PER_FILE + 1
            outputs = build_outputs(records_df.coalesce(num_partitions), self.on_chat)

            def write_output(name: str) -> None:
                self.table(name).write(outputs[name], batch_id)

            write_concurrently(batch_df.sparkSession, write_output, outputs)

    def table(self, name: str) -> BatchTable:
        """Return the named output table: ``audit``, ``points``, ``notices`` or ``rejects``."""
        return BatchTable(self.spark, f"{self.root}/{name}", OUTPUTS[name].schema)

    def read(self) -> DataFrame:
        return join_alert_outputs(
            *(self.table(name).read() for name in ("audit", "points", "notices"))
        )


class AlertDeduplicationStream(StreamJob):
    """Deduplicates alerts by message ID and environment, keeping the first delivery.

    Duplicates are dropped however late they arrive, so IDs never expire from the state. An
    aggregation is used because, unlike ``dropDuplicates``, it picks a deterministic row within a
    batch and partially aggregates bursts of the same message before the shuffle.
    """

    state = StateSize.LARGE
    arrival = "received_at"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.deliveries = BatchTable(
            spark, f"{root}/first_deliveries", FIRST_DELIVERIES_SCHEMA
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        alert_cols = ("source_system", "issues_count", "severity")
        fallback_key = when(isnull("message_id"), concat_ws("/", *RECORD_KEY))
        # In a streaming query this is the batch timestamp, which is stable across retries.
        batch_time = current_timestamp()
        return (
            envelopes.accepted(envelopes.parse_envelopes(stream_df))
            .withColumn("batch_time", batch_time)
            .groupBy("message_id", "environment", fallback_key.alias("own_key"))
            .agg(
                F.min(
                    struct("batch_time", "received_at", *RECORD_KEY, *alert_cols)
                ).alias("first"),
                F.max("batch_time").alias("last_batch_time"),
            )
            .select("*", "first.*")
            .filter("batch_time = last_batch_time")
            .select(
                *RECORD_KEY, "environment", "message_id", "received_at", *alert_cols
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliveries.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.deliveries.read()
