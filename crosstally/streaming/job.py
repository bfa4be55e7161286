"""Base class and state store settings for streaming jobs."""

from abc import ABC, abstractmethod
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crosstally.session import (
    SHUFFLE_PARTITIONS,
    configure,
    get_unset_defaults,
    temporary_settings,
)

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each state partition writes a file per batch, which is wasteful for only a few thousand keys.
_SMALL_STATE_PARTITIONS = 16


class StateSize(Enum):
    """Expected size of the state that Spark keeps between micro-batches."""

    NONE = "nothing"
    SMALL = "a key per system and day, or per period"
    LARGE = "a key per event or message, too many for the executors' heap"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    Restarting with the same ``root`` resumes from the checkpoint. Spark may then replay the last
    batch, so :meth:`store` keys its output paths by batch ID to stay idempotent.
    """

    # Stateful jobs are aggregations in update mode, so each batch contains only the changed rows.
    state = StateSize.NONE

    # Name of the arrival time column, if the job requires batches in arrival order.
    arrival: str | None = None

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root

    @abstractmethod
    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformation to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of :meth:`plan`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def finish(self) -> None:
        """Flush any results still waiting for more input after the stream has ended."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` by default."""
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode(
                "append" if self.state is StateSize.NONE else "update"
            )
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self.store)
        )
        with temporary_settings(self.spark, self._state_settings()):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> None:
        """Process all available input and stop, or keep running if ``trigger_interval`` is set."""
        query = self.start(stream_df, trigger_interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _state_settings(self) -> dict[str, str]:
        if self.state is StateSize.SMALL:
            num_partitions = min(
                int(self.spark.conf.get(SHUFFLE_PARTITIONS)), _SMALL_STATE_PARTITIONS
            )
            return {SHUFFLE_PARTITIONS: str(num_partitions)}
        return (
            get_unset_defaults(self.spark, _ROCKSDB_STATE_CONFIG)
            if self.state is StateSize.LARGE
            else {}
        )
