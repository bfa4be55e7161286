"""Event versions that have been ingested but not yet merged into a table's base files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crosstally.sources import parquet
from crosstally.support import files
from crosstally.support.frames import create_empty_df

MAX_PENDING_BATCHES = 32


@dataclass(frozen=True)
class PendingVersionStore:
    """Stores each batch in its own directory, so ingestion cost depends only on the batch size.

    The latest version of an event takes precedence regardless of duplicates. Appends and merges
    are therefore idempotent, and recovering from a failure only requires a retry.

    Each merge starts a new ``generation=<n>`` directory. Earlier generations can then be expired.
    """

    spark: SparkSession
    root: str
    schema: str

    def add(self, df: DataFrame) -> DataFrame:
        """Write a batch of versions and return it as read back from storage."""
        batch_path = f"{self.root}/generation={self._generation()}/added-{uuid4().hex}"
        df.write.parquet(batch_path)
        return parquet.read_or_empty(self.spark, self.schema, batch_path)

    def read(self) -> DataFrame | None:
        """Return all pending versions, or ``None`` if nothing was added since the last merge."""
        if batch_paths := self._folders():
            return self.spark.read.schema(self.schema).parquet(
                *map(files.literal, batch_paths)
            )
        return None

    def outweigh(self, base_paths: Sequence[str]) -> bool:
        """Return whether a merge is due: batches reach the count limit or the base files' size."""
        batch_paths = self._folders()
        pending_bytes, base_bytes = (
            sum(files.size_in_bytes(self.spark, path) for path in paths)
            for paths in (batch_paths, base_paths)
        )
        return len(batch_paths) >= MAX_PENDING_BATCHES or pending_bytes >= base_bytes

    def fold(self, latest_df: DataFrame, write_fn: Callable[[DataFrame], None]) -> None:
        """Rewrite the base files with ``latest_df`` using ``write_fn``, then start a new generation.

        The rows stay pending until the rewrite succeeds, so a failed commit loses no data.
        """
        write_fn(self.add(latest_df))
        next_generation_path = f"{self.root}/generation={self._generation() + 1}"
        create_empty_df(self.spark, self.schema).write.parquet(
            f"{next_generation_path}/begun"
        )

    def _generation(self) -> int:
        paths = files.find(self.spark, self.root, "generation=*")
        return max((int(path.rpartition("=")[2]) for path in paths), default=0)

    def _folders(self) -> list[str]:
        return files.find(
            self.spark, self.root, f"generation={self._generation()}/added-*"
        )
