"""Exactly-once Parquet sinks for streaming jobs, with one partition per batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from crosstally.sources import parquet
from crosstally.support import files


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with idempotent writes: a replayed batch overwrites its own partition.

    Batches are stored under ``span=<n>/batch_id=<id>``, in groups of ``span``. If ``compacts`` is
    set, each completed span is compacted into a few files. Readers then use those files without
    listing the span's batch partitions, which can be expired.
    """

    spark: SparkSession
    root: str
    schema: str
    span: int = 100
    compacts: bool = True

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch and mark it as committed."""
        if self.compacts and batch_id > 0 and batch_id % self.span == 0:
            previous_span = batch_id // self.span - 1
            span_df = self.read_batches(self._batch_ids_in(previous_span)).drop(
                "batch_id"
            )
            parquet.overwrite_folder(
                span_df.hint("rebalance"), self._compacted(previous_span)
            )
        parquet.overwrite_folder(df, self._folder(batch_id))

    def latest_batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of the committed batches in the latest span that has any.

        If ``before`` is given, only batches with a lower ID are considered.
        """
        for span in reversed(self._numbers("span=*")):
            if batch_ids := [
                n for n in self._batch_ids_in(span) if before is None or n < before
            ]:
                return batch_ids
        return []

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        schema = f"{self.schema}, span bigint, batch_id bigint"
        return parquet.read_partitions(self.spark, schema, self.root, paths).drop(
            "span"
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        compacted_spans = self._numbers("compacted=*/_SUCCESS")
        uncompacted_spans = sorted({*self._numbers("span=*")} - {*compacted_spans})
        uncompacted_df = self.read_batches(
            [n for span in uncompacted_spans for n in self._batch_ids_in(span)]
        )
        paths = [self._compacted(span) for span in compacted_spans]
        compacted_df = parquet.read_partitions(
            self.spark, self.schema, self.root, paths
        )
        return compacted_df.drop("compacted").unionByName(
            uncompacted_df.drop("batch_id")
        )

    def _batch_ids_in(self, span: int) -> list[int]:
        return self._numbers(f"span={span}/batch_id=*/_SUCCESS")

    def _numbers(self, pattern: str) -> list[int]:
        paths = files.find(self.spark, self.root, pattern)
        return sorted(
            int(path.removesuffix("/_SUCCESS").rpartition("=")[2]) for path in paths
        )

    def _compacted(self, span: int) -> str:
        return f"{self.root}/compacted={span}"

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/span={batch_id // self.span}/batch_id={batch_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports streaming upserts and deletes by key.

    A batch writes only its changes, so its cost does not grow with the table. Every
    ``snapshot_every``-th batch writes a full snapshot instead. Readers start from the latest
    snapshot, so earlier partitions can be expired.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 100

    def update(
        self, changes: DataFrame, batch_id: int, withdrawn: Column | None = None
    ) -> None:
        """Upsert a batch of changes (one row per key), deleting keys that match ``withdrawn``."""
        df = changes.withColumn(
            "withdrawn", lit(False) if withdrawn is None else withdrawn
        )
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            changelog = self._history(before=batch_id)
            changelog = changelog.unionByName(df.withColumn("batch_id", lit(batch_id)))
            df = self._newest(changelog).withColumn("withdrawn", lit(False))
        self._batches().write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._newest(self._history(before))

    def _history(self, before: int | None) -> DataFrame:
        return self._batches().read_batches(self._batches().latest_batch_ids(before))

    def _newest(self, changelog: DataFrame) -> DataFrame:
        columns = changelog.drop("batch_id", "withdrawn").columns
        values = struct(
            "withdrawn", *(name for name in columns if name not in self.keys)
        )
        return (
            changelog.groupBy(*self.keys)
            .agg(max_by(values, "batch_id").alias("newest"))
            .select(*self.keys, "newest.*")
            .filter("NOT withdrawn")
            .select(*columns)
        )

    def _batches(self) -> BatchTable:
        schema = f"{self.schema}, withdrawn boolean"
        return BatchTable(
            self.spark, self.root, schema, self.snapshot_every, compacts=False
        )
