"""Merge-on-read tables that keep the latest version of each event.

New versions are appended as pending, so the cost of an upsert scales with the incoming data. They
are merged with the stored rows on read and periodically compacted into them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, trunc, unix_date
from pyspark.sql.types import StructType

from crosstally.functions.fields import empty_as_null
from crosstally.operators.cleaning import keep_latest
from crosstally.schemas import LINE_DETAILS_SCHEMA, SILVER_SCHEMA
from crosstally.session import temporary_settings
from crosstally.sources import parquet
from crosstally.sources.pending import PendingVersionStore
from crosstally.sources.silver import RunPartitionedStore
from crosstally.support import files
from crosstally.support.frames import collect_distinct_dates, join_null_safe
from crosstally.support.scratch import workspace
from crosstally.support.sizing import broadcast_if_small

_ROW_SCHEMA = f"{SILVER_SCHEMA}, execution_date date, {LINE_DETAILS_SCHEMA}"
_PARTITIONED_ROW_SCHEMA = f"{_ROW_SCHEMA}, home_week date"
_EVENT_RUN_KEYS = ("event_id", "execution_date")

# Each task writes millions of rows to a few week partitions. One open writer per week avoids a sort.
_CONCURRENT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class RunUpsertStore:
    """Adds upserts to a silver store, keeping one row per run and event as the cleaning step does."""

    store: RunPartitionedStore

    @property
    def pending(self) -> PendingVersionStore:
        """The rows not yet compacted into the underlying store."""
        return PendingVersionStore(
            self.store.spark, f"{self.store.root}/_pending", _ROW_SCHEMA
        )

    def add(self, df: DataFrame) -> None:
        """Upsert silver rows, compacting only once pending data roughly doubles the affected days."""
        self.pending.add(df.to(StructType.fromDDL(_ROW_SCHEMA)))
        if self.pending.outweigh(
            self.store.run_folders(collect_distinct_dates(self.pending.read()))
        ):
            self.fold()

    def fold(self) -> None:
        """Compact all pending rows into the underlying store by rewriting the affected days."""
        if (pending_df := self.pending.read()) is not None:
            days = collect_distinct_dates(pending_df)
            latest_df = _get_latest_per_run(
                self.store.read_runs(days).unionByName(pending_df)
            )
            self.pending.fold(latest_df, lambda df: self.store.replace_runs(df, days))

    def read(self) -> DataFrame:
        """Return the current rows for all days, including pending upserts."""
        return _merge_pending(
            self.store.read(), self.pending.read(), _EVENT_RUN_KEYS, _get_latest_per_run
        )


@dataclass(frozen=True)
class MergedSilver:
    """One row per event across all runs, in ``<root>/events``; null-id rows are stored separately.

    An event stays in the week partition it was first written to, its ``home_week``. A version with
    a different source or date therefore replaces the old one in place, and compaction rewrites
    only the partitions with inserted or updated events, which are mostly recent ones.
    """

    spark: SparkSession
    root: str

    @property
    def pending(self) -> PendingVersionStore:
        """The versions merged since the last compaction."""
        return PendingVersionStore(
            self.spark, f"{self.root}/pending", _PARTITIONED_ROW_SCHEMA
        )

    def start(self, history_df: DataFrame) -> None:
        """Initialize the empty table from existing silver rows. Later runs take precedence on ties."""
        if not self.read().filter("execution_date IS NOT NULL").isEmpty():
            raise ValueError(f"runs have already been merged into {self.root}")
        self._store(
            self._identified(history_df).withColumn(
                "home_week", _derive_partition_week()
            )
        )

    def merge(self, cleaned_df: DataFrame) -> None:
        """Upsert rows by event id. Merges are idempotent and order-independent.

        The later run wins timestamp ties. Stored rows are read only when compaction is due.
        """
        self.pending.add(self._identified(cleaned_df))
        if self.pending.outweigh(
            files.filter_existing_paths(self.spark, [f"{self.root}/events"])
        ):
            self.fold()

    def fold(self) -> None:
        """Compact pending versions into the table, keeping only the latest version of each event."""
        if (pending_df := self.pending.read()) is None:
            return
        stored_df = self._events()
        is_pending = col("is_pending")
        with workspace(self.spark, "fold") as materialize:
            matched_df = materialize(
                stored_df.join(
                    _build_lookup(pending_df, "event_id"), "event_id", "semi"
                )
            )
            week_lookup_df = _build_lookup(
                matched_df, "event_id", col("home_week").alias("stored_week")
            )
            week = coalesce("stored_week", "home_week", _derive_partition_week())
            incoming_df = pending_df.join(
                week_lookup_df, "event_id", "left"
            ).withColumn("home_week", week)
            versions = matched_df.withColumn("is_pending", lit(False)).unionByName(
                incoming_df.drop("stored_week").withColumn("is_pending", lit(True))
            )
            # Remaining ties are broken in column order, so an identical stored version is kept.
            changed_df = materialize(
                _newest(versions.select(is_pending, *stored_df.columns)).filter(
                    is_pending
                )
            )
            affected_df = stored_df.filter(
                col("home_week").isin(collect_distinct_dates(changed_df, "home_week"))
            )
            unchanged_df = affected_df.join(
                _build_lookup(changed_df, "event_id"), "event_id", "anti"
            )
            self.pending.fold(
                unchanged_df.unionByName(changed_df.drop(is_pending)), self._store
            )

    def read(self) -> DataFrame:
        """Return the latest row for each event id."""
        current_df = _merge_pending(
            self._events(), self.pending.read(), ["event_id"], _newest
        )
        return current_df.drop("home_week")

    def read_without_id(self) -> DataFrame:
        """Return the rows that could not be merged because their event id is null."""
        return parquet.read_or_empty(self.spark, _ROW_SCHEMA, f"{self.root}/without_id")

    def _events(self) -> DataFrame:
        return parquet.read_or_empty(
            self.spark, _PARTITIONED_ROW_SCHEMA, f"{self.root}/events"
        )

    def _identified(self, df: DataFrame) -> DataFrame:
        """Write null-id rows to ``without_id`` and return the latest remaining row per event id."""
        typed_df = df.to(StructType.fromDDL(_ROW_SCHEMA))
        versions = typed_df.withColumn("source_system", empty_as_null("source_system"))
        self._store(versions.filter("event_id IS NULL"), "without_id", "execution_date")
        return _newest(versions.filter("event_id IS NOT NULL"))

    def _store(
        self, df: DataFrame, table: str = "events", partition_column: str = "home_week"
    ) -> None:
        rebalanced_df = parquet.rebalance_by_partition(df, [partition_column])
        with temporary_settings(df.sparkSession, _CONCURRENT_WRITE_CONF):
            parquet.overwrite_partitions(
                rebalanced_df, f"{self.root}/{table}", [partition_column]
            )


def _merge_pending(
    stored_df: DataFrame,
    pending_df: DataFrame | None,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge pending and stored rows, deduplicating only the keys that have a pending version."""
    if pending_df is None:
        return stored_df
    pending_keys_df = _build_lookup(pending_df, *keys)
    matched_df, unmatched_df = (
        join_null_safe(stored_df, pending_keys_df, keys, how)
        for how in ("semi", "anti")
    )
    return unmatched_df.unionByName(deduplicate(matched_df.unionByName(pending_df)))


def _build_lookup(versions: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns for a join: broadcast if their measured size is small, otherwise sort-merge."""
    return broadcast_if_small(versions.select(*columns), else_merge=True)


def _get_latest_per_run(versions: DataFrame) -> DataFrame:
    source_name = coalesce("raw_source", "source_system")
    latest_df = keep_latest(
        versions, _EVENT_RUN_KEYS, tie_breaks=[source_name.isNull(), source_name]
    )
    return latest_df.withColumn("source_system", empty_as_null("source_system"))


def _newest(versions: DataFrame) -> DataFrame:
    later_run_first = [isnull("execution_date"), -unix_date("execution_date")]
    return keep_latest(versions, ["event_id"], tie_breaks=later_run_first)


def _derive_partition_week() -> Column:
    return trunc(coalesce("event_date", "execution_date", "processed_at"), "week")
