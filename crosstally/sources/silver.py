"""Silver layer: cleaned rows as Snappy Parquet, partitioned by source system, then event date."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from crosstally.runs import Run, get_run_source
from crosstally.schemas import (
    ALL_SOURCES,
    LINE_DETAILS_SCHEMA,
    SILVER_SCHEMA,
    SILVER_PARTITION_COLUMNS,
)
from crosstally.sources import parquet
from crosstally.sources.compaction import Compactor
from crosstally.support import files

# Directory names are limited to 255 bytes, and escaping can triple a source name's length. Longer
# names are hashed for the partition value, and the original is kept in the ``long_source`` column.
_MAX_UNHASHED_SOURCE_LENGTH = 80
_HASH_PREFIX = "SHA256-"


@dataclass(frozen=True)
class BaseSilverStore(ABC):
    """Base class for the two silver partition layouts."""

    spark: SparkSession
    root: str

    schema: ClassVar[str] = (
        f"{SILVER_SCHEMA}, {LINE_DETAILS_SCHEMA}, long_source string"
    )
    partition_by: ClassVar[tuple[str, ...]] = SILVER_PARTITION_COLUMNS

    @abstractmethod
    def replace(
        self, df: DataFrame, runs: Sequence[Run], *, any_spelling: bool
    ) -> None:
        """Overwrite the previous output of ``runs``, which must have distinct dates."""

    def replace_runs(
        self, df: DataFrame, days: Sequence[date], source: str = ALL_SOURCES
    ) -> None:
        """Overwrite the given dates for all sources, or for every spelling of one source."""
        self.replace(df, [Run(day, source) for day in days], any_spelling=True)

    def read(self) -> DataFrame:
        """Read all rows. An empty source name is read back as null."""
        return self._read(files.filter_existing_paths(self.spark, [self.root]))

    def read_day(self, day: date) -> DataFrame:
        """Read one event date without listing the partitions of other dates."""
        parent_globs = [f"{name}=*" for name in self.partition_by[:-1]]
        pattern = "/".join([*parent_globs, f"event_date={day.isoformat()}"])
        df = self._read(files.find(self.spark, self.root, pattern))
        return df.filter(col("event_date") == day)

    def restored(self, stored_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Restore the original source names and select the table columns plus ``extra_cols``."""
        decoded_df = stored_df.withColumn(
            "source_system", coalesce("long_source", "source_system")
        )
        return decoded_df.select(
            *StructType.fromDDL(self.schema).names, *extra_cols
        ).drop("long_source")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.restored(
            parquet.read_partitions(self.spark, self.schema, self.root, paths)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        source = col("source_system")
        is_too_long = octet_length(source) > _MAX_UNHASHED_SOURCE_LENGTH
        needs_hash = (
            is_too_long | source.contains("\0") | (source == files.NULL_PARTITION_VALUE)
        )
        partition_value = when(
            needs_hash, concat(lit(_HASH_PREFIX), sha2(source, 256))
        ).otherwise(source)
        encoded_cols = {
            "long_source": when(needs_hash, source),
            "source_system": partition_value,
        }
        return df.withColumns(encoded_cols).to(StructType.fromDDL(self.schema))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return parquet.rebalance_by_partition(self._as_stored(df), self.partition_by)


class SilverStore(BaseSilverStore):
    """Silver table with ``source_system=*/event_date=*`` partitions shared by all runs.

    Writes overwrite whole partitions, so a single late row deletes what earlier runs stored for its
    source and date. Use :class:`RunPartitionedStore` to avoid this.
    """

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all other files untouched."""
        self.compaction.resume()
        parquet.overwrite_partitions(self._laid_out(df), self.root, self.partition_by)

    def replace(
        self, df: DataFrame, runs: Sequence[Run], *, any_spelling: bool
    ) -> None:
        """Overwrite the partitions in ``df``, as this layout does not track which run wrote them."""
        self.overwrite_partitions(df)

    def append_loads(self, df: DataFrame) -> None:
        """Append rows, writing separate files for each load date (``processed_at`` in UTC)."""
        self.compaction.resume()
        load_day = unix_date(to_date("processed_at"))
        parquet.append_split_by_day(
            self._as_stored(df), load_day, self.root, self.partition_by
        )

    @property
    def compaction(self) -> Compactor:
        """The compactor for the small files left by repeated loads."""
        return Compactor(self.spark, self.root, self.schema, self.partition_by)


class RunPartitionedStore(BaseSilverStore):
    """Silver table partitioned by run (``execution_date=*``), then by source and event date.

    Each run owns its partition, so its late and undated rows cannot overwrite another run's data.
    """

    schema = f"{SILVER_SCHEMA}, execution_date date, {LINE_DETAILS_SCHEMA}, long_source string"
    partition_by = ("execution_date", *SILVER_PARTITION_COLUMNS)

    def replace(
        self, df: DataFrame, runs: Sequence[Run], *, any_spelling: bool
    ) -> None:
        """Overwrite each run's scope: its whole execution date, or one source within it.

        All spellings of a source share a partition. Unless ``any_spelling`` is set, rows whose raw
        source is spelled differently from the run's source are retained.
        """
        partition_specs = [_get_run_partition_values(run) for run in runs]
        source_paths = [
            files.build_partition_path(self.root, spec)
            for spec in partition_specs
            if len(spec) > 1
        ]
        if not any_spelling and (
            existing_paths := files.filter_existing_paths(self.spark, source_paths)
        ):
            matches_run_source = coalesce("raw_source", "source_system").eqNullSafe(
                get_run_source(runs)
            )
            retained_df = self._read(existing_paths).filter(~matches_run_source)
            df = df.unionByName(retained_df, allowMissingColumns=True)
        parquet.overwrite_owned_partitions(
            self._laid_out(df), self.root, self.partition_by, partition_specs
        )

    def run_days(self) -> list[date]:
        """Return the sorted execution dates of the runs that have written rows."""
        return files.list_partition_dates(self.spark, self.root, "execution_date")

    def run_folders(self, days: Sequence[date]) -> list[str]:
        """Return the existing partition paths for the given execution dates."""
        paths = [
            files.build_partition_path(self.root, {"execution_date": day})
            for day in set(days)
        ]
        return files.filter_existing_paths(self.spark, paths)

    def read_runs(self, days: Sequence[date]) -> DataFrame:
        """Read the given execution dates without listing the partitions of other runs."""
        return self._read(self.run_folders(days))


def encode_source_partition(source: str) -> str:
    """Return the partition value for a source, hashing names that cannot be used directly."""
    is_too_long = len(source.encode()) > _MAX_UNHASHED_SOURCE_LENGTH
    needs_hash = is_too_long or "\0" in source or source == files.NULL_PARTITION_VALUE
    return _HASH_PREFIX + sha256(source.encode()).hexdigest() if needs_hash else source


def _get_run_partition_values(run: Run) -> dict[str, object]:
    if run.source == ALL_SOURCES:
        return {"execution_date": run.execution_date}
    partition_value = encode_source_partition(run.source.strip(" ").lower())
    return {"execution_date": run.execution_date, "source_system": partition_value}
