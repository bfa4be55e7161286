"""Catalog registration that exposes a silver store as a SQL table."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame

from crosstally.sources.silver import BaseSilverStore, encode_source_partition
from crosstally.support import files
from crosstally.support.frames import quoted
from crosstally.support.scratch import new_scratch_path

_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class SilverTable:
    """An external table over a silver store. All methods are idempotent."""

    store: BaseSilverStore
    database: str
    table: str = "silver_metrics"

    @property
    def name(self) -> str:
        """The qualified name to use in SQL."""
        return f"{quoted(self.database)}.{quoted(self.table)}"

    def register(self, database_location: str | None = None) -> None:
        """Create the database and the table if they do not exist.

        The schema is explicit, so a change in the files cannot silently change a column type.
        """
        spark = self.store.spark
        location = self._location(database_location) if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} {location}")
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({self.store.schema})
            USING parquet OPTIONS (compression 'snappy')
            PARTITIONED BY ({", ".join(self.store.partition_by)})
            {self._location(self.store.root)}
            """)

    def sync_partitions(self) -> None:
        """Register new partitions in the catalog and drop those that a rerun removed."""
        if files.exists(self.store.spark, self.store.root):
            self.store.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def add_partition(self, **values: str | date | None) -> None:
        """Register one partition without listing the store. All partition columns are required."""
        self._add([values])

    def add_partitions_of(self, df: DataFrame) -> None:
        """Register the partitions of the stored rows in ``df``, such as the latest run's output."""
        partitions = df.select(*self.store.partition_by).distinct().toLocalIterator()
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            self._add([partition.asDict() for partition in batch])

    def read(self) -> DataFrame:
        """Return the rows of all registered partitions."""
        return self.store.restored(self.store.spark.table(self.name))

    def _location(self, path: str) -> str:
        # The catalog would resolve a relative path against its warehouse directory.
        return (
            f"LOCATION {_quote_sql_string(files.qualify_path(self.store.spark, path))}"
        )

    def _add(self, partitions: Sequence[Mapping[str, str | date | None]]) -> None:
        def build_partition_clause(values: Mapping[str, str | date | None]) -> str:
            values = {
                **values,
                "source_system": encode_source_partition(values["source_system"] or ""),
            }
            assignments = (
                f"{name} = {_quote_sql_string(str(values[name])) if values[name] else 'null'}"
                for name in self.store.partition_by
            )
            return f"PARTITION ({', '.join(assignments)})"

        clauses = " ".join(map(build_partition_clause, partitions))
        self.store.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")


@contextmanager
def scratch_table(store: BaseSilverStore) -> Iterator[SilverTable]:
    """Register a store as a table in a temporary database that is dropped on exit."""
    table = SilverTable(store, f"crosstally_{uuid4().hex}")
    table.register(new_scratch_path(store.spark, "database"))
    try:
        yield table
    finally:
        store.spark.sql(f"DROP DATABASE {table.database} CASCADE")


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
