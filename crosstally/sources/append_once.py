"""An append-only table with idempotent writes that skip existing keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, to_date

from crosstally.sources import parquet
from crosstally.support import files


@dataclass(frozen=True)
class AppendOnceTable:
    """A Parquet table keyed by ``keys`` and partitioned by the UTC date of ``time_column``.

    A key must always have the same timestamp. This lets the lookup of existing rows read only the
    incoming rows' partitions, and skip files within them using the first key column's range.
    """

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    time_column: str

    def append(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Append rows whose key is not already in the table. Not safe for concurrent writers.

        ``df`` may be evaluated twice, so materialize or cache it first if it is expensive. If it
        derives from the result of :func:`rebalance_by_day`, set ``gathered`` to avoid a shuffle.
        """
        existing_df = self._stored_in_range_of(df)
        if existing_df is not None:
            df = df.join(existing_df, list(self.keys), "anti")
        if existing_df is not None or not gathered:
            df = rebalance_by_day(df, self.time_column)
        output_df = df.withColumn("day", to_date(self.time_column))
        output_df.write.mode("append").partitionBy("day").parquet(self.root)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._read(files.filter_existing_paths(self.spark, [self.root]))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, day date"
        return parquet.read_partitions(self.spark, schema, self.root, paths).drop("day")

    def _stored_in_range_of(self, df: DataFrame) -> DataFrame | None:
        if not files.exists(self.spark, self.root):
            return None
        first_key = col(self.keys[0])
        day = to_date(self.time_column).cast("string")
        days = collect_set(coalesce(day, lit("")))
        min_key, max_key, days = df.select(
            F.min(first_key), F.max(first_key), days
        ).first()
        partition_paths = [
            files.build_partition_path(self.root, {"day": day}) for day in days
        ]
        if not (
            existing_paths := files.filter_existing_paths(self.spark, partition_paths)
        ):
            return None
        return self._read(existing_paths).filter(first_key.between(min_key, max_key))


def rebalance_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Rebalance rows by UTC date, so that each partition is written as a few well-sized files."""
    return parquet.rebalance_by_partition(
        df.withColumn("day", to_date(time_column)), ["day"]
    ).drop("day")
