"""In-place small-file compaction for partitioned Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from crosstally.sources import parquet
from crosstally.support import files
from crosstally.support.frames import create_empty_df, join_null_safe
from crosstally.support.scratch import journal_folder, materialize
from crosstally.support.sizing import broadcast_if_small

TARGET_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Compactor:
    """Rewrites partitions that have too many files for their size. Requires a single writer.

    Partition overwrites are not atomic, so rows are first written to a journal under
    ``<root>/_compaction``. Replaying a complete journal is idempotent until it is marked as applied.
    """

    spark: SparkSession
    root: str
    schema: str
    partition_by: Sequence[str]

    def file_counts(self) -> DataFrame:
        """Return a snapshot of each partition's file count (``files``) and size (``bytes``)."""
        metadata_cols = "_metadata.file_path", "_metadata.file_size"
        files_df = self._stored().select(*self.partition_by, *metadata_cols)
        aggs = count("*").alias("files"), F.sum("file_size").alias("bytes")
        return materialize(
            files_df.distinct().groupBy(*self.partition_by).agg(*aggs), "files"
        )

    def run(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Compact to files of about ``target_bytes`` and return the pre-compaction file counts."""
        self.resume()
        file_counts_df = self.file_counts()
        target_files = ceil(col("bytes") / target_bytes).alias("wanted")
        fragmented_df = file_counts_df.filter(col("files") > target_files).select(
            *self.partition_by, target_files
        )
        if not fragmented_df.isEmpty():
            position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
            df = (
                self._stored()
                .select("*", position_hash.alias("origin"))
                .drop("_metadata")
            )
            df = join_null_safe(
                df, broadcast_if_small(fragmented_df), self.partition_by
            )
            bucketed_df = df.withColumn("file_no", pmod("origin", "wanted")).drop(
                "origin", "wanted"
            )
            with journal_folder(self.spark, f"{self.root}/_compaction") as journal_path:
                parquet.overwrite_folder(bucketed_df, journal_path)
                self._apply(journal_path)
        return file_counts_df

    def resume(self) -> None:
        """Finish an interrupted compaction. Every writer must call this before writing."""
        for success_marker in files.find(
            self.spark, self.root, "_compaction/*/_SUCCESS"
        ):
            journal_path = success_marker.removesuffix("/_SUCCESS")
            if not files.exists(self.spark, _applied_marker_path(journal_path)):
                self._apply(journal_path)

    def _apply(self, journal_path: str) -> None:
        journal_df = parquet.read_or_empty(
            self.spark, f"{self.schema}, file_no bigint", journal_path
        )
        compacted_df = journal_df.repartition(*self.partition_by, "file_no").drop(
            "file_no"
        )
        parquet.overwrite_partitions(compacted_df, self.root, self.partition_by)
        self.spark.range(0).write.parquet(_applied_marker_path(journal_path))

    def _stored(self) -> DataFrame:
        if files.exists(self.spark, self.root):
            return parquet.read_or_empty(self.spark, self.schema, self.root)
        metadata_schema = "_metadata struct<file_path: string, file_size: bigint>"
        return create_empty_df(self.spark, f"{self.schema}, {metadata_schema}")


def _applied_marker_path(journal_path: str) -> str:
    parent, _, name = journal_path.rpartition("/")
    return f"{parent}/applied/{name}"
