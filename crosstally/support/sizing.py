"""Size-based join and partitioning strategies for file-backed tables. None affects results."""

from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from crosstally.support import files

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
DECODED_LIMIT_BYTES = 32 * 1024 * 1024

_BYTES_PER_HASHED_ROW = 48

# Approximate maximum size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to broadcast.

    Small files can decompress into many rows or long values, so the decoded size is checked too.
    """
    return (
        _fits_size_limit(df, BROADCAST_LIMIT_BYTES)
        and _estimate_decoded_bytes(df) <= DECODED_LIMIT_BYTES
    )


def broadcast_if_small(df: DataFrame, *, else_merge: bool = False) -> DataFrame:
    """Broadcast a file-backed lookup table if it is small. It may be filtered or aggregated.

    Broadcasting avoids shuffling the other side of the join, however skewed its keys are. A larger
    table goes through :func:`for_skewed_join` instead, and Spark may still broadcast it based on
    its own size estimate.

    :param else_merge: force a sort-merge join for a larger table, regardless of Spark's estimate.
        Use this when selecting a few columns from a table with variant columns, where Spark
        underestimates the size at a hundredth of the file size.
    """
    if fits_broadcast(df):
        return broadcast(df)
    return df.hint("merge") if else_merge else for_skewed_join(df)


def for_skewed_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a lookup table so that AQE can split skewed partitions on the join's other side.

    AQE handles skew only if both sides are shuffled specifically for that join. A table already
    aggregated by the join keys would skip that shuffle, so its partitioning is discarded.
    """
    return lookup_df.hint("rebalance")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work like JSON parsing.

    A table with enough files or row groups is already read in parallel and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = len(df.inputFiles()) < parallelism and _fits_size_limit(
        df, _ROW_GROUP_BYTES
    )
    return df.repartition(parallelism) if needs_repartition else df


def _estimate_decoded_bytes(df: DataFrame) -> int:
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_HASHED_ROW
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the input files total at most ``limit_bytes``.

    Return False if ``df`` has no input files, since its size is unknown.
    """
    uris = df.inputFiles()
    sizes = (files.size_in_bytes(df.sparkSession, unquote(uri)) for uri in uris)
    return bool(uris) and all(total <= limit_bytes for total in accumulate(sizes))
