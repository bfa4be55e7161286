"""Ordered window calculations, with support for skewed groups too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from crosstally.support.scratch import materialize
from crosstally.support.sizing import broadcast_if_small

# Groups with more rows than this are split into buckets of this size.
ROWS_PER_BUCKET = 16_000

# Expected number of sampled rows for a group that fills exactly one bucket.
_SAMPLES_PER_BUCKET = 25


def streak_id(keys: Sequence[str], position: Column) -> Column:
    """Return an id shared by a group's rows with consecutive positions (gaps and islands).

    Intended for data already aggregated to one row per day or period, so group size depends on
    the time range rather than the data volume.
    """
    return position - row_number().over(Window.partitionBy(*keys).orderBy(position))


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], size: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Return the keys of groups with roughly ``size`` rows or more, estimated from a sample.

    Use only for partitioning decisions. The result is materialized so all tasks see the same keys.
    """
    fraction = min(1.0, _SAMPLES_PER_BUCKET / size)
    sampled = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return materialize(
        sampled.filter(col("count") >= fraction * size).select(*keys), "crowded"
    )


def with_stretches(
    rows: DataFrame, keys: Sequence[str], order: str, size: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add a range bucket id, ``stretch``, for :func:`with_bucketed_window`.

    Each bucket has at most ``size`` rows, regardless of skew. Spark picks sort partition
    boundaries by sampling, so the result is materialized to keep bucket ids stable.
    """
    bucket_id = expr(f"monotonically_increasing_id() DIV {size}")
    return materialize(
        rows.orderBy(*keys, order).withColumn("stretch", bucket_id), "stretches"
    )


def with_range_buckets_if_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    skewed_keys: DataFrame,
    size: int = ROWS_PER_BUCKET,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Bucket only the rows that match :func:`find_skewed_keys`; the rest get a null ``stretch``.

    ``rows`` is scanned once for skewed keys and once for the rest, so put expensive
    transformations in ``prepare``, which is applied to each subset.
    """
    null_bucket = lit(None).cast("bigint")
    if skewed_keys.isEmpty():
        return prepare(rows).withColumn("stretch", null_bucket)
    lookup = broadcast_if_small(skewed_keys)
    skewed, non_skewed = (
        prepare(rows.join(lookup, skewed_keys.columns, how)) for how in ("semi", "anti")
    )
    bucketed = with_stretches(skewed, keys, order, size)
    return non_skewed.withColumn("stretch", null_bucket).unionByName(bucketed)


def with_bucketed_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    sum_before: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    first_after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and previous/next non-null values within each group, sorted by ``order``.

    Equivalent to a window partitioned by ``keys``, without sending a whole group to one task.
    Windows run within each ``stretch``, a bucket id that must be non-decreasing in ``order``.
    Values from other buckets are computed from one summary row per bucket and joined back. A small
    group may have a null ``stretch`` on every row, in which case it needs no summary.

    ``keys`` must be non-null and, together with ``order``, uniquely identify a row. Each mapping
    pairs output column names with input expressions. The current row is always excluded, and an
    empty sum is 0.
    """
    sums = sum_before or {}
    lasts = last_before or {}
    firsts = first_after or {}
    inputs = {**sums, **lasts, **firsts}
    bucket_keys = [*keys, "stretch"]

    def build_window_columns(
        partition_keys: Sequence[str], order_by: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            **{name: F.sum(name).over(preceding) for name in sums},
            **{name: last(name, ignorenulls=True).over(preceding) for name in lasts},
            **{
                name: expr(f"lead({name}) IGNORE NULLS").over(window) for name in firsts
            },
        }

    def get_order_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col(order))

    staged = rows.withColumns(inputs)
    bucketed = staged.filter("stretch IS NOT NULL")
    bucket_summaries = bucketed.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(max_by(name, get_order_if_not_null(name)).alias(name) for name in lasts),
        *(min_by(name, get_order_if_not_null(name)).alias(name) for name in firsts),
    )
    carryover_names = {name: f"_outside_{name}" for name in inputs}
    carryover = (
        bucket_summaries.withColumns(build_window_columns(keys, "stretch"))
        .dropna("all", subset=list(inputs))
        .withColumnsRenamed(carryover_names)
    )
    merged_columns = {
        **{name: zeroifnull(name) + zeroifnull(carryover_names[name]) for name in sums},
        **{name: coalesce(name, carryover_names[name]) for name in (*lasts, *firsts)},
    }
    return (
        staged.withColumns(build_window_columns(bucket_keys, order))
        .join(carryover, bucket_keys, "left")
        .withColumns(merged_columns)
        .drop(*carryover_names.values())
    )
