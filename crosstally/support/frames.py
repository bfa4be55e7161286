"""Small DataFrame helpers."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).where(lit(False)).select().to(StructType.fromDDL(schema))


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from Python rows.

    Using Arrow embeds the rows in the query plan, so no Python worker is needed.
    """
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_distinct_dates(
    rows: DataFrame, column: str = "execution_date"
) -> list[date]:
    """Collect the distinct non-null dates in a column, in ascending order.

    Dates have low cardinality, so the result is small regardless of the row count.
    """
    return sorted(row[0] for row in rows.select(column).dropna().distinct().collect())


def computed_once(rows: DataFrame, *expensive_columns: str) -> DataFrame:
    """Prevent downstream filters and joins from re-evaluating expensive columns.

    Predicate pushdown through ``withColumn`` inlines the column's expression into the filter, once
    per reference. Spark cannot push a filter below a generator that produces the column.
    """
    other_columns = (
        quoted(name) for name in rows.columns if name not in expensive_columns
    )
    return rows.select(*other_columns, inline(array(struct(*expensive_columns))))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def count_rows_by_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key across several tables in one shuffle, with one count column per table."""
    tagged_dfs = [
        df.select(*keys, lit(name).alias("_table")) for name, df in tables.items()
    ]
    counts = [count_if(col("_table") == name).alias(name) for name in tables]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*counts)
