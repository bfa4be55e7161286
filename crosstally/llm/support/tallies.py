"""Counts and lookup sums over keys extracted from texts, such as words or byte contexts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
)

from crosstally.llm.support.arrays import row_sums
from crosstally.llm.support.batches import (
    to_list_array,
    chunk_texts,
    to_struct_array,
    make_text_udf,
)
from crosstally.llm.support.documents import text
from crosstally.support.scratch import Materializer

# Extracts the 64-bit keys of each text and returns them as a ragged array.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1_000_000

_MAX_KEYS_IN_MEMORY = 1_000_000


def count_keys(
    docs: DataFrame, extract_keys: KeyExtractor, is_marked: Column
) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``seen``) and in marked texts (``marked``).

    Counts are pre-aggregated within each task, so frequent keys do not inflate the shuffle.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_texts(batch["text"])
        ):
            keys, bounds = extract_keys(chunk["text"])
            marked_mask = np.repeat(
                chunk["marked"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            partial_counts.append(_sum_by_key(keys, None, marked_mask))
            if sum(map(len, partial_counts)) > _MAX_KEYS_IN_MEMORY:
                partial_counts = [_merge_counts(partial_counts)]
                if len(partial_counts[0]) > _MAX_KEYS_IN_MEMORY // 2:
                    yield partial_counts.pop()
        if partial_counts:
            yield _merge_counts(partial_counts)

    return (
        docs.select(text(), coalesce(is_marked, lit(False)).alias("marked"))
        .mapInArrow(count_partition, "key bigint, seen bigint, marked bigint")
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"), F.sum("marked").alias("marked"))
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized ``table`` with every corpus ``key``, its ``seen`` count and value columns."""

    keys_of: KeyExtractor
    table: DataFrame
    values: Sequence[str]


def sum_lookup_values(
    docs: DataFrame,
    lookups: Sequence[Lookup],
    checkpoint: Materializer,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace ``text`` with the sum of each lookup value over all keys in the text.

    The most frequent keys, up to ``max_broadcast_keys`` per lookup, are looked up map-side. The
    rest use a shuffle join, which is therefore free of hot keys. The texts are never shuffled.
    """
    cutoffs = [
        _broadcast_cutoff(lookup.table, max_broadcast_keys) for lookup in lookups
    ]
    frequent_sums = [
        _sum_frequent_keys(*pair).alias(f"part{i}")
        for i, pair in enumerate(zip(lookups, cutoffs))
    ]
    docs_with_row_id = docs.select("*", *frequent_sums).withColumn(
        "row", monotonically_increasing_id()
    )
    result = partial_sums = checkpoint(docs_with_row_id.drop("text"))
    for i, (lookup, cutoff) in enumerate(zip(lookups, cutoffs)):
        partial_struct = col(f"part{i}")
        rare_sums = (
            partial_sums.select(
                "row", explode(partial_struct["rare_keys"]).alias("key")
            )
            .join(lookup.table.where(col("seen") < cutoff), "key")
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in lookup.values))
        )
        sums = {
            name: partial_struct[name] + coalesce(name, lit(0))
            for name in lookup.values
        }
        result = (
            result.join(rare_sums, "row", "left").withColumns(sums).drop(partial_struct)
        )
    return result.drop("row")


def _sum_by_key(
    keys: np.ndarray, seen: np.ndarray | None, marked: np.ndarray
) -> pa.RecordBatch:
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 4)
    sums = [np.bincount(codes, weights).astype(np.int64) for weights in (seen, marked)]
    return pa.record_batch([unique_keys, *sums], names=["key", "seen", "marked"])


def _merge_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return _sum_by_key(
        *(column.to_numpy() for column in pa.concat_batches(partial_counts).columns)
    )


def _broadcast_cutoff(key_counts: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``limit`` keys."""
    histogram = key_counts.groupBy(length(F.bin("seen"))).count().collect()
    for bit_length, num_keys in sorted(histogram, reverse=True):
        limit -= num_keys
        if limit < 0:
            return 2**bit_length
    return 1


def _sum_frequent_keys(lookup: Lookup, cutoff: int) -> Column:
    """Return each text's sums over keys seen at least ``cutoff`` times, and its remaining keys."""
    frequent_table = (
        lookup.table.where(col("seen") >= cutoff)
        .select("key", *lookup.values)
        .toArrow()
    )
    extract_keys = lookup.keys_of
    key_index = pd.Index(frequent_table["key"].to_numpy())
    # get_indexer returns -1 for missing keys, so append a zero as their default value.
    values = {
        name: np.append(frequent_table[name].to_numpy(), 0.0) for name in lookup.values
    }

    def sum_values(texts: pa.Array) -> pa.StructArray:
        keys, bounds = extract_keys(texts)
        indices = key_index.get_indexer(keys)
        rare_positions = np.flatnonzero(indices < 0)
        sums = {
            name: row_sums(column[indices], bounds) for name, column in values.items()
        }
        return to_struct_array(
            **sums,
            rare_keys=to_list_array(
                keys[rare_positions], np.searchsorted(rare_positions, bounds)
            ),
        )

    fields = [f"{name} double" for name in values]
    return make_text_udf(sum_values, ", ".join([*fields, "rare_keys array<bigint>"]))(
        text()
    )
