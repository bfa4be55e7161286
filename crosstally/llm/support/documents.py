"""Helpers for document DataFrames: building keys, adding result columns and removing word spans."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from crosstally.llm.support.arrays import covered, row_indices, row_sums, run_bounds
from crosstally.llm.support.batches import to_ragged, to_struct_array, make_text_udf
from crosstally.llm.support.words import Words, not_blank
from crosstally.support.frames import quoted

KEY_COLUMNS = ["id", "version"]
KEY_SCHEMA = "id bigint, version int"

# An excerpt is identified by its document key and the index of its first word in that document.
EXCERPT_KEY_COLUMNS = [*KEY_COLUMNS, "offset"]
EXCERPT_KEY_SCHEMA = f"{KEY_SCHEMA}, offset int"

MAX_ID = 2**63 - 1


def text() -> Column:
    """Return the ``text`` column cast to string, which also handles a ``NullType`` column."""
    return col("text").cast("string").alias("text")


def key() -> list[Column]:
    """Return non-null expressions for ``KEY_COLUMNS``, which identify and order documents.

    Null ids sort last, and a hash of the text distinguishes rows that share an id.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    return [doc_id.alias("id"), F.hash(text()).alias("version")]


def take_keys(
    batch: pa.RecordBatch, rows: np.ndarray, key_columns: Sequence[str] = KEY_COLUMNS
) -> dict:
    """Return the batch's key columns at the given row indices."""
    return {name: batch[name].take(rows) for name in key_columns}


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``. Null texts count as zero."""
    return make_text_udf(lambda texts: pa.array(Words.of(texts).counts), "bigint")(
        text()
    )


def bounded_sample(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by smallest hash of ``column``, keeping all rows if they fit."""
    hash_fraction = shiftrightunsigned(xxhash64(column, lit("sample")), 11) / 2**53
    candidates = df.filter(hash_fraction <= 2 * limit / max(df.count(), 1))
    return candidates.orderBy(hash_fraction, column).limit(limit)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated only once, no matter how many downstream filters read its fields.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(c) for c in df.columns if c.lower() not in field_names), fields
    )


def word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and stop of every span, with batch-relative word indices."""
    flat_spans, bounds = to_ragged(spans)
    rows = row_indices(np.diff(bounds))
    starts, stops = (
        words.bounds[rows] + flat_spans.field(name).to_numpy()
        for name in ("start", "stop")
    )
    return rows, starts, stops


def excerpts(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Merge word ranges into excerpts and return their ``EXCERPT_KEY_COLUMNS`` and ``text``."""
    rows = row_indices(words.counts)
    is_covered = covered(len(words), starts, stops)
    runs = run_bounds(rows, is_covered)
    excerpt_starts, stops = (
        endpoints[is_covered[runs[:-1]]] for endpoints in (runs[:-1], runs[1:])
    )
    return {
        **take_keys(batch, rows[excerpt_starts]),
        "offset": excerpt_starts - words.bounds[rows[excerpt_starts]],
        "text": pa.array(words.phrases(excerpt_starts, stops), pa.binary()).view(
            pa.string()
        ),
    }


def remove_spans(
    docs: DataFrame,
    matches: DataFrame,
    is_word_byte: Callable[[np.ndarray], np.ndarray] = not_blank,
) -> DataFrame:
    """Remove word spans from ``text`` and add ``n_words`` and ``n_removed``.

    ``matches`` has one row per affected document key, and its non-key columns are added to the
    result. Its ``spans`` contain the ``start`` and ``stop`` word indices to remove. Unmatched texts
    are unchanged, including nulls.
    """

    def remove_words(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
        words = Words.of(texts, is_word_byte)
        _, starts, stops = word_ranges(words, spans)
        is_removed = covered(len(words), starts, stops)
        return to_struct_array(
            text=pc.if_else(texts.is_valid(), words.texts_without(is_removed), None),
            n_words=words.counts,
            n_removed=row_sums(is_removed, words.bounds),
        )

    temp_name = "_" * max(map(len, docs.columns)) + "found"
    match_struct = col(temp_name)
    nested_matches = matches.select(F.struct("*").alias(temp_name))
    joined = docs.join(
        nested_matches,
        [key_expr == match_struct[name] for key_expr, name in zip(key(), KEY_COLUMNS)],
        "left",
    )
    remove_words_udf = make_text_udf(
        remove_words, "text string, n_words bigint, n_removed bigint"
    )
    cleaned = with_fields(joined, remove_words_udf(text(), match_struct["spans"]))
    extra_columns = {
        name: match_struct[name] for name in matches.columns if name not in KEY_COLUMNS
    }
    return cleaned.withColumns(extra_columns).drop(temp_name)
