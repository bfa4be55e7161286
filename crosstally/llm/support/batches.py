"""Helpers for running NumPy code on Arrow batches, in chunks that bound task memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from crosstally.llm.support.arrays import sizes_to_bounds, run_bounds, chunk_by_size

CHUNK_BYTES = 512 * 1024


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first argument is the text column.

    Each chunk contains whole rows totalling about ``chunk_bytes`` of text. Texts are never split.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns)).cast(arrow_type)
            for chunk in chunk_texts(columns[0], chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_chunks, return_type)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column.

    ``func`` returns a dict of output columns, which may have any number of rows.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_in_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield pa.record_batch(func(batch[chunk])).select(
                    arrow_schema.names
                ).cast(arrow_schema)

    return df.mapInArrow(apply_in_chunks, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Repartition by ``key`` and call ``func`` with batches of complete groups and their bounds.

    Small groups are batched into one call. The caller must ensure that group sizes are bounded.
    """
    return map_colocated_groups(df.repartition(key), key, func, schema)


def map_colocated_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but assumes each group is already in a single partition."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _iter_complete_groups(batches, key):
            yield pa.record_batch(func(batch, bounds)).select(arrow_schema.names).cast(
                arrow_schema
            )

    return df.sortWithinPartitions(key).mapInArrow(apply_to_groups, schema)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of consecutive rows with about ``chunk_bytes`` of text each."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_ragged(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and bounds of a list array, treating null lists as empty."""
    return column.flatten(), sizes_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups, along with the group bounds.

    The last group of each batch is buffered because it may continue in the next batch.
    """
    pending = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        bounds = run_bounds(batch[key].to_numpy(zero_copy_only=False))[:-1]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
            batch = batch[bounds[-1] :]
        pending = [batch]
    for batch in pending:
        yield batch, np.array([0, len(batch)])
