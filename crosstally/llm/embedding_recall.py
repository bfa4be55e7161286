"""Measure the recall of approximate embedding search against brute-force ground truth."""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from crosstally.llm.embedding_dedup import MIN_COSINE
from crosstally.llm.support.vectors import unit_vectors, select_valid_vectors
from crosstally.support.scratch import workspace

_ROWS_PER_BATCH = 256


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    is_query: Column,
    *,
    min_cosine: float = MIN_COSINE,
    block_rows: int = 4096,
) -> float:
    """Return the fraction of the queries' true links counted in ``result``, or 1 if there are none.

    ``is_query`` is a predicate on ``vec_id``. Queries are compared with all vectors by brute force,
    in blocks of about ``block_rows`` queries per scan.
    """
    with workspace(vectors.sparkSession, "recall") as keep:
        valid_vectors = keep(select_valid_vectors(vectors))
        queries = valid_vectors.filter(is_query)
        n_blocks, n_true_links = ceil(queries.count() / block_rows), 0
        for block_id in range(n_blocks):
            block = queries.filter(
                pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
            ).toArrow()
            count_links = partial(_count_links, queries=block, min_cosine=min_cosine)
            n_true_links += (
                valid_vectors.mapInArrow(count_links, "links bigint")
                .agg(F.sum("links"))
                .first()[0]
            )
    n_found_links = result.filter(is_query).distinct().agg(F.sum("n_links")).first()[0]
    return n_found_links / n_true_links if n_true_links else 1.0


def _count_links(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    queries_by_dim = {
        normalized.shape[1]: (queries.take(rows), normalized)
        for rows, normalized in unit_vectors(queries["embedding"].combine_chunks())
    }
    n_links = 0
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH):
            for rows, normalized in unit_vectors(chunk["embedding"]):
                if normalized.shape[1] in queries_by_dim:
                    query_table, query_vectors = queries_by_dim[normalized.shape[1]]
                    same_label, same_id = (
                        np.equal.outer(
                            np.array(chunk[name])[rows], np.array(query_table[name])
                        )
                        for name in ("label", "vec_id")
                    )
                    n_links += np.sum(
                        (normalized @ query_vectors.T >= min_cosine)
                        & same_label
                        & ~same_id
                    )
    yield pa.record_batch({"links": [n_links]})
