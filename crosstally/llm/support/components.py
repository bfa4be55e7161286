"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from crosstally.support.scratch import Materializer
from crosstally.support.sizing import for_skewed_join

LINK_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, checkpoint: Materializer, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is a materialized edge list with the same two columns. Each task first merges the
    components within its own partition. Large-star and small-star steps (Kiveris et al., 2014) then
    propagate roots across partitions until every node points directly to its root. The number of
    links never grows, and no task holds more than about ``links_per_task`` of them in memory.
    """
    merge_partition = partial(_merge_locally, limit=links_per_task)
    while True:
        num_partitions = max(1, ceil(links.count() / links_per_task))
        links = checkpoint(
            links.select("node", "root")
            .coalesce(num_partitions)
            .mapInArrow(merge_partition, LINK_SCHEMA)
        )
        if _has_converged(links):
            return links
        links = checkpoint(_small_star(checkpoint(_large_star(links))))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each ``left``/``right`` pair using pointer jumping.

    ``roots`` maps each index to the smallest index in its component.
    """
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _merge_locally(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= limit:
            yield _to_star_links(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _to_star_links(pa.concat_batches(pending))


def _to_star_links(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes, node_indices = np.unique([links["node"], links["root"]], return_inverse=True)
    roots = nodes[merge_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _has_converged(links: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one link."""
    endpoints = links.select(posexplode(array("root", "node")).alias("points", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return node_stats.filter("points = 1 AND links > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = links.join(
        for_skewed_join(min_neighbours), col("root") == col("via"), "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    other_neighbours = links.join(for_skewed_join(min_neighbours), "node").filter(
        "root != lowest"
    )
    return (
        min_neighbours.union(other_neighbours.select("root", "lowest"))
        .toDF("node", "root")
        .distinct()
    )
