"""Near-duplicate embedding detection using an inverted multi-index and exact cosine similarity.

Identical vectors are indexed once, weighted by their count. Each vector is assigned to its nearest
cell as a *primary* member and *probes* only the nearby cells with higher ids, so no pair is counted
twice. Each cell compares its primary vectors with all of its vectors, and emits link counts and a
spanning forest. A vector's cells span few grid rows (*strips*), so it is shuffled once per strip
rather than once per cell.

Skewed cells usually consist of near-duplicates. A skewed cell's *core* is the set of vectors within
half the threshold angle of a primary vector chosen as the pivot. Core vectors are all linked by the
triangle inequality and need no pairwise comparison. The remaining comparisons in the cell's strip
are split into tiles of bounded size.
"""

from functools import partial
from itertools import pairwise, product
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from crosstally.llm.multi_index import MultiIndex
from crosstally.llm.support.batches import (
    to_list_array,
    map_colocated_groups,
    map_groups,
)
from crosstally.llm.support.components import connected_components, merge_roots
from crosstally.llm.support.documents import bounded_sample
from crosstally.llm.support.vectors import unit_vectors, select_valid_vectors
from crosstally.support.frames import create_empty_df
from crosstally.support.scratch import Materializer, materialize, workspace
from crosstally.support.sizing import broadcast_if_small, for_skewed_join

MIN_COSINE = 0.93

_VECTORS_PER_CELL = 32
_CODEWORD_LIMITS = 4, 1024
_ROWS_PER_BATCH = 256
_ROUNDING_MARGIN = 1e-9
_MATCH_SCHEMA = "node bigint, root bigint, n_links bigint"

# Chunk kinds in a skewed cell, as (is_core, is_primary) pairs.
_CHUNK_KINDS = list(product((False, True), repeat=2))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    target_recall: float = 0.98,
    sample_rows: int = 16_384,
    tile_rows: int = 2048,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``min_cosine``.

    Similarity is computed on ``embedding`` in double precision. The codebooks are fitted on at most
    ``sample_rows`` vectors; all vectors are indexed. Enough cells are probed to reach about
    ``target_recall`` for pairs at the threshold, with higher recall for closer pairs. No pair below
    the threshold is linked. ``tile_rows`` does not affect the result.

    Returns one row per input row with ``vec_id``, ``n_links`` to other vectors, ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether the vector has that id). Rows
    that share an id are treated as one vector, the smallest valid one. A row has no links if its id
    or label is null, or its vector is null, empty, zero or contains a null, NaN or infinity.
    Vectors of different dimensions are never linked. Empty input returns no rows. Other columns are
    ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("min_cosine and target_recall must be above 0 and at most 1")
    with workspace(vectors.sparkSession, "embeddings") as keep:
        with workspace(vectors.sparkSession, "indexing") as keep_for_indexing:
            id_digests, distinct = _deduplicate_exact(vectors, keep, keep_for_indexing)
            index = _fit_index(distinct, min_cosine, target_recall, sample_rows)
            indexed = keep(_with_cells(distinct, index) if index else distinct)
        if index:
            matches = _find_links(
                _assign_to_strips(indexed, index.columns), min_cosine, tile_rows, keep
            )
        else:
            matches = create_empty_df(vectors.sparkSession, _MATCH_SCHEMA)
        roots = connected_components(matches.filter("node != root"), keep)
        counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = indexed.select("node", "weight", _digest())
        node_stats = for_skewed_join(
            nodes.join(counts, "node", "left").join(roots, "node", "left")
        )
        linked = id_digests.join(node_stats, "digest")
        linked = linked.select(
            "vec_id",
            (zeroifnull("n_links") + col("weight") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        component = coalesce("root", "vec_id")
        result = vectors.select("vec_id").join(linked, "vec_id", "left")
        result = result.select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result, "vector-groups")


def _digest() -> Column:
    """Return a 128-bit hash of the label and embedding for use as a join key."""
    hashes = (xxhash64(lit(seed), "label", "embedding") for seed in range(2))
    return array(*hashes).alias("digest")


def _deduplicate_exact(
    vectors: DataFrame, keep: Materializer, keep_for_indexing: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` of each valid id, and the distinct vectors as weighted nodes."""
    agg_exprs = F.min("vec_id").alias("node"), F.count("*").alias("weight")
    with workspace(vectors.sparkSession, "vectors") as keep_for_dedup:
        valid_vectors = keep_for_dedup(select_valid_vectors(vectors))
        distinct = valid_vectors.groupBy("label", "embedding").agg(*agg_exprs)
        return keep(valid_vectors.select("vec_id", _digest())), keep_for_indexing(
            distinct
        )


def _fit_index(
    distinct: DataFrame, min_cosine: float, target_recall: float, limit: int
) -> MultiIndex | None:
    """Fit the index on a sample of at most ``limit`` vectors, or return None for empty input."""
    max_label_count = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    if not max_label_count:
        return None
    n_codewords = np.clip(
        ceil(sqrt(max_label_count / _VECTORS_PER_CELL)), *_CODEWORD_LIMITS
    )
    sample = (
        bounded_sample(distinct, "node", limit).toArrow()["embedding"].combine_chunks()
    )
    training_vectors = max(
        (normalized for _, normalized in unit_vectors(sample)), key=len
    )
    return MultiIndex.fit(training_vectors, n_codewords, min_cosine, target_recall)


def _with_cells(distinct: DataFrame, index: MultiIndex) -> DataFrame:
    """Add ``cells``: the vector's primary cell, followed by the cells it probes."""

    @arrow_udf("array<bigint>")
    def find_nearby_cells(embeddings: pa.Array) -> pa.Array:
        positions, cell_lists = [], []
        for rows, normalized in unit_vectors(embeddings):
            positions.append(rows)
            for chunk in np.array_split(
                normalized, ceil(len(normalized) / _ROWS_PER_BATCH)
            ):
                cell_lists.append(to_list_array(*index.visits(chunk)))
        return pa.concat_arrays(cell_lists).take(np.concatenate(positions).argsort())

    pruned_cells = F.filter("cells", lambda cell: cell >= col("cells")[0])
    return distinct.withColumn("cells", find_nearby_cells("embedding")).withColumn(
        "cells", pruned_cells
    )


def _assign_to_strips(indexed: DataFrame, n_columns: int) -> DataFrame:
    """Return a row per vector and ``strip`` with its ``cells`` there and primary cell, ``home``."""
    grid_rows = array_distinct(transform("cells", lambda cell: floor(cell / n_columns)))
    return indexed.withColumn("row", explode(grid_rows)).select(
        concat_ws("/", size("embedding"), "row", col("label").cast("string")).alias(
            "strip"
        ),
        F.filter("cells", lambda cell: floor(cell / n_columns) == col("row")).alias(
            "cells"
        ),
        col("cells")[0].alias("home"),
        "node",
        "weight",
        "embedding",
    )


def _explode_cells(strips: DataFrame) -> DataFrame:
    """Return a row per vector and ``cell``, with ``resides`` marking its primary cell."""
    return strips.withColumn("number", explode("cells")).select(
        "strip",
        concat_ws("/", "number", "strip").alias("cell"),
        (col("number") == col("home")).alias("resides"),
        "node",
        "weight",
        "embedding",
    )


def _find_links(
    strips: DataFrame, min_cosine: float, tile_rows: int, keep: Materializer
) -> DataFrame:
    """Return partial link counts per ``node``, each with a ``root`` in the same component."""
    compare = partial(_compare_tiles, min_cosine=min_cosine)
    skewed_cells = keep(_find_skewed_cells(_explode_cells(strips), tile_rows))
    skewed_strips = broadcast_if_small(skewed_cells.select("strip").distinct())
    unskewed = _explode_cells(
        strips.join(skewed_strips, "strip", "anti").repartition("strip")
    )
    untiled_cells = unskewed.drop("strip").withColumn("side", lit(0))
    matches = map_colocated_groups(untiled_cells, "cell", compare, _MATCH_SCHEMA)
    if skewed_cells.isEmpty():
        return keep(matches)

    assignments = _explode_cells(strips.join(skewed_strips, "strip", "semi"))
    assignments = _with_skew_stats(
        _with_cores(assignments, skewed_cells, min_cosine, keep), tile_rows, keep
    )
    other_core_weight = col("in_core") - col("weight")
    n_core_links = when(col("resides"), other_core_weight).otherwise(
        col("residing_in_core")
    )
    core_matches = assignments.filter("is_core AND root IS NOT NULL").select(
        "node", "root", n_core_links
    )
    tile_matches = map_groups(_build_tiles(assignments), "tile", compare, _MATCH_SCHEMA)
    return keep(matches.union(tile_matches).union(core_matches))


def _find_skewed_cells(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Return cells with more than ``tile_rows`` vectors, each with a pivot ``node``.

    The pivot is a pseudo-random primary vector, so it probably belongs to the cluster causing the
    skew. It is null if the cell has no primary vectors.
    """
    pivot_node = min_by("node", when(col("resides"), xxhash64("node"))).alias("node")
    cells = assignments.groupBy("strip", "cell").agg(
        pivot_node, F.count("*").alias("present")
    )
    return cells.filter(col("present") > tile_rows)


def _with_cores(
    assignments: DataFrame,
    skewed_cells: DataFrame,
    min_cosine: float,
    keep: Materializer,
) -> DataFrame:
    """Add ``pivot`` and ``is_core`` for skewed cells, dropping those with no primary vectors."""
    primaries = assignments.filter("resides").select(
        "node", col("embedding").alias("pivot")
    )
    pivots = keep(skewed_cells.join(primaries, "node").select("cell", "pivot"))
    is_near_pivot = (
        _cosine("embedding", "pivot") >= sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
    )
    return (
        assignments.join(
            broadcast_if_small(skewed_cells.filter("node IS NULL")), "cell", "anti"
        )
        .join(broadcast_if_small(pivots), "cell", "left")
        .withColumn("is_core", isnotnull("pivot") & is_near_pivot.eqNullSafe(True))
    )


def _with_skew_stats(
    assignments: DataFrame, tile_rows: int, keep: Materializer
) -> DataFrame:
    """Add each skewed cell's number of ``chunks`` per kind, and its core's weights and root."""
    is_core = col("is_core")
    is_primary = col("resides")
    chunk_counts = (
        F.ceil(count_if(_is_chunk_kind(*kind)) / tile_rows) for kind in _CHUNK_KINDS
    )
    cell_stats = assignments.filter("pivot IS NOT NULL").groupBy("cell")
    cell_stats = cell_stats.agg(
        array(*chunk_counts).alias("chunks"),
        F.sum(when(is_core, col("weight"))).alias("in_core"),
        F.sum(when(is_core & is_primary, col("weight"))).alias("residing_in_core"),
        F.min(when(is_core & is_primary, col("node"))).alias("root"),
    )
    return assignments.join(broadcast_if_small(keep(cell_stats)), "cell", "left")


def _is_chunk_kind(is_core: bool, is_primary: bool) -> Column:
    return (col("is_core") == is_core) & (col("resides") == is_primary)


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """Build a tile for each pair of chunks in a cell, unless both are core or both are probes."""
    offset, chunk_ids, partner_ids = lit(0), [], []
    for kind_index, (is_core, is_primary) in enumerate(_CHUNK_KINDS):
        count = col("chunks")[kind_index]
        chunk_ids.append(
            when(
                _is_chunk_kind(is_core, is_primary),
                offset + pmod(xxhash64("node"), count),
            )
        )
        should_compare = (
            (count > 0) & (col("resides") | is_primary) & ~(col("is_core") & is_core)
        )
        partner_ids.append(
            when(should_compare, sequence(offset, offset + count - 1)).otherwise(
                array()
            )
        )
        offset += count
    other_chunks = when(isnull("chunks"), array(lit(0))).otherwise(concat(*partner_ids))
    pair = least("chunk", "other"), greatest("chunk", "other")
    return (
        assignments.withColumn("chunk", coalesce(*chunk_ids, lit(0)))
        .withColumn("other", explode(other_chunks))
        .select(
            concat_ws("/", *pair, "cell").alias("tile"),
            signum(col("chunk") - col("other")).cast("byte").alias("side"),
            "resides",
            "node",
            "weight",
            "embedding",
        )
    )


def _cosine(left: str, right: str) -> Column:
    """Return the cosine similarity, or null if the squared norms risk overflow or underflow.

    Vectors with a null similarity fall back to the tiled comparison.
    """

    def dot(left_col: str, right_col: str) -> Column:
        products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    sq_norm_product = dot(left, left) * dot(right, right)
    return when(
        sq_norm_product.between(1e-200, 1e200),
        dot(left, right) / F.sqrt(sq_norm_product),
    )


def _compare_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, min_cosine: float
) -> dict:
    tiles = (batch[start:stop] for start, stop in pairwise(bounds))
    roots, n_links = map(
        np.concatenate, zip(*(_compare_tile(tile, min_cosine) for tile in tiles))
    )
    nodes = batch["node"].to_numpy()
    return {
        "node": nodes[n_links > 0],
        "root": roots[n_links > 0],
        "n_links": n_links[n_links > 0],
    }


def _compare_tile(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component root and link count within one tile.

    Sides -1 and 1 are compared with each other; side 0 is compared with itself.
    """
    names = "node", "weight", "resides", "side"
    nodes, weights, is_primary, side = (
        tile[name].to_numpy(zero_copy_only=False) for name in names
    )
    ((rows, normalized),) = unit_vectors(tile["embedding"])
    roots = rows.copy()
    n_links = np.zeros_like(weights)
    primary_rows = rows[is_primary]
    for start in range(0, len(primary_rows), _ROWS_PER_BATCH):
        batch_rows = primary_rows[start : start + _ROWS_PER_BATCH]
        left, right = np.nonzero(normalized[batch_rows] @ normalized.T >= min_cosine)
        left = batch_rows[left]
        is_new_pair = (side[left] == -side[right]) & (
            ~is_primary[right] | (left < right)
        )
        left = left[is_new_pair]
        right = right[is_new_pair]
        np.add.at(n_links, left, weights[right])
        np.add.at(n_links, right, weights[left])
        roots = merge_roots(roots, left, right)
    return nodes[roots], n_links
