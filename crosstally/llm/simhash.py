"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007).

Fingerprint bits are assigned round-robin to bands. Two fingerprints within the Hamming radius
differ in at most that many bands, so they share a bucket for some band combination and no match is
missed. Buckets hold only distinct fingerprints, which are compared in :mod:`bit_slices`. Oversized
buckets are split into chunks, and each pair of chunks is compared in a separate tile. Tasks emit a
spanning forest rather than all matching pairs.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crosstally.llm.bit_slices import BITS, link_within_groups
from crosstally.llm.support import documents
from crosstally.llm.support.arrays import sizes_to_bounds, concat_ranges, row_sums
from crosstally.llm.support.batches import map_groups, make_text_udf
from crosstally.llm.support.components import LINK_SCHEMA, connected_components
from crosstally.llm.support.documents import KEY_COLUMNS
from crosstally.llm.support.words import Words
from crosstally.support.scratch import Materializer, materialize, workspace
from crosstally.support.sizing import broadcast_if_small, for_skewed_join

SHINGLE_WORDS = 4
RADIUS = 4
TILE_ROWS = 16_384

_SEED = 42
_MAX_MATCHING_BANDS = 4


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are n-grams of whitespace-separated words, ASCII-lowercased and joined by single
    spaces. A text with too few words is one shingle. Null texts and texts with no words hash to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, length=shingle_words), "bigint"
    )(text)


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each
    input row, including duplicates. Null texts and texts with no words are matched by fingerprint
    like any other. ``component_id`` is null only if every id in the group is null. Empty input
    returns no rows. Other columns are ignored. ``tile_rows`` limits the work per tile and never
    changes the result.
    """
    groups = _find_duplicate_groups(docs, shingle_words, radius, tile_rows)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicates` group, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text, and arbitrarily
    if both id and hash are equal.
    """
    is_leader = struct(*KEY_COLUMNS) == col("leader").dropFields("doc_id")
    groups = _find_duplicate_groups(docs, shingle_words, radius, tile_rows)
    key_counts = groups.groupBy(*KEY_COLUMNS, is_leader.alias("is_leader")).count()
    duplicates = materialize(key_counts.filter("count > 1 OR NOT is_leader"), "surplus")
    keyed = docs.select(*documents.key(), struct("*").alias("row"))
    deduped = keyed.join(
        broadcast_if_small(duplicates.select(*KEY_COLUMNS)), KEY_COLUMNS, "anti"
    )
    if not (tied_leaders := duplicates.filter("is_leader")).isEmpty():
        deduped = deduped.union(
            keyed.join(
                broadcast_if_small(tied_leaders), KEY_COLUMNS, "semi"
            ).dropDuplicates(KEY_COLUMNS)
        )
    return deduped.select("row.*")


def fingerprint_links(
    fingerprints: DataFrame,
    radius: int,
    materializer: Materializer,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be distinct and already materialized.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"radius must be from 0 to {BITS // 4 - 1}")
    fingerprint_col = col("fingerprint")
    masks = _band_masks(fingerprints.count(), radius, tile_rows // 4)
    buckets = [
        xxhash64(lit(mask), fingerprint_col.bitwiseAND(lit(mask))) for mask in masks
    ]
    bucketed = fingerprints.select(
        fingerprint_col, explode(array(*buckets)).alias("bucket")
    )
    chunk_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("chunks")
    )
    oversized_buckets = broadcast_if_small(
        materializer(chunk_counts.filter("chunks > 1"))
    )

    n_chunks = coalesce("chunks", lit(1))
    chunk_id = pmod(xxhash64(fingerprint_col), n_chunks)
    tile_id = xxhash64("bucket", least(chunk_id, "other"), greatest(chunk_id, "other"))
    tiles = (
        bucketed.join(oversized_buckets, "bucket", "left")
        .withColumn("other", explode(sequence(lit(0), n_chunks - 1)))
        .select(tile_id.alias("tile"), fingerprint_col)
    )
    return map_groups(
        tiles, "tile", partial(_find_batch_links, radius=radius), LINK_SCHEMA
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the key and id of its group's ``leader``."""
    fingerprint_col = fingerprint(documents.text(), shingle_words).alias("fingerprint")
    with workspace(docs.sparkSession, "simhash") as materializer:
        fingerprinted = materializer(
            docs.select("doc_id", *documents.key(), fingerprint_col)
        )
        fingerprints = materializer(fingerprinted.select("fingerprint").distinct())
        edges = materializer(
            fingerprint_links(fingerprints, radius, materializer, tile_rows)
        )
        roots = connected_components(edges, materializer).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = fingerprinted.join(
            broadcast_if_small(roots), "fingerprint", "left"
        )
        members = with_roots.withColumn("root", coalesce("root", "fingerprint"))
        leaders = members.groupBy("root").agg(
            F.min(struct(*KEY_COLUMNS, "doc_id")).alias("leader")
        )
        return materialize(
            members.join(for_skewed_join(leaders), "root").drop("root"), "groups"
        )


def _band_masks(n_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return a bitmask per combination of matching bands. More bands give more, smaller buckets."""
    for n_matching in range(1, _MAX_MATCHING_BANDS + 1):
        n_bands = radius + n_matching
        if n_fingerprints <= bucket_rows * 2 ** (BITS // n_bands * n_matching):
            break
    bands = [
        sum(1 << bit for bit in range(band, BITS, n_bands)) for band in range(n_bands)
    ]
    masks = [sum(combination) for combination in combinations(bands, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, length: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, length)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    bounds = sizes_to_bounds(counts)
    shingles = words.phrases(starts, starts + np.repeat(lengths, counts))
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64, len(starts)).view(np.int64)
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(BITS):
        bit_counts = row_sums((hashes >> bit) & 1, bounds)
        fingerprints |= (2 * bit_counts > counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def _find_batch_links(batch: pa.RecordBatch, bounds: np.ndarray, radius: int) -> dict:
    nodes = batch["fingerprint"].to_numpy()
    roots = nodes[link_within_groups(nodes, bounds, radius)]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
