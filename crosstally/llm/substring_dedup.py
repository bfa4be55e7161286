"""Substring deduplication using a compacted De Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1. A passage that
occurs several times forms a path of repeated edges. Each non-branching path is processed as a
single span instead of window by window.

1. **Prefilter.** A window's *anchor* is its minimizer: the smallest hash of its short n-grams.
   Equal windows have equal anchors and adjacent windows usually share one, so counting anchors
   filters out unique text at a seventh of the cost of counting windows, with no false negatives.
2. **Graph construction.** The windows of the remaining *excerpts* are counted by hash, along with
   the edge that follows each one.
3. **Compaction.** A self-join finds the endpoints of non-branching paths. Joining those endpoints
   to the window positions gives every occurrence of each path.
4. **Verification.** The words at those positions are read again to compute a digest. A path whose
   occurrences differ contains a hash collision and falls back to per-window comparison.

Every table here grows with the corpus, so none is broadcast and the plan is the same at any size.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from crosstally.llm.support import documents
from crosstally.llm.support.arrays import row_indices, concat_ranges, run_bounds
from crosstally.llm.support.batches import map_texts
from crosstally.llm.support.documents import (
    EXCERPT_KEY_COLUMNS,
    EXCERPT_KEY_SCHEMA,
    KEY_COLUMNS,
    KEY_SCHEMA,
    take_keys,
    word_ranges,
)
from crosstally.llm.support.words import Words, ngram_hashes
from crosstally.support.scratch import Materializer, materialize, workspace
from crosstally.support.sizing import for_skewed_join

_DIGEST_BYTES = 16


def remove_repeats(
    docs: DataFrame, *, window: int = 20, hash_bits: int = 63
) -> DataFrame:
    """Remove every sequence of ``window`` words that duplicates one starting earlier.

    Words are split on whitespace and compared without normalisation. "Earlier" means a smaller
    ``doc_id``, or a lower position in the same text; all windows are evaluated against the original
    input. ``hash_bits`` affects only performance, since every span is verified.

    Returns every row with the deduplicated ``text``, the original word count ``n_words``,
    ``n_removed``, and the removed ``spans`` as word indices (null if none). Existing columns with
    those names are replaced and all others are preserved. Null, empty and short texts are
    unchanged. Null ids sort last. Rows with the same id and text are treated as one document and
    get the same result; other rows that share an id are ordered by a hash of their text. Empty
    input returns an empty DataFrame.
    """
    if window < 1 or not 1 <= hash_bits <= 63:
        raise ValueError("window must be positive, and hash_bits from 1 to 63")
    spark = docs.sparkSession
    with workspace(spark, "repeats") as checkpoint:
        with workspace(spark, "sieve") as step_checkpoint:
            excerpts = checkpoint(
                _find_candidate_excerpts(docs, window, step_checkpoint)
            )
        with workspace(spark, "graph") as step_checkpoint:
            paths = checkpoint(
                _compact_paths(
                    _build_edges(excerpts, window, hash_bits), window, step_checkpoint
                )
            )
        duplicate_spans = _find_duplicate_spans(
            _verify_spans(excerpts, paths, window, checkpoint)
        )
        spans_by_doc = materialize(
            _collect_spans(duplicate_spans, KEY_COLUMNS), "repeats"
        )
    return documents.remove_spans(docs, spans_by_doc)


def _find_candidate_excerpts(
    docs: DataFrame, window: int, checkpoint: Materializer
) -> DataFrame:
    """Return the excerpts covered by windows whose anchor occurs more than once."""
    texts = docs.select(*documents.key(), documents.text())
    schema = f"{KEY_SCHEMA}, start int, stop int, anchor bigint"
    anchors = checkpoint(
        map_texts(texts, partial(_extract_anchors, window=window), schema)
    )
    repeated_anchors = (
        anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates = checkpoint(
        _collect_spans(
            anchors.join(for_skewed_join(repeated_anchors), "anchor", "semi"),
            KEY_COLUMNS,
        )
    )
    return map_texts(
        texts.join(candidates, KEY_COLUMNS),
        _extract_excerpts,
        f"{EXCERPT_KEY_SCHEMA}, text string",
    )


def _build_edges(excerpts: DataFrame, window: int, hash_bits: int) -> DataFrame:
    """Return one edge per excerpt window. Rehashing on each use is cheaper than materializing."""
    schema = f"{EXCERPT_KEY_SCHEMA}, start int, edge bigint, following bigint"
    return map_texts(
        excerpts, partial(_extract_edges, window=window, hash_bits=hash_bits), schema
    )


def _compact_paths(
    edges: DataFrame, window: int, checkpoint: Materializer
) -> DataFrame:
    """Return each excerpt's spans on repeated non-branching paths, identified by first edge."""
    # Edge hashes are non-negative, so branches and dead ends get a negative key that never joins.
    has_unique_successor = (F.min("following") == F.max("following")) & (
        F.min("following") >= 0
    )
    join_key = when(has_unique_successor, F.min("following")).otherwise(
        bitwise_not("edge")
    )
    edge_counts = edges.groupBy("edge").agg(
        count("*").alias("uses"), join_key.alias("joint")
    )
    graph = checkpoint(edge_counts.filter("uses > 1"))

    # If an edge always follows another and has the same count, it has no other predecessor.
    predecessors = graph.select("joint", "uses", col("edge").alias("last"))
    successors = graph.select(
        col("edge").alias("joint"), "uses", col("edge").alias("first")
    )
    endpoints = (
        predecessors.join(successors, ["joint", "uses"], "full")
        .filter("first IS NULL OR last IS NULL")
        .select(coalesce("first", "last").alias("edge"), isnull("last").alias("begins"))
    )

    path_start = when(col("begins"), struct("start", col("edge").alias("path")))
    path_stop = when(~col("begins"), col("start") + window)
    starts, stops = (
        sort_array(collect_set(endpoint)) for endpoint in (path_start, path_stop)
    )
    spans = zip_with(starts, stops, lambda span, stop: span.withField("stop", stop))
    return (
        edges.join(checkpoint(endpoints), "edge")
        .groupBy(*EXCERPT_KEY_COLUMNS)
        .agg(spans.alias("spans"))
    )


def _verify_spans(
    excerpts: DataFrame, paths: DataFrame, window: int, checkpoint: Materializer
) -> DataFrame:
    """Add a content digest to each span, splitting paths with hash collisions into windows.

    In the result, equal windows always belong to equal spans.
    """

    def add_digests(spans: DataFrame) -> DataFrame:
        schema = (
            f"{EXCERPT_KEY_SCHEMA}, start int, stop int, path bigint, digest binary"
        )
        return checkpoint(
            map_texts(
                excerpts.join(spans, EXCERPT_KEY_COLUMNS), _compute_digests, schema
            )
        )

    spans = add_digests(paths)
    digest_counts = spans.groupBy("path").agg(
        count_distinct("digest").alias("readings")
    )
    colliding_paths = checkpoint(digest_counts.filter("readings > 1").select("path"))
    if colliding_paths.isEmpty():
        return spans
    windows = (
        spans.join(colliding_paths, "path", "semi")
        .withColumn("start", explode(sequence("start", col("stop") - window)))
        .withColumn("stop", col("start") + window)
    )
    window_spans = add_digests(_collect_spans(windows, EXCERPT_KEY_COLUMNS, "path"))
    return spans.join(colliding_paths, "path", "anti").unionByName(window_spans)


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return all but the first span for each digest, with document-relative word indices."""
    spans = spans.withColumns(
        {name: col("offset") + col(name) for name in ("start", "stop")}
    )
    position = struct(*KEY_COLUMNS, "start")
    first_occurrences = spans.groupBy("digest").agg(F.min(position).alias("source"))
    return spans.join(for_skewed_join(first_occurrences), "digest").filter(
        position > col("source")
    )


def _collect_spans(
    spans: DataFrame, key_columns: list[str], *extra_columns: str
) -> DataFrame:
    """Collect the distinct spans for each key into a sorted array.

    A text has fewer distinct spans than words, so the array size is bounded by the text length.
    """
    sorted_spans = sort_array(collect_set(struct("start", "stop", *extra_columns)))
    return spans.groupBy(*key_columns).agg(sorted_spans.alias("spans"))


def _extract_anchors(batch: pa.RecordBatch, window: int) -> dict:
    words = Words.of(batch["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    rows = row_indices(window_counts)
    starts = concat_ranges(0, window_counts)
    ngram_length = max(1, window * 2 // 5)
    rolling_min = hashes = ngram_hashes(words.hashes(), ngram_length).view(np.int64)
    for _ in range(window - ngram_length):
        rolling_min = np.minimum(rolling_min[:-1], rolling_min[1:])
    positions = words.bounds[rows] + starts
    anchors = rolling_min[positions]
    # Start a new run at each anchor occurrence, or periodic text would count its anchor only once.
    occurrence_ids = np.cumsum(hashes[positions + window - ngram_length] == anchors)
    runs = run_bounds(rows, anchors, occurrence_ids)
    run_starts = runs[:-1]
    return {
        **take_keys(batch, rows[run_starts]),
        "start": starts[run_starts],
        "stop": starts[runs[1:] - 1] + window,
        "anchor": anchors[run_starts],
    }


def _extract_excerpts(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    _, starts, stops = word_ranges(words, batch["spans"])
    return documents.excerpts(batch, words, starts, stops)


def _extract_edges(batch: pa.RecordBatch, window: int, hash_bits: int) -> dict:
    words = Words.of(batch["text"])
    window_counts = words.counts - window + 1
    rows = row_indices(window_counts)
    starts = concat_ranges(0, window_counts)
    hashes = ngram_hashes(words.hashes(), window)[words.bounds[rows] + starts]
    edges = (hashes >> (64 - hash_bits)).view(np.int64)
    next_edges = np.roll(edges, -1)
    next_edges[np.cumsum(window_counts) - 1] = -1
    return take_keys(batch, rows, EXCERPT_KEY_COLUMNS) | {
        "start": starts,
        "edge": edges,
        "following": next_edges,
    }


def _compute_digests(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    spans = batch["spans"].flatten()
    rows, starts, stops = word_ranges(words, batch["spans"])
    phrases = words.phrases(starts, stops)
    digests = [
        blake2b(phrase, digest_size=_DIGEST_BYTES).digest() for phrase in phrases
    ]
    fields = {name: spans.field(name) for name in ("start", "stop", "path")}
    return (
        take_keys(batch, rows, EXCERPT_KEY_COLUMNS)
        | fields
        | {"digest": pa.array(digests, pa.binary())}
    )
