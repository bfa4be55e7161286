"""Benchmark decontamination: remove passages that overlap test items from training texts."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from crosstally.llm.suffix_automaton import SuffixAutomaton
from crosstally.llm.support import documents
from crosstally.llm.support.arrays import (
    sizes_to_bounds,
    row_indices,
    concat_ranges,
    run_bounds,
)
from crosstally.llm.support.batches import (
    to_list_array,
    map_colocated_groups,
    map_texts,
    chunk_texts,
    to_ragged,
    to_struct_array,
)
from crosstally.llm.support.documents import (
    EXCERPT_KEY_COLUMNS,
    EXCERPT_KEY_SCHEMA,
    KEY_COLUMNS,
    KEY_SCHEMA,
    take_keys,
)
from crosstally.llm.support.words import Words, alphanumeric
from crosstally.llm.window_sieve import WindowSieve, WindowExtractor, item_windows
from crosstally.support.scratch import Materializer, materialize, workspace
from crosstally.support.sizing import broadcast_if_small, for_skewed_join

SHARD_BYTES = 4 * 1024 * 1024

# A shard's excerpts are split into parts of about this size, each with a copy of its automaton.
PART_BYTES = 16 * 1024 * 1024

_ITEM_BYTES_PER_BLOCK = 8

_SPANS = "array<struct<start: int, stop: int>>"
_MATCH_SCHEMA = f"{KEY_SCHEMA}, spans {_SPANS}, item_ids array<string>"
_FINDER_SCHEMA = "shard bigint, parts bigint, finder binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    min_words: int = 10,
    min_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove passages matching ``min_words``, or a ``min_coverage`` fraction, of an item's words.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased, so matching ignores ASCII punctuation and case. Items are
    sharded into suffix automata of about ``shard_bytes`` of text each. With multiple shards, the
    automata are built on executors, and one prefilter pass reduces the corpus to candidate
    excerpts. Each automaton then scans only the excerpts containing one of its word windows.
    Sharding does not affect the result.

    Returns every row with the cleaned ``text``, its original ``n_words``, ``n_removed``, the
    removed ``spans`` as word indices (null if none) and the sorted, distinct ``item_ids`` as
    strings. Overlapping or adjacent passages are merged into one span. Existing columns with those
    names are overwritten and others preserved. Null and empty texts are unchanged, and null and
    empty items match nothing. Matches of an item with a null id are removed but not listed.
    Duplicate rows and rows with a null document id are processed normally. Empty ``items`` leaves
    all texts unchanged, and empty ``docs`` returns no rows.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    texts = docs.select(*documents.key(), lit(0).alias("offset"), documents.text())
    items = items.select(col("item_id").cast("string"), documents.text())
    extract_windows = partial(
        _tokenize_with_window_sizes, min_words=min_words, min_coverage=min_coverage
    )
    with workspace(docs.sparkSession, "decontamination") as keep:
        items = keep(items.where(col("text") != "").distinct())
        item_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
        if (n_shards := ceil(item_bytes / shard_bytes)) > 1:
            prefilter = WindowSieve.of(
                items, extract_windows, ceil(item_bytes / _ITEM_BYTES_PER_BLOCK)
            )
            excerpts = keep(_find_candidate_excerpts(texts, prefilter))
            items = items.withColumn(
                "shard", pmod(xxhash64("item_id", "text"), lit(n_shards))
            )
            routed = keep(_route_to_shards(excerpts, items, prefilter, extract_windows))
            matches = _matches_by_shard(routed, items, extract_windows, keep)
        else:
            matcher = _ItemMatcher(items.toArrow(), extract_windows)
            matches = keep(map_texts(texts, matcher.matches, _MATCH_SCHEMA))
        agg_exprs = [
            sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
            for name in ("spans", "item_ids")
        ]
        doc_matches = matches.groupBy(*KEY_COLUMNS).agg(*agg_exprs)
        merged_spans = arrow_udf(_merge_spans, _SPANS)("spans")
        doc_matches = materialize(
            doc_matches.withColumn("spans", merged_spans), "leaks"
        )
    cleaned = documents.remove_spans(
        docs, broadcast_if_small(doc_matches), alphanumeric
    )
    return cleaned.withColumn("item_ids", coalesce("item_ids", array()))


def _find_candidate_excerpts(texts: DataFrame, prefilter: WindowSieve) -> DataFrame:
    """Return the excerpts covered by word windows that pass the prefilter."""
    # Referencing the module in the closure would pickle all of it, with imports executors may lack.
    extract_excerpts = documents.excerpts

    def extract_candidates(batch: pa.RecordBatch) -> dict:
        words = _tokenize_normalized(batch["text"])
        return extract_excerpts(batch, words, *prefilter.passing(words))

    return map_texts(texts, extract_candidates, f"{EXCERPT_KEY_SCHEMA}, text string")


def _route_to_shards(
    excerpts: DataFrame,
    items: DataFrame,
    prefilter: WindowSieve,
    extract_windows: WindowExtractor,
) -> DataFrame:
    """Return one row per excerpt and ``shard`` that have a window hash in common."""

    def hash_item_windows(batch: pa.RecordBatch) -> dict:
        rows, hashes, _ = item_windows(*extract_windows(batch["text"]))
        return {"shard": batch["shard"].take(rows), "window": hashes.view(np.int64)}

    def hash_excerpt_windows(batch: pa.RecordBatch) -> dict:
        words = _tokenize_normalized(batch["text"])
        _, starts, hashes = zip(*prefilter.passing_by_width(words))
        rows = row_indices(words.counts)[np.concatenate(starts)]
        return {
            **take_keys(batch, rows, EXCERPT_KEY_COLUMNS),
            "window": np.concatenate(hashes).view(np.int64),
        }

    shard_hashes = map_texts(
        items, hash_item_windows, "shard bigint, window bigint"
    ).distinct()
    excerpt_hashes = map_texts(
        excerpts, hash_excerpt_windows, f"{EXCERPT_KEY_SCHEMA}, window bigint"
    )
    routes = (
        excerpt_hashes.join(for_skewed_join(shard_hashes), "window")
        .select(*EXCERPT_KEY_COLUMNS, "shard")
        .distinct()
    )
    return excerpts.distinct().join(routes, EXCERPT_KEY_COLUMNS)


def _matches_by_shard(
    routed: DataFrame,
    items: DataFrame,
    extract_windows: WindowExtractor,
    keep: Materializer,
) -> DataFrame:
    """Match each routed excerpt against its shard's automaton.

    Each required automaton is built once, then shuffled to every part of its shard and sorted
    ahead of that part's excerpts.
    """
    schema = to_arrow_schema(DataType.fromDDL(_MATCH_SCHEMA))

    def build_matchers(batch: pa.RecordBatch, bounds: np.ndarray) -> dict:
        groups = (pa.table(batch[start:stop]) for start, stop in pairwise(bounds))
        serialized = [
            cloudpickle.dumps(_ItemMatcher(group, extract_windows)) for group in groups
        ]
        return {
            **take_keys(batch, bounds[:-1], ["shard", "parts"]),
            "finder": pa.array(serialized),
        }

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = None
        for batch in batches:
            group_ids = np.cumsum(
                batch["finder"].is_valid().to_numpy(zero_copy_only=False)
            )
            for run in (
                batch[start:stop] for start, stop in pairwise(run_bounds(group_ids))
            ):
                if run["finder"][0].is_valid:
                    matcher = cloudpickle.loads(run["finder"][0].as_py())
                    run = run[1:]
                for chunk in chunk_texts(run["text"]):
                    yield pa.record_batch(matcher.matches(run[chunk])).cast(schema)

    text_bytes = F.sum(octet_length("text"))
    part_counts = keep(
        routed.groupBy("shard").agg(F.ceil(text_bytes / PART_BYTES).alias("parts"))
    )
    n_shards, n_parts = (
        count or 1 for count in part_counts.agg(F.count("*"), F.sum("parts")).first()
    )
    part_counts = broadcast_if_small(part_counts)
    shard_items = items.join(part_counts, "shard").repartition(n_shards, "shard")
    matchers = map_colocated_groups(
        shard_items, "shard", build_matchers, _FINDER_SCHEMA
    )
    salted = routed.join(part_counts, "shard").withColumn(
        "part", pmod(xxhash64(*EXCERPT_KEY_COLUMNS), "parts")
    )
    return (
        matchers.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .unionByName(salted, allowMissingColumns=True)
        .repartition(n_parts, "shard", "part")
        .sortWithinPartitions("shard", "part", isnull("finder"))
        .mapInArrow(match_partition, _MATCH_SCHEMA)
    )


class _ItemMatcher:
    """Matches texts against test items using a suffix automaton and a word-to-id vocabulary."""

    def __init__(self, items: pa.Table, extract_windows: WindowExtractor) -> None:
        words, window_sizes = extract_windows(items["text"].combine_chunks())
        self._numbers: dict[bytes, int] = {}
        tokens = [
            self._numbers.setdefault(word, len(self._numbers))
            for word in words.spellings()
        ]
        sequences = [tokens[start:stop] for start, stop in pairwise(words.bounds)]
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self._item_ids = items["item_id"].to_pylist()
        self._hashes = pd.Index(np.unique(words.hashes()))
        self._narrowest = min(window_sizes[words.counts > 0], default=1)

    def matches(self, batch: pa.RecordBatch) -> dict:
        """Return one row for each run of in-vocabulary words that contains an item window."""
        words = _tokenize_normalized(batch["text"])
        rows, run_starts, sizes = self._known_runs(words)
        tokens = [
            self._numbers.get(word, -1)
            for word in words.spellings(concat_ranges(run_starts, sizes))
        ]
        offsets = batch["offset"].to_numpy()[rows] + run_starts - words.bounds[rows]
        matched_runs, spans, item_ids = [], [], []
        for run, (start, stop) in enumerate(pairwise(sizes_to_bounds(sizes).tolist())):
            run_spans, items = self._automaton.find(tokens[start:stop])
            if run_spans:
                offset = offsets[run]
                matched_runs.append(run)
                spans.append(
                    [
                        (offset + span_start, offset + span_stop)
                        for span_start, span_stop in run_spans
                    ]
                )
                item_ids.append([*{self._item_ids[item] for item in items} - {None}])
        return {
            **take_keys(batch, rows[matched_runs]),
            "spans": pa.array(spans, _SPANS_TYPE),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }

    def _known_runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and length of each in-vocabulary run long enough for a window.

        An out-of-vocabulary word resets the automaton to its root, so the rest can be skipped.
        """
        rows = row_indices(words.counts)
        in_vocab = self._hashes.get_indexer(words.hashes()) >= 0
        bounds = run_bounds(rows, in_vocab)
        run_starts, sizes = bounds[:-1], np.diff(bounds)
        is_candidate = in_vocab[run_starts] & (sizes >= self._narrowest)
        return (
            rows[run_starts[is_candidate]],
            run_starts[is_candidate],
            sizes[is_candidate],
        )


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans within each sorted list."""
    flat, bounds = to_ragged(spans)
    row_offsets = row_indices(np.diff(bounds)) << 32
    starts, stops = (flat.field(name).to_numpy() for name in ("start", "stop"))
    max_stops = np.maximum.accumulate(row_offsets + stops)
    runs = run_bounds(np.cumsum(row_offsets + starts > np.append(-1, max_stops[:-1])))
    merged = to_struct_array(
        start=starts[runs[:-1]], stop=(max_stops - row_offsets)[runs[1:] - 1]
    )
    return to_list_array(merged, np.searchsorted(runs, bounds)).cast(_SPANS_TYPE)


def _tokenize_with_window_sizes(
    items: pa.Array, min_words: int, min_coverage: float
) -> tuple[Words, np.ndarray]:
    words = _tokenize_normalized(items)
    return words, np.clip(np.ceil(words.counts * min_coverage), 1, min_words).astype(
        int
    )


def _tokenize_normalized(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), alphanumeric)
