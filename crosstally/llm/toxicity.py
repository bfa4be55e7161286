"""Toxicity scoring with positive-unlabelled (PU) learning: only some toxic texts are labelled.

Features are hashed words and word prefixes, which act as stems shared across inflections. Term
frequencies are capped at three, and each repeated term also gets an indicator feature.
Counts are not normalized by text length, so a long text cannot dilute a toxic term.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, try_divide, xxhash64, zeroifnull

from crosstally.llm.pu_learning import Examples, sigmoid, train
from crosstally.llm.support import documents
from crosstally.llm.support.arrays import row_indices, run_bounds
from crosstally.llm.support.batches import (
    to_list_array,
    to_ragged,
    to_struct_array,
    make_text_udf,
)
from crosstally.llm.support.tallies import count_keys
from crosstally.llm.support.words import Words, alphanumeric, hash_slices
from crosstally.support.scratch import Materializer, workspace
from crosstally.support.sizing import broadcast_if_small, fits_broadcast

_STEM_BYTES = range(4, 9)

# Cap term frequency so that a weakly predictive word cannot flag every long text as toxic.
_MAX_TERM_FREQUENCY = 3

# Width of a feature hash. The remaining high bits hold the row index during deduplication.
_FEATURE_BITS = 44

# Feature selection thresholds: lift in confirmed texts, and log-likelihood ratio in nats.
_MIN_LIFT = 2
_MIN_EVIDENCE = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: features with non-zero weights, with the intercept as last weight."""

    features: pd.Index
    weights: np.ndarray


def fit(
    docs: DataFrame, is_confirmed: Column, prior: float, *, sample_rows: int = 50_000
) -> ToxicityModel:
    """Fit a model using confirmed toxic texts as positives and all texts as unlabelled data.

    Texts are deduplicated, and a text is confirmed if any of its duplicates is. ``prior`` is the
    fraction of distinct texts that are toxic, confirmed or not. Features are selected by document
    frequency over the full corpus, with no limit on their number. Weights are fitted by
    :mod:`pu_learning` on at most ``sample_rows`` confirmed texts and as many unlabelled ones,
    sampled by text hash.

    A null ``is_confirmed`` is treated as false, and a null text has no features. If there are no
    confirmed texts, as with empty input, every score equals the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    confirmed = col("confirmed")
    text_hash = xxhash64(documents.text()).alias("identity")
    rows = docs.select(
        text_hash, documents.text(), is_confirmed.eqNullSafe(True).alias("confirmed")
    )
    with workspace(docs.sparkSession, "toxicity") as checkpoint:
        aggregations = F.max(confirmed).alias("confirmed"), count("*").alias("copies")
        text_stats = checkpoint(rows.groupBy("identity").agg(*aggregations))
        base_rate = text_stats.agg(avg(confirmed.cast("int"))).first()[0]
        if not base_rate:
            return ToxicityModel(
                pd.Index([], dtype="int64"), np.log([prior / (1 - prior)])
            )
        texts = _deduplicate_texts(rows, text_stats, checkpoint)
        samples = [
            checkpoint(
                documents.bounded_sample(
                    pool.select("identity"), "identity", sample_rows
                )
            )
            for pool in (text_stats.where(confirmed), text_stats)
        ]
        sampled_texts = texts.join(
            broadcast_if_small(samples[0].union(samples[1])), "identity", "semi"
        )
        candidates = checkpoint(
            _select_informative_features(
                count_keys(texts, _extract_features, confirmed), base_rate
            )
        )
        if not fits_broadcast(candidates):
            # Features absent from the samples get zero weight, so dropping them changes no score.
            candidates = candidates.join(
                count_keys(sampled_texts, _extract_features, confirmed), "key", "semi"
            )
        features = pd.Index(np.sort(candidates.toArrow()["key"].to_numpy()))
        weights = train(
            *_collect_samples(sampled_texts, samples, features, checkpoint),
            prior,
            len(features),
        )
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], np.append(weights[nonzero], weights[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column from 0 to 1, where 0.5 or more means toxic.

    Each row is scored independently on its full text. Null and empty texts get the lowest score.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        margins = _build_examples(texts, model.features).margins(model.weights)
        return to_struct_array(score=sigmoid(margins))

    return documents.with_fields(
        docs, make_text_udf(predict, "score double")(documents.text())
    )


def _deduplicate_texts(
    rows: DataFrame, text_stats: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return one row per text, aggregating and materializing only the texts with duplicates."""
    duplicate_ids = broadcast_if_small(
        checkpoint(text_stats.where("copies > 1").select("identity"))
    )
    duplicate_groups = rows.join(duplicate_ids, "identity", "semi").groupBy(
        "identity", "text"
    )
    merged = checkpoint(duplicate_groups.agg(F.max("confirmed").alias("confirmed")))
    return rows.join(duplicate_ids, "identity", "anti").unionByName(merged)


def _collect_samples(
    texts: DataFrame,
    samples: list[DataFrame],
    features: pd.Index,
    checkpoint: Materializer,
) -> list[Examples]:
    """Collect each sample's examples, sorted by text hash to be independent of partitioning."""

    def encode_batch(batch: pa.Array) -> pa.ListArray:
        examples = _build_examples(batch, features)
        return to_list_array(examples.features, examples.bounds)

    def collect_examples(sample: DataFrame) -> Examples:
        rows = encoded.join(sample, "identity", "semi").toArrow().sort_by("identity")
        feature_indices, bounds = to_ragged(rows["features"].combine_chunks())
        return Examples(feature_indices.to_numpy(), bounds)

    features_col = make_text_udf(encode_batch, "array<int>")("text").alias("features")
    encoded = checkpoint(texts.select("identity", features_col))
    return [collect_examples(sample) for sample in samples]


def _select_informative_features(frequencies: DataFrame, base_rate: float) -> DataFrame:
    """Select features by the lift and log-likelihood ratio of their confirmation rate."""

    def llr_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(observed * log(try_divide(observed, expected)))

    total, positives = col("seen"), col("marked")
    llr = llr_term(positives, total * base_rate) + llr_term(
        total - positives, total * (1 - base_rate)
    )
    is_candidate = (positives > 1) & (
        positives * (1 - base_rate) >= _MIN_LIFT * (total - positives) * base_rate
    )
    return frequencies.where(is_candidate & (llr > _MIN_EVIDENCE)).select("key")


def _extract_features(
    texts: pa.Array, max_count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's feature hashes as a ragged array, each at most ``max_count`` times."""
    words = Words.of(pc.ascii_lower(texts), alphanumeric)
    row_keys = row_indices(words.counts).view(np.uint64) << _FEATURE_BITS
    row_bits = 64 - _FEATURE_BITS
    packed_keys = [row_keys | (words.hashes() >> row_bits)]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(words.stops - words.starts > size)
        stems = ~hash_slices(
            words.data, words.starts[long_words], np.full(len(long_words), size)
        )
        packed_keys.append(row_keys[long_words] | (stems >> row_bits))
    sorted_keys = np.sort(np.concatenate(packed_keys))
    runs = run_bounds(sorted_keys)
    unique_keys = sorted_keys[runs[:-1]]
    counts = np.diff(runs)
    term_features = np.repeat(unique_keys, np.minimum(counts, max_count))
    repeat_features = unique_keys[counts > 1] ^ 1
    features = np.sort(np.concatenate([term_features, repeat_features]))
    bounds = np.searchsorted(
        features >> _FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return (features & (2**_FEATURE_BITS - 1)).view(np.int64), bounds


def _build_examples(texts: pa.Array, vocabulary: pd.Index) -> Examples:
    features, bounds = _extract_features(texts, _MAX_TERM_FREQUENCY)
    feature_indices = vocabulary.get_indexer(features)
    matched = np.flatnonzero(feature_indices >= 0)
    return Examples(feature_indices[matched], np.searchsorted(matched, bounds))
