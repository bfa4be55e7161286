"""Span-level language identification.

Each word's script determines its candidate languages, which are scored by naive Bayes over letter,
letter trigram and whole-word features. Viterbi decoding with a language-switch penalty then
segments the text, so a loanword stays in the surrounding span while a quotation gets its own.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from crosstally.llm.scripts import SCRIPT_COUNT, Alphabet, ScriptWords
from crosstally.llm.support import documents
from crosstally.llm.support.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    row_indices,
    row_sums,
    run_bounds,
    mix64,
)
from crosstally.llm.support.batches import (
    to_list_array,
    chunk_texts,
    to_struct_array,
    make_text_udf,
)
from crosstally.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, stop: int, lang: string>>"

# Maximum number of cells in the model's matrix of languages by hashed features.
_MODEL_CELLS = 2**24
_MAX_FEATURES = 2**18

# A language uses a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02
_SCRIPT_MISMATCH_SCORE = -1e4

# Smoothing weight for interpolating each language's probabilities with the mean of all languages.
_BACKGROUND_WEIGHT = 0.01

# Each letter contributes to several features, so scale their scores down to avoid overcounting.
_EVIDENCE_WEIGHT = 1 / 3

# Size of a decoding batch, in text bytes times the number of languages.
_DECODING_BUDGET = 32 * 1024 * 1024


@dataclass(frozen=True)
class LanguageModel:
    """Feature log-scores, log-priors and the scripts used by each language."""

    languages: list[str]
    alphabet: Alphabet
    weights: np.ndarray
    priors: np.ndarray
    is_written_in: np.ndarray


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit the model from feature counts over each full ``text``, grouped by ``lang``.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    examples = labelled.select(documents.text(), col("lang").cast("string"))
    examples = examples.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    max_languages = _MODEL_CELLS // (2 * SCRIPT_COUNT)
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values, so it does not name languages"
        )
    languages = list(doc_counts) or [UNDETERMINED]
    alphabet = Alphabet()
    n_features = min(_MAX_FEATURES, _MODEL_CELLS // len(languages) - SCRIPT_COUNT)

    counts = _count_features(examples, languages, alphabet, n_features)
    feature_probs, script_probs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [n_features])
    )
    mean = feature_probs.mean(axis=0)
    ratios = np.divide(
        feature_probs, mean, out=np.ones_like(feature_probs), where=mean > 0
    )
    weights = _EVIDENCE_WEIGHT * np.log(
        (1 - _BACKGROUND_WEIGHT) * ratios + _BACKGROUND_WEIGHT, dtype=np.float32
    )
    priors = np.log([doc_counts.get(language, 1) for language in languages])
    return LanguageModel(
        languages, alphabet, weights, priors, script_probs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = 15.0
) -> DataFrame:
    """Add each text's dominant language, a confidence score and its language spans.

    ``lang_pred`` is the language assigned the most letters, with ties broken by model order.
    ``score``, from 0 to 1, is the fraction of letters in that language's spans and scripts, times
    its posterior over those words. ``spans`` contain ``start``, ``stop`` (zero-based code point
    offsets) and ``lang``. ``switch_penalty`` is in nats.

    Existing columns with those names are overwritten and others preserved. Each row is classified
    by its text alone. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model had no training examples. Letters in a script that no language uses do
    not count towards any language's score.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        scored_chunks = [
            _score_words(model, texts[rows]) for rows in chunk_texts(texts)
        ]
        word_counts, starts, sizes, scripts, scores = map(
            np.concatenate, zip(*scored_chunks)
        )
        del scored_chunks
        rows = row_indices(word_counts)
        bounds = sizes_to_bounds(word_counts)
        scores[bounds[:-1][word_counts > 0]] += model.priors
        labels = viterbi_decode(scores, bounds, switch_penalty)

        letter_counts = np.zeros((len(texts), len(model.languages)))
        letter_counts.flat = np.bincount(
            rows * letter_counts.shape[1] + labels, sizes, letter_counts.size
        )
        top_labels = letter_counts.argmax(axis=1)
        in_top_language = (labels == top_labels[rows]) & model.is_written_in[
            labels, scripts
        ]
        coverage = row_sums(sizes * in_top_language, bounds) / np.maximum(
            letter_counts.sum(axis=1), 1
        )
        doc_scores = np.column_stack(
            [row_sums(column * in_top_language, bounds) for column in scores.T]
        )
        top_scores = doc_scores[np.arange(len(texts)), top_labels]

        runs = run_bounds(rows, labels)
        names = pa.array(model.languages)
        first_words, last_words = runs[:-1], runs[1:] - 1
        spans = to_struct_array(
            start=starts[first_words],
            stop=starts[last_words] + sizes[last_words],
            lang=names.take(labels[first_words]),
        )
        return to_struct_array(
            lang_pred=pc.if_else(word_counts > 0, names.take(top_labels), UNDETERMINED),
            score=coverage
            * np.exp(top_scores - np.logaddexp.reduce(doc_scores, axis=1)),
            spans=to_list_array(spans, np.searchsorted(first_words, bounds)),
        )

    predict_udf = make_text_udf(
        predict, _PREDICTION_SCHEMA, _DECODING_BUDGET // (len(model.languages) + 4)
    )
    return documents.with_fields(docs, predict_udf(documents.text()))


def _extract_features(words: ScriptWords, n_features: int) -> list[np.ndarray]:
    """Return hashed feature indices for each letter, its surrounding trigram and each word."""
    letters = words.points.astype(np.uint64)
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[words.point_bounds[:-1]] = next_letters[words.point_bounds[1:] - 1] = (
        ord(" ")
    )
    trigrams = mix64((prev_letters << 42) | (next_letters << 21) | letters)
    word_hashes = np.diff(
        np.cumsum(trigrams)[words.point_bounds[1:] - 1], prepend=np.uint64(0)
    )
    hashes = letters * GOLDEN_GAMMA, trigrams, word_hashes * GOLDEN_GAMMA
    return [((values >> 32) * n_features >> 32).view(np.int64) for values in hashes]


def _count_features(
    examples: DataFrame, languages: list[str], alphabet: Alphabet, n_features: int
) -> np.ndarray:
    """Return one row per language: feature counts followed by letter counts per script."""
    shape = len(languages), n_features + SCRIPT_COUNT

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64).ravel()
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_texts(batch["text"])
        ):
            words = alphabet.split(chunk["text"])
            language_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            word_offsets = np.repeat(language_ids * shape[1], np.diff(words.bounds))
            letter_offsets = np.repeat(word_offsets, words.sizes)
            for offsets, feature_ids in zip(
                (letter_offsets, letter_offsets, word_offsets),
                _extract_features(words, n_features),
            ):
                np.add.at(totals, offsets + feature_ids, 1)
            np.add.at(totals, word_offsets + n_features + words.scripts, words.sizes)
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    cell_counts = (
        examples.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    indices, sums = (column.to_numpy() for column in cell_counts.toArrow().columns)
    counts = np.zeros(shape, np.float32)
    counts.flat[indices] = sums
    return counts


def _score_words(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return word counts per text, and each word's start, length, script and language scores."""
    words = model.alphabet.split(texts)
    letter_ids, trigram_ids, word_ids = _extract_features(words, model.weights.shape[1])
    is_candidate = model.is_written_in | ~model.is_written_in.any(axis=0)
    scores = np.full(
        (len(word_ids), len(model.languages)), _SCRIPT_MISMATCH_SCORE, np.float32
    )
    for language, weights in enumerate(model.weights):
        if (matches_script := is_candidate[language][words.scripts]).any():
            cumulative_scores = np.cumsum(
                weights[letter_ids] + weights[trigram_ids], dtype=float
            )
            word_scores = (
                np.diff(cumulative_scores[words.point_bounds[1:] - 1], prepend=0)
                + weights[word_ids]
            )
            np.copyto(scores[:, language], word_scores, where=matches_script)
    starts = words.starts.astype(np.int32)
    sizes = words.sizes.astype(np.int32)
    return np.diff(words.bounds), starts, sizes, words.scripts, scores
