"""Score texts with corpus language models. Noisy or out-of-domain text has high bits per byte."""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length

from crosstally.llm import context_tree
from crosstally.llm.support.documents import text, word_count
from crosstally.llm.support.tallies import (
    MAX_BROADCAST_KEYS,
    Lookup,
    count_keys,
    sum_lookup_values,
)
from crosstally.llm.support.words import Words
from crosstally.support.scratch import materialize, workspace

_END_TOKEN = 0


def score_texts(
    docs: DataFrame,
    held_out: Column,
    *,
    depth: int = 4,
    smoothing: float = 0.1,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score each full text with two language models trained on all rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out`` and the following, computed on the ASCII-lowercased text:

    - ``score``: the log10 probability of its bytes and end marker under context-tree weighting with
      contexts of up to ``depth`` bytes, also expressed as a code length in ``bits_per_byte``;
    - ``base_score``: the log10 probability of its tokens under a unigram model with additive
      ``smoothing`` and one out-of-vocabulary token. Tokens are the whitespace-separated words,
      identified by 64-bit hashes, plus an end token;
    - ``n_tokens``, how many were seen in training (``n_known``), and the total ``train_tokens``.

    Returns one row per input row, including duplicates and null ids; duplicates also count again in
    training. A null text is treated as empty, so only its end marker is scored. A null ``held_out``
    is treated as false. Without training rows every byte costs eight bits. Empty input returns no
    rows. Other columns are ignored.
    """
    rows = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), text()
    )
    extract_ngrams = partial(context_tree.grams_of, depth=depth)
    with workspace(docs.sparkSession, "scoring") as materializer:
        ngram_counts = materializer(count_keys(rows, extract_ngrams, ~col("held_out")))
        log_probs = materializer(context_tree.log_probabilities(ngram_counts, depth))
        token_counts = materializer(count_keys(rows, _tokenize, ~col("held_out")))
        unigrams, train_tokens = _fit_unigram_model(token_counts, smoothing)
        lookups = [
            Lookup(extract_ngrams, log_probs, ["score"]),
            Lookup(_tokenize, unigrams, ["n_known", "base_score"]),
        ]
        n_bytes = coalesce(octet_length("text"), lit(0))
        with_lengths = rows.withColumns(
            {"n_tokens": word_count() + 1, "n_symbols": n_bytes + 1}
        )
        scores = sum_lookup_values(
            with_lengths, lookups, materializer, broadcast_keys
        ).select(
            "doc_id",
            "held_out",
            "n_tokens",
            col("n_known").cast("bigint"),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            (-col("score") / log10(2) / col("n_symbols")).alias("bits_per_byte"),
        )
        return materialize(scores, "scores")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _fit_unigram_model(
    token_counts: DataFrame, smoothing: float
) -> tuple[DataFrame, int]:
    is_known = col("marked") > 0
    total, vocab_size = (
        token_counts.agg(F.sum("marked"), count_if(is_known)).fillna(0).first()
    )
    probability = (col("marked") + smoothing) / (total + smoothing * (vocab_size + 1))
    columns = {"n_known": is_known.cast("int"), "base_score": F.log10(probability)}
    return token_counts.withColumns(columns), total
