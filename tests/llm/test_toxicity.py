"""Test positive-unlabelled (PU) learning of toxicity. The insults are made-up words."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from crosstally.llm import pu_learning, toxicity
from crosstally.llm.support.arrays import sizes_to_bounds
from crosstally.support import sizing
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_documents_df,
    make_random_text,
)


def make_examples(matrix):
    return pu_learning.Examples(
        np.nonzero(matrix)[1], sizes_to_bounds(matrix.sum(axis=1))
    )


def test_correct_class_prior_recovers_unlabelled_positives():
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < 0.4
    informative_features = (
        rng.random((6000, 6)) < np.where(is_positive, 0.6, 0.05)[:, None]
    )
    matrix = np.hstack([informative_features, rng.random((6000, 200)) < 0.05])
    positives = matrix[:300][is_positive[:300]]
    unlabelled = matrix[300:3000]

    def compute_accuracy(prior):
        weights = pu_learning.train(
            make_examples(positives), make_examples(unlabelled), prior, 206
        )
        return np.mean(
            (make_examples(matrix[3000:]).margins(weights) > 0) == is_positive[3000:]
        )

    assert compute_accuracy(0.4) > 0.93 and compute_accuracy(0.04) < 0.75


def test_detects_unlabelled_and_unseen_insults_at_any_position(spark):
    def make_text(seed):
        insult = (
            f"{('zorq', 'yuxw')[seed % 2]}{make_random_text(seed, 1)}"
            if seed % 5 == 0
            else ""
        )
        return f"{make_random_text(seed, 20)} {insult} and so on"

    train_df = make_documents_df(spark, [*map(make_text, range(600)), *EDGE_CASE_TEXTS])
    is_confirmed = when((col("doc_id") % 15 == 0) & (col("doc_id") < 600), True)
    model = toxicity.fit(train_df, is_confirmed, 0.2, sample_rows=500)
    cases = [(make_text(seed), seed % 5 == 0) for seed in range(600, 700)]
    cases += [
        (f"{make_random_text(1, 100_000)} ZORQING!", True),
        *((text, False) for text in EDGE_CASE_TEXTS * 2),
    ]
    scored_df = toxicity.score(
        documents(spark, *(make_document(None, text) for text, _ in cases)), model
    )
    assert_rows_equal(scored_df.select("text", col("score") >= 0.5), cases)


def test_repeated_insult_increases_score_until_saturation(spark):
    texts = [f"{make_random_text(i, 20)} {'' if i % 5 else 'zorq'}" for i in range(300)]
    model = toxicity.fit(make_documents_df(spark, texts), col("doc_id") % 10 == 0, 0.2)
    scored_df = toxicity.score(
        make_documents_df(spark, ["zorq " * count for count in (0, 1, 2, 3, 500)]),
        model,
    )
    score_0, score_1, score_2, score_3, score_500 = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert score_0 < 0.5 < score_1 < score_2 < score_3 == score_500


def fit_with_long_texts(spark, *long_texts, **options):
    """Fit a model on short texts plus `long_texts`, labelling every second toxic text as positive."""
    texts = [f"{make_random_text(i, 20)} {'' if i % 5 else 'zorq'}" for i in range(300)]
    is_confirmed = col("doc_id") % when(col("doc_id") < 300, 10).otherwise(2) == 0
    return toxicity.fit(
        make_documents_df(spark, [*texts, *long_texts]), is_confirmed, 0.2, **options
    )


def assert_same_model(left, right):
    assert left.features.equals(right.features) and np.array_equal(
        left.weights, right.weights
    )


def test_duplicates_of_long_toxic_text_count_once(spark):
    benign_text = make_random_text("long", 2000)
    baseline_model, duplicates_model = (
        fit_with_long_texts(spark, *[f"{benign_text} zorq"] * copies)
        for copies in (1, 300)
    )
    scored_df = toxicity.score(
        make_documents_df(spark, ["zorq", benign_text]), duplicates_model
    )
    assert_rows_equal(
        scored_df.select("doc_id", col("score") >= 0.5), [(0, True), (1, False)]
    )
    assert_same_model(baseline_model, duplicates_model)


def test_every_insult_in_large_vocabulary_increases_score(spark):
    insults = [f"{i:04d}" for i in range(3000)]
    toxic_texts = [" ".join([*insults[i % 100 :: 100], f"x{i}"]) for i in range(500)]
    train_df = make_documents_df(
        spark, [*toxic_texts, *(make_random_text(i, 20) for i in range(2000))]
    )
    model = toxicity.fit(train_df, col("doc_id") < 500, 0.2)
    scored_df = toxicity.score(make_documents_df(spark, ["", *insults]), model).orderBy(
        "doc_id"
    )
    empty_text_score, *scores = (row.score for row in scored_df.collect())
    assert min(scores) > empty_text_score


def test_model_is_unchanged_when_features_exceed_broadcast_limit(spark, monkeypatch):
    long_texts = [f"{make_random_text(-(i // 6), 50)} zorq {i}" for i in range(60)] * 2
    broadcast_model = fit_with_long_texts(spark, *long_texts, sample_rows=15)
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    assert len(broadcast_model.features) > 0
    assert_same_model(
        broadcast_model, fit_with_long_texts(spark, *long_texts, sample_rows=15)
    )


def test_scores_equal_prior_without_labelled_positives(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    scored_df = toxicity.score(docs_df, toxicity.fit(docs_df, lit(False), 0.25))
    assert_rows_equal(scored_df.select("score").distinct(), [(0.25,)])
    with pytest.raises(ValueError, match="prior"):
        toxicity.fit(docs_df, lit(True), 1.0)
