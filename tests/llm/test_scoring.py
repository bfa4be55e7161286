"""Test context-tree weighting and the unigram baseline against reference implementations."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from crosstally.llm.scoring import score_texts
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    to_lowercase_bytes,
    make_documents_df,
    make_random_text,
)

TEXTS = [
    "The cat, the CAT",
    "the hat",
    "the hat",
    "then the rat",
    "ÉTÉ été",
    "the cap",
    *EDGE_CASE_TEXTS,
]


def extract_context_bits(text, depth):
    """Yield (in-byte prefix, preceding bytes, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + to_lowercase_bytes(text) + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], bits[n]) for n in range(8)
        )


def compute_weighted_probability(events, depth) -> Fraction:
    """Return the exact weighted probability of a sequence of (context, bit) events."""
    estimate = Fraction(1)
    counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if not depth:
        return estimate
    return (
        estimate
        + math.prod(
            compute_weighted_probability(child, depth - 1)
            for child in children.values()
        )
    ) / 2


def compute_tree_score(text, train_texts, depth):
    trees, probability = defaultdict(list), 1
    for prefix, *event in (
        entry
        for train_text in train_texts
        for entry in extract_context_bits(train_text, depth)
    ):
        trees[prefix].append(event)
    for prefix, *event in extract_context_bits(text, depth):
        probability *= compute_weighted_probability(
            [*trees[prefix], event], depth
        ) / compute_weighted_probability(trees[prefix], depth)
    return math.log10(probability)


@pytest.mark.parametrize("depth, broadcast_keys", [(4, 1000), (3, 12), (2, 0)])
def test_context_tree_and_unigram_scores_match_reference(spark, depth, broadcast_keys):
    train_texts = [text for doc_id, text in enumerate(TEXTS) if doc_id % 3]
    counts = Counter(
        token
        for text in train_texts
        for token in [*to_lowercase_bytes(text).split(), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id, text):
        tokens = [*to_lowercase_bytes(text).split(), None]
        score = compute_tree_score(text, train_texts, depth)
        token_stats = (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        bits_per_byte = -score * math.log2(10) / (len(to_lowercase_bytes(text)) + 1)
        return (
            doc_id,
            doc_id % 3 == 0,
            *token_stats,
            unigram_score,
            score,
            bits_per_byte,
        )

    options = {"depth": depth, "broadcast_keys": broadcast_keys}
    result_df = score_texts(
        make_documents_df(spark, TEXTS), col("doc_id") % 3 == 0, **options
    )
    assert_rows_equal(result_df, [build_expected_row(*row) for row in enumerate(TEXTS)])


def test_familiar_text_scores_better_than_random_text_or_trailing_noise(spark):
    sentence = "the quick brown fox jumps over the lazy dog "
    texts = [
        sentence * 200,
        sentence * 20_000,
        sentence * 20_000 + "qzx",
        make_random_text(0, 50),
    ]
    rows = (
        score_texts(make_documents_df(spark, texts), col("doc_id") > 0)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[1].bits_per_byte < 0.2 and rows[3].bits_per_byte > 5
    assert rows[2].score < rows[1].score - 5


def test_empty_training_set_scores_eight_bits_per_byte_and_preserves_rows(spark):
    docs_df = documents(
        spark, make_document(None, "ab"), make_document(1, None), make_document(1, None)
    )
    result_df = score_texts(docs_df, lit(True)).select(
        "doc_id", "train_tokens", "bits_per_byte"
    )
    assert_rows_equal(result_df, [(None, 0, 8.0), (1, 0, 8.0), (1, 0, 8.0)])
