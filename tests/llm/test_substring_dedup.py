"""Test substring deduplication against a brute-force lookup of all word windows."""

import random

import pytest

from crosstally.llm.substring_dedup import remove_repeats
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_documents_df,
    make_random_text,
    words_of,
)


def deduplicate_brute_force(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def make_overlapping_texts():
    """Build highly branching texts: overlapping excerpts, edited copies, periodic and binary texts."""
    rng = random.Random(5)
    source = make_random_text(0, 120).split()
    starts = (rng.randrange(90) for _ in range(12))
    excerpts = [
        f"{make_random_text(start + 1, 8)} {' '.join(source[start : start + 30])}"
        for start in starts
    ]
    edited = [
        " ".join(word if rng.random() < 0.97 else "x" for word in source)
        for _ in range(4)
    ]
    periodic = [
        f"{make_random_text(period + 200, period)}\n" * (30 // period + 1)
        for period in (1, 2, 5, 13)
    ]
    binary = [" ".join(rng.choices("ab", k=80)) for _ in range(4)]
    return [
        *excerpts,
        *edited,
        *periodic,
        *binary,
        *EDGE_CASE_TEXTS,
        *periodic,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("window, hash_bits", [(20, 63), (6, 63), (1, 63), (6, 7)])
def test_deduplication_is_exact_despite_hash_collisions(spark, window, hash_bits):
    texts = make_overlapping_texts()
    rows = remove_repeats(
        make_documents_df(spark, texts), window=window, hash_bits=hash_bits
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text)) for row in rows
    ]
    assert_rows_equal(actual, deduplicate_brute_force(texts, window))


def test_removes_long_duplicate_as_one_span_and_preserves_layout(spark):
    passage = make_random_text(1, 100_000)
    texts = [passage, f"Title\n\n{passage}\tlast  words\n", passage.upper()]
    rows = remove_repeats(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [passage, "Title\n\nlast  words\n", texts[2]]
    assert [row.spans for row in rows] == [None, [(1, 100_001)], None]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    first = make_random_text(1, 25)
    second = make_random_text(2, 25)
    rows = [(None, first), (7, first), (7, first), (9, first), (9, second), (3, None)]
    result_df = remove_repeats(documents(spark, *(make_document(*row) for row in rows)))
    expected = [(None, ""), (7, first), (7, first), (9, ""), (9, second), (3, None)]
    assert_rows_equal(result_df.select("doc_id", "text"), expected)
