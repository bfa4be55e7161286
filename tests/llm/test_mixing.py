"""Test hierarchical token budgets against hand-computed values, and sampling to those budgets."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from crosstally.llm.mixing import Level, allocate_token_budget, mix
from crosstally.support.scratch import workspace
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_documents_df,
)
from tests.rows import table

LEVELS = [Level("lang", {"en": 3, "de": 1, "xx": 0}, other=1), Level("source", power=0)]


@pytest.mark.parametrize(
    "supplies, tokens, expected",
    [
        pytest.param([900, 900, 900, 900], 1000, [300, 300, 200, 200], id="by weight"),
        pytest.param(
            [100, 900, 900, 900], 1000, [100, 500, 200, 200], id="a sibling steps in"
        ),
        pytest.param(
            [100, 200, 900, 900], 1000, [100, 200, 350, 350], id="then the ancestors"
        ),
        pytest.param(
            [100, 200, 250, 900], 1000, [100, 200, 250, 450], id="shortages cascade"
        ),
        pytest.param([10, 20, 30, 40], 1000, [10, 20, 30, 40], id="all is not enough"),
        pytest.param(
            [900, 900, 900, 900], 7, [2, 2, 1, 2], id="rounding loses nothing"
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, supplies, tokens, expected
):
    paths = [["en", "a"], ["en", "b"], ["de", "a"], [None, None]]
    rows = [*zip(paths, supplies), (["xx", "a"], 900)]
    with workspace(spark, "test") as materialize:
        leaves_df = table(spark, "path array<string>, tokens bigint", rows)
        assert_rows_equal(
            allocate_token_budget(leaves_df, LEVELS, tokens, 1, materialize),
            zip(paths, expected),
        )


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    rows = [
        make_document(n, "w " * (n % 7 + 1), "en" if n < 28 else "de")
        for n in range(280)
    ]

    def sample_by_language(tokens, **options):
        sampled_df = mix(
            documents(spark, *rows), LEVELS, tokens=tokens, max_epochs=3, **options
        )
        sorted_rows = sampled_df.orderBy("token_offset").collect()
        return [
            [row for row in sorted_rows if row.lang == lang] for lang in ("en", "de")
        ]

    def get_doc_ids(sample, epoch=0):
        return [row.doc_id for row in sample if row.epoch == epoch]

    english, german = sample_by_language(400)
    for sample, budget in ((english, 300), (german, 100)):
        offsets = [*accumulate((row.n_taken for row in sample), initial=0)]
        assert offsets == [*(row.token_offset for row in sample), budget]
        assert all(row.n_taken == row.n_tokens for row in sample[:-1])
    assert (
        sorted(get_doc_ids(english, 0))
        == sorted(get_doc_ids(english, 1))
        == [*range(28)]
    )
    assert (
        get_doc_ids(english, 0) != get_doc_ids(english, 1)
        and 0 < len(get_doc_ids(english, 2)) < 28
    )

    assert get_doc_ids(sample_by_language(800, bucket_docs=5)[1])[
        : len(german)
    ] == get_doc_ids(german)
    assert {*get_doc_ids(sample_by_language(400, seed=1)[1])} != {*get_doc_ids(german)}


def test_samples_duplicates_and_null_keys_but_skips_empty_texts(spark):
    docs_df = documents(
        spark, *[make_document(None, "a b", None, None)] * 3, make_document(1, None)
    )
    assert_rows_equal(mix(docs_df, LEVELS, tokens=5).select("n_taken"), zip([2, 2, 1]))
    assert mix(make_documents_df(spark, EDGE_CASE_TEXTS[:3]), LEVELS).isEmpty()


def test_text_exceeding_budget_is_not_truncated(spark):
    text = "word " * 200_000
    sampled_df = mix(
        make_documents_df(spark, [text]), LEVELS, share=0.5, n_tokens=col("n_chars")
    )
    assert_rows_equal(
        sampled_df.select("text", "n_tokens", "n_taken"), [(text, 1_000_000, 500_000)]
    )
