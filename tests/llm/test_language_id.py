"""Test language spans on synthetic languages, and Viterbi decoding against exhaustive search."""

from itertools import pairwise, product

import numpy as np
import pytest

from crosstally.llm import language_id
from crosstally.llm.support.arrays import sizes_to_bounds
from crosstally.llm.viterbi import viterbi_decode
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_document,
    documents,
    make_documents_df,
    make_random_text,
)

ALPHABETS = {"one": "aeioklmnp", "two": "aeiorstvé", "cyr": "абвгдежзи"}


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        make_document(None, make_random_text(0, 3000, letters), lang)
        for lang, letters in ALPHABETS.items()
    ]
    invalid_rows = [
        make_document(1, make_random_text(1, 50), None),
        make_document(2, None, "none"),
        make_document(3, "12", "num"),
    ]
    model = language_id.fit(documents(spark, *rows, *invalid_rows))
    assert model.languages == sorted(ALPHABETS)
    return lambda *texts: sorted(
        language_id.identify_languages(make_documents_df(spark, texts), model).collect()
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(0)
    bounds = sizes_to_bounds(rng.integers(0, 7, 60))
    scores = rng.integers(-4, 4, (bounds[-1], 3)).astype(float)
    labels = viterbi_decode(scores, bounds, 2.0)

    def score_path(start, path):
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(scores[pos, label] for pos, label in enumerate(path, start))
            - 2 * switches
        )

    for start, stop in pairwise(bounds):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(start, labels[start:stop]) == best_score


def test_multilingual_text_has_one_span_per_passage(identify):
    segments = [("one", 30), ("two", 60), ("cyr", 1), ("one", 15)]
    passages = [
        make_random_text(size, size, ALPHABETS[lang]).upper() for lang, size in segments
    ]
    (row,) = identify("😀 " + ". ".join(passages))
    actual = [(lang, row.text[start:stop]) for start, stop, lang in row.spans]
    assert actual == [(lang, passage) for (lang, _), passage in zip(segments, passages)]
    assert row.lang_pred == "two" and 0.45 < row.score < 0.7


def test_single_loanword_does_not_switch_language(identify):
    context = make_random_text(5, 20, ALPHABETS["one"])
    (row,) = identify(f"{context} rast {context}")
    assert len(row.spans) == 1 and row.score > 0.99


def test_prediction_uses_entire_long_text(identify):
    (row,) = identify(
        f"{make_random_text(1, 30_000, ALPHABETS['one'])} {make_random_text(2, 60_000, ALPHABETS['two'])}"
    )
    assert row.lang_pred == "two"


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    identify,
):
    *no_letter_rows, unknown_script_row = identify(
        None, "", "12 + 3 😀 \u0301", "日本語"
    )
    assert {(row.lang_pred, row.score, len(row.spans)) for row in no_letter_rows} == {
        ("und", 0, 0)
    }
    assert unknown_script_row.lang_pred in ALPHABETS and unknown_script_row.score == 0


def test_all_texts_are_undetermined_without_training_examples(spark):
    docs_df = documents(
        spark, make_document(1, "text", None), make_document(1, None, None)
    )
    result_df = language_id.identify_languages(docs_df, language_id.fit(docs_df))
    assert_rows_equal(result_df.select("lang_pred", "score"), [("und", 0.0)] * 2)
