"""Test benchmark decontamination against a brute-force window search. All items are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from crosstally.llm import decontamination, window_sieve
from crosstally.llm.decontamination import decontaminate
from crosstally.llm.suffix_automaton import SuffixAutomaton
from tests import event_log
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_documents_df,
    make_random_text,
)
from tests.rows import table

ITEMS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 5)), max_size=5
)


def make_items_df(spark, *rows):
    return table(spark, "item_id bigint, text string", rows)


@given(ITEMS_STRATEGY, st.lists(st.integers(-1, 2), max_size=40))
@settings(max_examples=1000, deadline=None)
def test_automaton_finds_all_matching_windows_and_items(items, text):
    occurrences = [
        (item_id, range(offset, offset + width))
        for item_id, (item, width) in enumerate(items)
        for start in range(len(item) - width + 1)
        for offset in range(len(text))
        if text[offset : offset + width] == item[start : start + width]
    ]
    automaton = SuffixAutomaton(
        [item for item, _ in items], [width for _, width in items]
    )
    spans, matched_ids = automaton.find(text)
    expected_positions = sorted(
        {pos for _, positions in occurrences for pos in positions}
    )
    assert [pos for span in spans for pos in range(*span)] == expected_positions
    assert matched_ids == {item_id for item_id, _ in occurrences}


@pytest.mark.parametrize("shard_bytes", [100, 10_000])
def test_removes_long_passages_and_whole_short_items_after_normalization(
    spark, shard_bytes
):
    words = make_random_text(1, 14).split()
    nine_words = " ".join(words[:9])
    ten_words = " ".join(words[3:13])
    filler = make_random_text(2, 100_000, "uvwxyz")
    rows = [
        (9, " ".join(words)),
        (10, ten_words),
        (2, "Ça va?"),
        (2, "Ça va?"),
        (None, "no id"),
    ]
    items_df = make_items_df(spark, *rows, (3, None), (4, "?!"))
    texts = [
        nine_words,
        f"Start: {ten_words.upper().replace(' ', ', ')}. End",
        "Ça-VA ça va no id",
        "Ça",
        "va",
    ]
    docs_df = make_documents_df(spark, [*texts, f"{filler} Ça va"])
    result_df = decontaminate(docs_df, items_df, shard_bytes=shard_bytes)
    assert_rows_equal(
        result_df.select("text", "n_words", "n_removed", "item_ids"),
        [
            (nine_words, 9, 0, []),
            ("Start: End", 12, 10, ["10", "9"]),
            ("ça va ", 6, 4, ["2"]),
            ("Ça", 1, 0, []),
            ("va", 1, 0, []),
            (f"{filler} ", 100_002, 2, ["2"]),
        ],
    )


def test_removes_passage_that_meets_min_coverage(spark):
    items_df = make_items_df(spark, (1, "a b c d e f"))
    docs_df = documents(
        spark, *[make_document(None, "x b c d x")] * 2, make_document(None, "x b c x")
    )
    result_df = decontaminate(docs_df, items_df, min_coverage=0.5).select("text")
    assert_rows_equal(result_df, zip(["x x", "x x", "x b c x"]))


def test_empty_benchmark_leaves_texts_unchanged(spark):
    result_df = decontaminate(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_items_df(spark)
    )
    assert_rows_equal(
        result_df.select("text", "n_removed"), [(text, 0) for text in EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("most_blocks", [1, window_sieve.MOST_BLOCKS])
def test_prefilter_preserves_results_even_when_saturated(
    spark, monkeypatch, most_blocks
):
    def make_letter_sequence(seed, length):
        return " ".join(
            word[0] for word in make_random_text(seed, length, "abc").split()
        )

    monkeypatch.setattr(window_sieve, "MOST_BLOCKS", most_blocks)
    items_df = make_items_df(
        spark,
        *((length, make_letter_sequence(-length, length)) for length in range(4, 16)),
    )
    docs_df = make_documents_df(
        spark,
        [*(make_letter_sequence(seed, seed) for seed in range(80)), *EDGE_CASE_TEXTS],
    )
    baseline_df, prefiltered_df = (
        decontaminate(docs_df, items_df, min_words=6, shard_bytes=n) for n in (999, 99)
    )
    assert 10 < baseline_df.filter("n_removed > 0").count() < 80
    assert sorted(prefiltered_df.collect()) == sorted(baseline_df.collect())


def test_sharded_automata_scan_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items_df = make_items_df(
        spark,
        *((item_id, make_random_text(item_id, 20)) for item_id in range(395, 425)),
    )
    docs_df = make_documents_df(
        spark, [make_random_text(doc_id, 30) for doc_id in range(400)]
    )
    with event_log.recorded(spark) as metrics:
        result_df = decontaminate(
            docs_df.mapInArrow(count_rows, docs_df.schema), items_df, shard_bytes=1100
        )
    assert rows_read.value == 400 and metrics.rows_written < 100
    contaminated_df = result_df.filter("n_removed > 0").select("doc_id", "n_removed")
    assert_rows_equal(contaminated_df, [(doc_id, 20) for doc_id in range(395, 400)])


def test_sharded_automata_are_built_on_demand_on_executors(spark, monkeypatch):
    build_count = spark.sparkContext.accumulator(0)

    def build_automaton_in_task(items, widths):
        build_count.add(1)
        return (
            SuffixAutomaton(items, widths)
            if TaskContext.get()
            else pytest.fail("not in a task")
        )

    monkeypatch.setattr(decontamination, "SuffixAutomaton", build_automaton_in_task)
    items_df = make_items_df(
        spark, *((item_id, make_random_text(item_id, 20)) for item_id in range(100))
    )
    docs_df = make_documents_df(
        spark, [make_random_text(seed, 30) for seed in range(97, 110)]
    )
    contaminated_df = decontaminate(docs_df, items_df, shard_bytes=500).filter(
        "n_removed > 0"
    )
    assert_rows_equal(
        contaminated_df.select("n_removed", "item_ids"),
        [(20, [str(n)]) for n in (97, 98, 99)],
    )
    assert 1 <= build_count.value <= 3
    unchanged_df = decontaminate(
        make_documents_df(spark, EDGE_CASE_TEXTS), items_df, shard_bytes=500
    )
    assert_rows_equal(unchanged_df.select("text"), zip(EDGE_CASE_TEXTS))


def test_finds_common_passage_in_every_shard_partition(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 2000)
    items_df = make_items_df(
        spark, *((item_id, make_random_text(item_id, 12)) for item_id in range(20))
    )
    docs_df = make_documents_df(
        spark, [f"{doc_id} {make_random_text(7, 12)}" for doc_id in range(200)]
    )
    result_df = decontaminate(docs_df, items_df, shard_bytes=500).select(
        "text", "item_ids"
    )
    assert_rows_equal(result_df, [(f"{doc_id} ", ["7"]) for doc_id in range(200)])
