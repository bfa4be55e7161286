"""Test the tokenization, batching, sampling and connected components helpers."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, sqrt

from crosstally.llm.support.batches import map_groups
from crosstally.llm.support.components import LINK_SCHEMA, connected_components
from crosstally.llm.support.documents import bounded_sample
from crosstally.llm.support.words import Words
from crosstally.session import temporary_settings
from crosstally.support.scratch import workspace
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import words_of
from tests.rows import table

TEXTS_STRATEGY = st.lists(st.none() | st.text("ab \n\x00é😀", max_size=60), max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_hashes_match_reference_split(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert list(words.spellings()) == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len({*hashes}) == len({*expected}) == len({*zip(hashes, expected)})


@given(TEXTS_STRATEGY, st.integers(0, 3))
@settings(deadline=None)
def test_removes_only_masked_words(texts, size):
    words = Words.of(pa.array(texts, pa.string()))
    filtered_texts = words.texts_without(words.stops - words.starts <= size).to_pylist()
    for before, after in zip(texts, filtered_texts, strict=True):
        assert words_of(after) == [
            word for word in words_of(before) if len(word) > size
        ]
        assert size or after == (before or "")


def test_map_groups_does_not_split_groups_across_batches(spark):
    def get_group_sizes(batch, bounds):
        return {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}

    df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = to_tuples(
            map_groups(df, "key", get_group_sizes, "key bigint, size bigint")
        )
    assert_rows_equal(actual, [(key, 2 * key + 1) for key in range(20)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 100)
        for n_partitions in (1, 7)
    ]
    assert samples[0].count() == 100
    assert_rows_equal(*samples)
    assert bounded_sample(spark.range(60), "id", 100).count() == 60


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connects_chains_and_stars_regardless_of_partitioning(spark, links_per_task):
    chain = random.Random(1).sample(range(-30, 30), 60)
    star = [(500, leaf) for leaf in range(470, 530)]
    edges = [*zip(chain, chain[1:]), *star, (900, 901), (901, 900), (999, 999)]
    random.Random(2).shuffle(edges)
    expected = [(node, -30) for node in range(-29, 30)] + [
        (node, 470) for node in range(471, 530)
    ]
    with workspace(spark, "test") as materialize:
        roots_df = connected_components(
            materialize(table(spark, LINK_SCHEMA, edges)), materialize, links_per_task
        )
        assert_rows_equal(roots_df, [*expected, (901, 900)])
