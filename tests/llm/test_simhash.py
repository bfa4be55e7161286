"""Test SimHash fingerprints and duplicate groups against brute-force implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from crosstally.llm import simhash
from crosstally.llm.bit_slices import link_within_groups
from crosstally.llm.support.components import connected_components
from crosstally.support.scratch import workspace
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_document,
    documents,
    to_lowercase_bytes,
    make_documents_df,
    make_random_text,
)
from tests.rows import apply_column_function, table


def make_hamming_predicate(radius):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius


def make_nearby_fingerprints(count, radius):
    """Generate fingerprints by mutating earlier ones, so many Hamming distances are near `radius`."""
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(
            range(64), rng.randint(max(radius - 1, 0), radius + 2)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_links_match_brute_force_hamming_distance(radius):
    fingerprints = make_nearby_fingerprints(400, radius).tolist()
    bounds = [0, 128, 129, 200, 400]
    expected = {}
    for group in map(range, bounds, bounds[1:]):
        expected |= find_connected_components(
            group,
            lambda a, b: make_hamming_predicate(radius)(
                fingerprints[a], fingerprints[b]
            ),
        )
    actual = link_within_groups(np.array(fingerprints), np.array(bounds), radius)
    assert dict(enumerate(actual)) == expected


@pytest.mark.parametrize("tile_rows", [3, 16, simhash.TILE_ROWS])
def test_preserves_links_across_buckets_and_tiles(spark, tile_rows):
    fingerprints = {*make_nearby_fingerprints(150, 4).tolist()}
    expected = [
        pair
        for pair in find_connected_components(
            fingerprints, make_hamming_predicate(4)
        ).items()
        if pair[0] != pair[1]
    ]
    with workspace(spark, "test") as materialize:
        fingerprints_df = materialize(
            table(spark, "fingerprint bigint", [*zip(fingerprints)])
        )
        links_df = materialize(
            simhash.fingerprint_links(fingerprints_df, 4, materialize, tile_rows)
        )
        assert_rows_equal(connected_components(links_df, materialize), expected)


def test_fingerprints_are_bitwise_majority_of_spark_xxhash64(spark):
    def compute_fingerprint(text):
        words = to_lowercase_bytes(text).split()
        shingles = [
            b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
        ]
        hashes = apply_column_function(spark, "binary", xxhash64, shingles)
        bits = [
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        ]
        return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)

    long_text = make_random_text(1, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three four five",
        "a b " * 9,
        long_text,
        f"{long_text.upper()} more",
    ]
    fingerprints = [compute_fingerprint(text) for text in texts]
    components = find_connected_components(
        range(len(texts)),
        lambda a, b: make_hamming_predicate(4)(fingerprints[a], fingerprints[b]),
    )
    assert components[2] == 0 and components[9] == 8
    expected = [
        (doc_id, fingerprint, components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert_rows_equal(
        simhash.near_duplicates(make_documents_df(spark, texts)), expected
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    long_text = make_random_text(1, 100_000)
    second_text = make_random_text(2, 50)
    third_text = make_random_text(3, 50)
    expected = [
        make_document(1, long_text),
        make_document(1, second_text),
        make_document(None, third_text),
        make_document(4, None),
    ]
    duplicates = [
        *expected,
        make_document(2, f"{long_text} more"),
        make_document(None, second_text),
        make_document(5, ""),
    ]
    assert_rows_equal(
        simhash.drop_near_duplicates(documents(spark, *expected, *duplicates)), expected
    )
