"""Test the inverted multi-index and duplicate groups against all-pairs cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crosstally.llm.embedding_dedup import find_near_duplicate_vectors
from crosstally.llm.embedding_recall import measure_recall
from crosstally.llm.multi_index import MultiIndex
from tests import event_log
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import find_connected_components
from tests.rows import INF, NAN, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * np.vecdot(vectors, noise)[:, None])
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_vectors_df(spark, matrix):
    return table(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, list(row), 0) for vec_id, row in enumerate(matrix)],
    )


def test_probes_cells_nearest_first_within_slack():
    vectors = unit(np.random.default_rng(0).normal(size=(300, 8)))
    index = MultiIndex.fit(vectors, 6, 0.93, 0.98)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    cells, bounds = index.visits(vectors)
    for vector, probed_cells in zip(
        vectors, np.split(cells, bounds[1:-1]), strict=True
    ):
        distances = np.square(centroids - vector).sum(axis=1)
        n_probes = np.sum(distances <= distances.min() + index.slack)
        assert list(probed_cells) == list(distances.argsort()[:n_probes])
    assert len(cells) < 0.3 * len(vectors) * len(centroids)


def test_recalls_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(3000, 64)))
    rotated = [
        rotate_vectors(originals[:2000], 0.9301, rng),
        rotate_vectors(originals[2000:], 0.9299, rng),
    ]
    vectors_df = make_vectors_df(spark, np.vstack([originals, *rotated]))
    result_df = find_near_duplicate_vectors(vectors_df)
    duplicate_ids = [row.vec_id for row in result_df.filter("NOT kept").collect()]
    assert (
        all(3000 <= vec_id < 5000 for vec_id in duplicate_ids)
        and len(duplicate_ids) > 0.95 * 2000
    )
    assert measure_recall(vectors_df, result_df, lit(True)) == len(duplicate_ids) / 2000


@pytest.mark.parametrize("tile_rows", [16, 2048])
def test_link_counts_are_exact_for_clusters_chains_and_duplicates(spark, tile_rows):
    rng = np.random.default_rng(2)
    centres = unit(rng.normal(size=(30, 12)))
    cluster = np.repeat(centres[:1], 60, axis=0)
    rotated = [rotate_vectors(cluster, cosine, rng) for cosine in (0.999, 0.98, 0.94)]
    matrix = np.vstack([centres, *rotated, centres[:9], rotated[0][:5]])
    adjacency = matrix @ matrix.T >= 0.93
    components = find_connected_components(
        range(len(matrix)), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in components.items()
    ]
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, matrix), target_recall=1, tile_rows=tile_rows
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("hosts", [0, 1])
def test_dense_cluster_is_not_self_joined_in_other_probed_cells(
    spark, monkeypatch, hosts
):
    two_cell_index = MultiIndex((np.eye(2), np.zeros((1, 2))), slack=9.0)
    monkeypatch.setattr(MultiIndex, "fit", lambda *_: two_cell_index)
    cluster = rotate_vectors(
        np.repeat(np.eye(4)[:1], 400, axis=0), 0.999, np.random.default_rng(3)
    )
    vectors_df = make_vectors_df(spark, np.vstack([cluster, np.eye(4)[1 : 1 + hosts]]))
    with event_log.recorded(spark) as metrics:
        result_df = find_near_duplicate_vectors(vectors_df, tile_rows=8)
    assert result_df.filter("n_links = 399 AND component_id = 0").count() == len(
        cluster
    )
    assert max(map(sum, metrics.rows_by_stage.values())) < 4 * len(cluster)


def test_links_duplicates_that_differ_only_by_signed_zero(spark):
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, [[1.0, -0.0], [1.0, 0.0], [1.0, -0.0]])
    )
    assert_rows_equal(result_df, [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)])


def test_invalid_vectors_and_mismatched_labels_or_dimensions_are_not_linked(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([1.0], 1)]
    duplicates = [(-2, [1e200, 2e200], 1), (-1, [1.0, 2.0], 1), (-1, [1.0, 2.0], 1)]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)]
    result_df = find_near_duplicate_vectors(
        table(spark, VECTORS_SCHEMA, [*rows, *duplicates, (None, [1.0, 2.0], 1)])
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None]]
    assert_rows_equal(
        to_tuples(result_df), [*expected, (-2, 1, -2, True), *[(-1, 1, -2, False)] * 2]
    )
