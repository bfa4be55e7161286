"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector has its own k-means codebook, and a cell is a pair of codewords, so two
codebooks of size k define k * k cells. A search probes cells in order of increasing distance.
"""

from dataclasses import dataclass, replace

import numpy as np

from crosstally.llm.support.arrays import sizes_to_bounds

_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 10_000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and ``slack``, the extra squared distance to probe beyond the nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_codewords: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "MultiIndex":
        """Train the codebooks on unit vectors and calibrate the slack to the target ``recall``.

        Recall is measured on worst-case pairs, whose similarity is exactly ``min_cosine``. A sample
        has too few, so they are synthesised by rotating its vectors by that angle towards others.
        """
        rng = np.random.default_rng(seed)
        sample = np.pad(sample, [(0, 0), (0, sample.shape[1] % 2)])
        halves = np.hsplit(sample, 2)
        index = cls(
            tuple(_k_means(half, n_codewords, 1 - min_cosine, rng) for half in halves),
            0,
        )

        queries, targets = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        targets = targets + rng.normal(scale=1e-6, size=targets.shape)
        orthogonal = targets - queries * np.vecdot(queries, targets)[:, None]
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbours = min_cosine * queries + np.sqrt(1 - min_cosine**2) * orthogonal
        required_slack = sum(
            dists[np.arange(len(dists)), neighbour_dists.argmin(axis=1)]
            - dists.min(axis=1)
            for dists, neighbour_dists in zip(
                index._distances(queries), index._distances(neighbours)
            )
        )
        return replace(index, slack=float(np.quantile(required_slack, recall)))

    @property
    def columns(self) -> int:
        """The number of columns in the cell grid. Cell ids are assigned in row-major order."""
        return len(self.codebooks[1])

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells within the slack of each vector, nearest first, as a ragged array.

        This is the multi-sequence algorithm, vectorised over the batch. With each half's codewords
        sorted by distance, ``frontier`` tracks the nearest unvisited cell in each row of the grid.
        """
        distances = self._distances(vectors)
        orders = [half.argsort(axis=1, kind="stable") for half in distances]
        row_dists, col_dists = (
            np.sort(half) - half.min(axis=1, keepdims=True) for half in distances
        )
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = row_dists.copy()
        next_columns = np.zeros(row_dists.shape, int)
        active = np.arange(len(vectors))
        vector_ids = []
        cells = []
        while len(active):
            row = frontier[active, : len(cells) + 1].argmin(axis=1)
            within_slack = frontier[active, row] <= self.slack
            active = active[within_slack]
            row = row[within_slack]
            column = next_columns[active, row]
            vector_ids.append(active)
            cells.append(
                orders[0][active, row] * self.columns + orders[1][active, column]
            )
            next_columns[active, row] += 1
            frontier[active, row] = (
                row_dists[active, row] + col_dists[active, column + 1]
            )
        vector_ids = np.concatenate(vector_ids)
        cells_by_vector = np.concatenate(cells)[vector_ids.argsort(kind="stable")]
        return cells_by_vector, sizes_to_bounds(np.bincount(vector_ids))

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from each half of the vectors to its codewords.

        Vectors of a different dimension are padded or truncated, which only affects cell selection.
        """
        dim = 2 * self.codebooks[0].shape[1]
        resized = np.pad(vectors, [(0, 0), (0, max(0, dim - vectors.shape[1]))])[
            :, :dim
        ]
        return [*map(_squared_distances, np.hsplit(resized, 2), self.codebooks)]


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        np.vecdot(points, points)[:, None]
        - 2 * points @ centres.T
        + np.vecdot(centres, centres)
    )


def _k_means(
    points: np.ndarray, max_clusters: int, min_sq_dist: float, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``max_clusters`` cluster centres with k-means++ initialisation.

    Squared distances between seeds exceed ``min_sq_dist``, so near-duplicates get only one seed.
    """
    seeds = [points[rng.integers(len(points))]]
    sq_dists = np.full(len(points), np.inf)
    while len(seeds) < max_clusters:
        sq_dists = np.minimum(sq_dists, np.square(points - seeds[-1]).sum(axis=1))
        if not (weights := sq_dists * (sq_dists > min_sq_dist)).any():
            break
        seeds.append(points[rng.choice(len(points), p=weights / weights.sum())])
    centres = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))
        np.add.at(sums, labels, points)
        np.divide(sums, sizes[:, None], out=centres, where=sizes[:, None] > 0)
    return centres
