"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook, and each pair of centroids defines a cell. Two codebooks of ``k``
centroids give a grid of ``k * k`` cells while requiring only ``2 * k`` distance computations per vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_KMEANS_STEPS = 12
_MAX_DISTANCES_PER_BATCH = 1 << 21


def normalize_rows(vectors: np.ndarray, width: int) -> np.ndarray:
    """L2-normalize each row in double precision, then truncate or zero-pad it to ``width``."""
    vectors = rescale_rows(vectors)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.pad(vectors[:, :width], [(0, 0), (0, max(0, width - vectors.shape[1]))])


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, preventing overflow on squaring with no rounding error."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _excess_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to every centroid, minus its squared distance to the nearest one."""
    distances = np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _kmeans(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), count, replace=False)]
    batches = np.array_split(
        points, len(points) * count // _MAX_DISTANCES_PER_BATCH + 1
    )
    for _ in range(_KMEANS_STEPS):
        labels = np.concatenate(
            [_excess_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sizes = np.bincount(labels, minlength=count)
        for axis, values in enumerate(points.T):
            centroids[sizes > 0, axis] = (
                np.bincount(labels, values, count)[sizes > 0] / sizes[sizes > 0]
            )
    return centroids


class Grid(NamedTuple):
    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def rows_at_once(self) -> int:
        return _MAX_DISTANCES_PER_BATCH // (len(self.first) + self.width) + 1

    def excesses(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split = self.first.shape[1]
        return _excess_distances(vectors[:, :split], self.first), _excess_distances(
            vectors[:, split:], self.second
        )


def train_grid(
    sample: np.ndarray, centroid_count: int, rng: np.random.Generator
) -> Grid:
    return Grid(
        *(
            _kmeans(subvectors, centroid_count, rng)
            for subvectors in np.array_split(sample, 2, axis=1)
        )
    )


def probe_cells(
    grid: Grid, vectors: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cells with an excess distance of at most ``margin``, nearest first, as (rows, cells).

    Uses the multi-sequence algorithm. With both codebooks sorted by distance, the next nearest cell always lies on
    the frontier of the visited cells. Each step is vectorized across all input vectors.
    """
    excesses = grid.excesses(vectors)
    first_order, second_order = (
        np.argsort(excess, axis=1, kind="stable") for excess in excesses
    )
    first_dists, second_dists = (np.sort(excess, axis=1) for excess in excesses)
    second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)
    frontier = np.zeros(first_dists.shape, np.intp)
    active = np.arange(len(vectors))
    probes = []
    while len(active):
        depth = len(probes) + 1
        frontier_dists = (
            first_dists[active, :depth]
            + second_dists[active[:, None], frontier[active, :depth]]
        )
        within_margin = frontier_dists.min(axis=1) <= margin
        active = active[within_margin]
        first_rank = frontier_dists.argmin(axis=1)[within_margin]
        cells = (
            first_order[active, first_rank] * len(grid.second)
            + second_order[active, frontier[active, first_rank]]
        )
        probes.append((active, cells))
        frontier[active, first_rank] += 1
    rows, cells = map(np.concatenate, zip(*probes))
    order = np.argsort(rows, kind="stable")
    return rows[order], cells[order]


def _required_margins(grid: Grid, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum margin at which either vector of each pair probes the other's nearest cell."""
    rows = np.arange(len(left))
    excesses = (grid.excesses(left), grid.excesses(right))
    left_to_right, right_to_left = (
        sum(query[rows, target.argmin(axis=1)] for query, target in zip(*pair))
        for pair in (excesses, excesses[::-1])
    )
    return np.minimum(left_to_right, right_to_left)


def find_first_neighbours(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Find each unit vector's lowest-index neighbour (possibly itself) with cosine >= ``threshold`` by brute force."""
    sample_f32 = sample.astype(np.float32)
    first_neighbours = np.empty(len(sample), np.intp)
    for batch_rows in np.array_split(
        np.arange(len(sample)),
        min(len(sample), len(sample) ** 2 // _MAX_DISTANCES_PER_BATCH + 1),
    ):
        is_linked = (
            sample_f32[batch_rows] @ sample_f32[: batch_rows[-1] + 1].T >= threshold
        )
        is_linked[np.arange(len(batch_rows)), batch_rows] = True
        first_neighbours[batch_rows] = is_linked.argmax(axis=1)
    return first_neighbours


def sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def margin_for(grid: Grid, left: np.ndarray, right: np.ndarray, recall: float) -> float:
    """Return the probe margin that achieves the target ``recall`` on the given pairs."""
    batches = (
        slice(start, start + grid.rows_at_once)
        for start in range(0, len(left), grid.rows_at_once)
    )
    margins = np.concatenate(
        [
            [0],
            *(_required_margins(grid, left[batch], right[batch]) for batch in batches),
        ]
    )
    # The epsilon ensures that a vector on a cell boundary probes both cells despite floating-point rounding.
    return float(np.quantile(margins, recall, method="higher")) + 1e-12
