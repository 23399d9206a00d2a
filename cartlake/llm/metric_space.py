"""Voronoi partitioning and exact set similarity joins within a single task.

Each set is a sorted array of distinct fingerprints. Jaccard distance (one minus the similarity)
satisfies the triangle inequality. The recursive partitioning follows Jacox and Samet, "Metric
Space Similarity Joins" (TODS 2008).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd

NUM_PIVOTS = 6
# A cell with more than this fraction of its parent partition is too dense to split by pivots.
DENSE_RATIO = 0.75
# Floating-point tolerance for every bound derived from distances.
EPSILON = 1e-9

_LEAF_SETS = 16
_MATRIX_CELLS = 2**22


def pivot_distances(
    fingerprints: np.ndarray, pivots: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the Jaccard distance from one set to each pivot."""
    pivot_sizes = np.array([len(pivot) for pivot in pivots])
    intersection = np.array(
        [
            np.count_nonzero(
                pivot.take(pivot.searchsorted(fingerprints), mode="clip")
                == fingerprints
            )
            for pivot in pivots
        ]
    )
    return 1 - intersection / (len(fingerprints) + pivot_sizes - intersection)


def voronoi_cells(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary cell and a set-by-cell membership matrix, given pivot distances.

    If ``x`` is nearest to pivot ``p`` and within ``radius`` of a set that is nearest to ``q``,
    then ``d(x, q) <= d(x, p) + 2 * radius``. Sets in that window are replicated to the cell of
    ``q``. The bound is symmetric, so replicating to the lower-indexed pivot is sufficient. A set
    within ``radius`` of the first pivot is assigned to it, as all its matches lie in that pivot's
    window.
    """
    primary_cells = np.where(distances[:, 0] <= radius, 0, distances.argmin(axis=1))
    in_window = distances <= distances.min(axis=1, keepdims=True) + 2 * radius + EPSILON
    return primary_cells, in_window & (
        np.arange(distances.shape[1]) <= primary_cells[:, None]
    )


def adjacency_matrix(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a mask of pairs with Jaccard similarity >= ``threshold``. Sets must be non-empty."""
    adjacency = np.zeros((len(sets), len(sets)), bool)
    pending = [np.arange(len(sets))]
    while pending:
        partition = pending.pop()
        members = [sets[index] for index in partition]
        if len(partition) > _LEAF_SETS:
            pivots = members[:: len(partition) // NUM_PIVOTS][:NUM_PIVOTS]
            distances = np.array(
                [pivot_distances(member, pivots) for member in members]
            )
            _, cells = voronoi_cells(distances, float(1 - threshold))
            if np.sum(cells.sum(axis=0) ** 2) <= DENSE_RATIO * len(partition) ** 2:
                pending += [partition[cell] for cell in cells.T if cell.sum() > 1]
                continue
        sizes = np.array([len(member) for member in members])
        intersection = overlaps(members)
        union = sizes[:, None] + sizes - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        adjacency[np.ix_(partition, partition)] = is_similar
    np.fill_diagonal(adjacency, False)
    return adjacency


def overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    set_ids = np.repeat(
        np.arange(len(sets)), [len(fingerprints) for fingerprints in sets]
    )
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    set_ids = set_ids[is_shared[codes]]
    codes = codes[is_shared[codes]]
    columns = np.cumsum(is_shared)[codes] - 1
    num_shared = int(is_shared.sum())
    chunk_width = max(1, min(num_shared, _MATRIX_CELLS // len(sets)))
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def first_reachable(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an undirected graph with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
