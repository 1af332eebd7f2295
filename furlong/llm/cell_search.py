"""Exact nearest-neighbour search over a codebook, with candidates cached per grid cell.

The space is partitioned into cubic cells. An entry is *dominated* in a cell if its minimum distance
to the cell exceeds the maximum distance of some other entry. It then cannot be nearest, or tied for
nearest, to any point in the cell. The remaining candidates are computed once per cell, and only
those are evaluated.
"""

import math

import numpy as np

from furlong.llm import arrays

CACHE_CELLS = 1 << 16

# Cell diagonal as a fraction of the median distance between neighbouring entries. Larger cells
# get more cache hits, and smaller ones have fewer candidates.
DIAGONAL_SHARE = 1 / 3

# Sized so that a batch of points or cells, with distances to all entries, fits in the CPU cache.
_BATCH_SIZE = 256


def cell_width(codebook: np.ndarray) -> int:
    """Return a suitable cell side length for the codebook."""
    entries = np.unique(codebook, axis=0).astype(np.float64)
    if len(entries) < 2:
        return 1
    sq_dists = [
        np.partition(np.square(entries - entry).sum(axis=1), 1)[1] for entry in entries
    ]
    return max(
        int(DIAGONAL_SHARE * math.sqrt(np.median(sq_dists) / entries.shape[1])), 1
    )


class CellSearch:
    """Nearest-neighbour search for integer points, using grid cells of side ``width``.

    The cache has ``capacity`` slots indexed by cell hash, and a new cell evicts the previous one.
    Each slot stores its cell's coordinates, so a collision costs time but never changes a result.
    """

    def __init__(
        self, codebook: np.ndarray, width: int, capacity: int = CACHE_CELLS
    ) -> None:
        self._codebook, self._width = codebook, width
        n_entries, n_dims = codebook.shape
        self._multipliers = arrays.mix64(np.arange(n_dims))
        self._filled = np.zeros(capacity, bool)
        self._cells = np.zeros((capacity, n_dims), np.int64)
        self._candidates = np.zeros((capacity, math.ceil(n_entries / 8)), np.uint8)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance. Ties go to the lowest index."""
        indexes, distances = np.empty((2, len(points)), np.int64)
        for start in range(0, len(points), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            point_idx, entry_idx = np.nonzero(
                self.candidates(points[batch] // self._width)
            )
            diffs = points[batch].take(point_idx, axis=0) - self._codebook.take(
                entry_idx, axis=0
            )
            sq_dists = np.einsum("ij,ij->i", diffs, diffs)
            distances[batch] = np.minimum.reduceat(
                sq_dists, np.flatnonzero(arrays.changes(point_idx))
            )
            best = np.flatnonzero(sq_dists == distances[batch][point_idx])
            indexes[batch] = entry_idx[best[arrays.changes(point_idx[best])]]
        return indexes, distances

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the non-dominated entries for each cell."""
        slots = arrays.mix64(cells.view(np.uint64) @ self._multipliers) % len(
            self._filled
        )
        packed = np.empty((len(cells), self._candidates.shape[1]), np.uint8)
        pending = np.arange(len(cells))
        while True:
            slot = slots[pending]
            is_hit = self._filled[slot] & (self._cells[slot] == cells[pending]).all(
                axis=1
            )
            packed[pending[is_hit]] = self._candidates[slot[is_hit]]
            pending = pending[~is_hit]
            if not len(pending):
                return np.unpackbits(packed, axis=1, count=len(self._codebook)).view(
                    bool
                )
            slot, first_idx = np.unique(slots[pending], return_index=True)
            self._filled[slot], self._cells[slot] = True, cells[pending[first_idx]]
            self._candidates[slot] = np.packbits(
                self._undominated(self._cells[slot]), axis=1
            )

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        max_diff = int(
            (np.abs(cells).max() + 1) * self._width + np.abs(self._codebook).max()
        )
        dtype = np.int32 if cells.shape[1] * max_diff**2 < 2**31 else np.int64
        bounds = np.zeros((len(cells), 2, len(self._codebook)), dtype)
        for cell_coords, entry_coords in zip(
            cells.T.astype(dtype), self._codebook.T.astype(dtype)
        ):
            # Cells have few distinct coordinates per axis, so compute distances once for each.
            unique_coords, inverse = np.unique(cell_coords, return_inverse=True)
            below = unique_coords[:, None] * self._width - entry_coords
            above = -below - (self._width - 1)
            axis_bounds = np.maximum(np.maximum(below, above), 0), np.minimum(
                below, above
            )
            bounds += np.square(np.stack(axis_bounds, axis=1)).take(inverse, axis=0)
        lower_bounds, upper_bounds = bounds.swapaxes(0, 1)
        return lower_bounds <= upper_bounds.min(axis=1, keepdims=True)
