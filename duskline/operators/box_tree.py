"""A balanced k-d tree of bounding boxes, used to partition points across tasks and prune searches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from duskline.arrays import squared_distances, squared_norms

LEAF_POINTS = 256
QUERIES_PER_STEP = 4_096
# Relative radius margin for prefilters, well above their rounding error. Exact distances then verify the candidates.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class BoxTree:
    """A k-d tree with median splits along the principal axes of the fitted points, which keeps bounding boxes tight.

    Node 1 is the root and node ``i`` has children ``2i`` and ``2i + 1``. Leaves are numbered from 0.
    """

    origin: np.ndarray
    axes: np.ndarray
    split_axes: np.ndarray
    split_values: np.ndarray
    order: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_points: int = LEAF_POINTS) -> BoxTree:
        """Build the deepest tree with at least ``leaf_points`` vectors per leaf."""
        origin = np.median(vectors[:: len(vectors) // 1024 + 1], axis=0)
        centered = vectors - origin
        axes = np.linalg.eigh(centered.T @ centered)[1]
        n_leaves = 1 << max(len(vectors) // leaf_points, 1).bit_length() - 1
        tree = cls(
            origin,
            axes,
            np.zeros(n_leaves, int),
            np.zeros(n_leaves),
            np.arange(len(vectors)),
        )
        projected = tree.place(vectors)
        for node in range(1, n_leaves):
            members = tree.node_members(node)
            n_left = len(tree.node_members(2 * node))
            axis = projected[members[:: len(members) // 256 + 1]].var(axis=0).argmax()
            members[:] = members[np.argpartition(projected[members, axis], n_left)]
            tree.split_axes[node], tree.split_values[node] = (
                axis,
                projected[members[n_left], axis],
            )
        ordered = projected[tree.order]
        leaf_starts = np.arange(n_leaves) * len(vectors) // n_leaves
        return tree.with_boxes(
            np.minimum.reduceat(ordered, leaf_starts),
            np.maximum.reduceat(ordered, leaf_starts),
        )

    @property
    def n_leaves(self) -> int:
        return len(self.split_axes)

    def with_boxes(self, leaf_low: np.ndarray, leaf_high: np.ndarray) -> BoxTree:
        """Return a copy with the same splits and the given leaf bounding boxes, in the coordinates of ``place``."""
        low = np.tile(leaf_low, (2, 1))
        high = np.tile(leaf_high, (2, 1))
        for node in range(self.n_leaves - 1, 0, -1):
            low[node] = np.minimum(low[2 * node], low[2 * node + 1])
            high[node] = np.maximum(high[2 * node], high[2 * node + 1])
        return replace(self, low=low, high=high)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors into the tree's coordinate system, preserving distances."""
        return (vectors - self.origin) @ self.axes

    def node_members(self, node: int) -> np.ndarray:
        """Return the indices of the fitted vectors in a node's subtree."""
        width = 1 << node.bit_length() - 1
        return self.order[
            len(self.order)
            * (node - width)
            // width : len(self.order)
            * (node - width + 1)
            // width
        ]

    def members(self, leaf: int) -> np.ndarray:
        """Return the indices of the fitted vectors in a leaf."""
        return self.node_members(self.n_leaves + leaf)

    def along(self, vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Project each vector onto its corresponding axis in ``axes``.

        Sums run in a fixed order rather than through BLAS, so a vector on a split boundary is assigned to the same
        side on every machine.
        """
        return sum((vectors - self.origin).T * self.axes[:, axes])

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Traverse the splits and return the leaf index of each vector."""
        nodes = np.ones(len(vectors), int)
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                self.along(vectors, self.split_axes[nodes]) >= self.split_values[nodes]
            )
        return nodes - self.n_leaves

    def in_steps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split vector indices into batches of nearby vectors, each small enough to search at once."""
        return np.array_split(
            np.argsort(self.locate(vectors), kind="stable"),
            len(vectors) // QUERIES_PER_STEP + 1,
        )

    def near(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        prefilter: Callable[[int, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of vectors whose search radius reaches its box, allowing for rounding error.

        The caller may shrink ``radii`` while iterating. ``prefilter`` takes a node and vector indices, and returns the
        indices that still need to be tested against that node.
        """
        projected = self.place(vectors)
        error_bounds = projection_error_bound(projected)
        stack = [(1, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            indices = prefilter(node, indices) if prefilter else indices
            distances = box_distances(
                projected[indices], self.low[node], self.high[node]
            )
            indices = indices[
                distances <= radii[indices] * (1 + TOLERANCE) + error_bounds[indices]
            ]
            if len(indices) and node >= self.n_leaves:
                yield node - self.n_leaves, indices
            elif len(indices):
                stack += [(2 * node + 1, indices), (2 * node, indices)]


def projection_error_bound(projected: np.ndarray) -> np.ndarray:
    """Return a conservative bound on the rounding error that ``place`` introduces for each vector."""
    return 1e-12 * np.sqrt(squared_norms(projected))


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from points to bounding boxes. Points inside a box have distance 0."""
    return np.sqrt(squared_norms(points - np.minimum(np.maximum(points, low), high)))


def approx_squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return approximate squared distances from queries to a leaf's points, and a rounding tolerance per query."""
    squared = squared_distances(queries, points, middle=points[0])
    return squared, 1e-13 * squared[:, 0]
