"""A kd-tree over a bounded number of low-dimensional points."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree that splits at the median of the widest axis, down to ``leaf_size`` points per leaf.

    The leaf bounding boxes partition the whole space, so unseen points also map to a leaf.
    Duplicate points always share a leaf, so a leaf can exceed ``leaf_size``.
    """

    def __init__(self, points: np.ndarray, leaf_size: float) -> None:
        self._points, self._leaf_size = points, leaf_size
        self.leaves: list[np.ndarray] = []
        leaf_boxes: list[np.ndarray] = []
        root_box = np.repeat([[-np.inf], [np.inf]], points.shape[1], axis=1)
        self._root = self._grow(np.arange(len(points)), root_box, leaf_boxes)
        self._lows, self._highs = np.stack(leaf_boxes, axis=1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        leaf_indices = np.empty(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_indices[indices] = node
            elif len(indices):
                axis, threshold, left, right = node
                is_below = points[indices, axis] < threshold
                stack += [(left, indices[is_below]), (right, indices[~is_below])]
        return leaf_indices

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from the point to each leaf's bounding box."""
        return squared_norms(np.clip(point, self._lows, self._highs) - point)

    def nearest_first(
        self, point: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of row indices in order of distance (Hjaltason and Samet, 1999).

        Each batch has up to ``step`` rows and comes with a lower bound on the squared distance of
        all remaining rows. Leaves are visited lazily, nearest bounding box first.
        """
        box_distances = self.leaf_distances(point)
        leaf_order = np.argsort(box_distances, kind="stable")
        indices, distances, num_visited = np.empty(0, np.int64), np.empty(0), 0
        while num_visited < len(leaf_order):
            new_indices = np.concatenate(
                [
                    self.leaves[leaf]
                    for leaf in leaf_order[num_visited : 4 * num_visited + 1]
                ]
            )
            num_visited = 4 * num_visited + 1
            indices = np.append(indices, new_indices)
            distances = np.append(
                distances, squared_norms(self._points[new_indices] - point)
            )
            next_box_distance = (
                box_distances[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            is_ready = distances <= next_box_distance
            ready_positions = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            lower_bounds = np.append(
                distances[ready_positions[step::step]], next_box_distance
            )
            for batch_index, lower_bound in enumerate(lower_bounds):
                yield indices[
                    ready_positions[batch_index * step : (batch_index + 1) * step]
                ], lower_bound
            indices = indices[~is_ready]
            distances = distances[~is_ready]

    def _grow(
        self, indices: np.ndarray, box: np.ndarray, leaf_boxes: list[np.ndarray]
    ) -> tuple | int:
        """Build a subtree and return its leaf index or an (axis, threshold, left, right) node."""
        points = self._points[indices]
        if len(indices) <= self._leaf_size or not np.ptp(points, axis=0).any():
            self.leaves.append(indices)
            leaf_boxes.append(box)
            return len(leaf_boxes) - 1
        axis = np.ptp(points, axis=0).argmax()
        values = points[:, axis]
        threshold = max(np.median(values), np.nextafter(values.min(), np.inf))
        left_box, right_box = box.copy(), box.copy()
        left_box[1, axis] = right_box[0, axis] = threshold
        left = self._grow(indices[values < threshold], left_box, leaf_boxes)
        return (
            axis,
            threshold,
            left,
            self._grow(indices[values >= threshold], right_box, leaf_boxes),
        )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
