"""Spill tree (Liu et al., 2004): a spatial partitioning with overlapping bounding boxes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from blotter.spatial.boxes import Boxes


@dataclass(frozen=True)
class SpillTree:
    """The nodes of `boxes`, each expanded to the exclusive bounds `low` and `high`.

    A query is assigned to one box, while a point is replicated to every expanded box containing it.
    """

    boxes: Boxes
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, boxes: Boxes, sample: np.ndarray, overlap: float) -> SpillTree:
        """Build the tree by expanding each box face to add `overlap` times the box's point count.

        This keeps margins narrow in dense areas and bounds the replication factor.
        """
        low = boxes.low.copy()
        high = boxes.high.copy()
        stack = [(0, sample)]
        while stack:
            parent, parent_points = stack.pop()
            for node in boxes.child[parent] + np.arange(
                2 if boxes.child[parent] else 0
            ):
                in_bounds = (boxes.low[node] <= parent_points) & (
                    parent_points < boxes.high[node]
                )
                spill_count = math.ceil(overlap * in_bounds.all(axis=1).sum())
                node_points = parent_points
                low[node], high[node] = low[parent], high[parent]
                for axis in np.roll(np.arange(len(boxes.scale)), -boxes.axis[parent]):
                    values = np.sort(node_points[:, axis])
                    start = values.searchsorted(boxes.low[node, axis])
                    end = values.searchsorted(boxes.high[node, axis])
                    if start > spill_count:
                        low[node, axis] = values[start - spill_count - 1]
                    if end + spill_count < len(values):
                        high[node, axis] = values[end + spill_count]
                    node_points = node_points[
                        ((low[node] < node_points) & (node_points < high[node])).all(
                            axis=1
                        )
                    ]
                stack.append((node, node_points))
        return cls(boxes, low, high)

    def holders(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every expanded box that contains it, sorted by point."""

        def contains(point_idx: np.ndarray, node: np.ndarray) -> np.ndarray:
            coords = points[point_idx]
            return ((self.low[node] < coords) & (coords < self.high[node])).all(axis=1)

        return self.boxes.reached(len(points), contains)

    def clearance(self, box: int, points: np.ndarray) -> np.ndarray:
        """Return the scaled distance from each point in `box` to its nearest expanded boundary."""
        varying_axes = np.isfinite(self.boxes.scale)
        margins = np.minimum(points - self.low[box], self.high[box] - points)
        return (margins[:, varying_axes] / self.boxes.scale[varying_axes]).min(
            axis=1, initial=np.inf
        )
