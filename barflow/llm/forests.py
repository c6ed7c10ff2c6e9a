"""Task-local connected components, used to reduce the number of edges that each task emits."""

from __future__ import annotations

import numpy as np


def find_component_min_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in the connected component of each entry in ``ids``.

    Edge ``i`` connects positions ``left[i]`` and ``right[i]``. Equal ids represent the same node.
    """
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left = node_indices[left]
    right = node_indices[right]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        needs_merge = roots[left] != roots[right]
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
    return nodes[roots[node_indices]]
