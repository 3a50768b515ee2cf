"""Binary decision tree ensembles stored as flat arrays for vectorized batch inference."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Rows above the threshold go right; a numeric child is a leaf value."""

    feature: int
    threshold: float
    left: "Split | float"
    right: "Split | float"


class FlatForest:
    """A forest in four node arrays, roots first. Siblings are adjacent; a leaf points to itself."""

    def __init__(self, trees: Iterable[Split | float]):
        nodes = [(tree, 0) for tree in trees]
        self.n_trees = len(nodes)
        rows = []
        for position, (node, depth) in enumerate(nodes):
            if isinstance(node, Split):
                rows.append((node.feature, node.threshold, len(nodes), 0.0))
                nodes += [(node.left, depth + 1), (node.right, depth + 1)]
            else:
                rows.append((0, np.inf, position, node))
        self.feature, self.threshold, self.left, self.value = map(
            np.array, zip(*rows, strict=True)
        )
        self.depth = nodes[-1][1]

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of all trees' predicted leaf values for each row of ``features``."""
        nodes = np.tile(np.arange(self.n_trees), (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return self.value[nodes].sum(axis=1)
