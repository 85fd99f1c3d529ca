"""Thinning out links inside a task, before their groups are found on Spark."""

from __future__ import annotations

import numpy as np


def spanning_links(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Positions of links that connect the same nodes as all the links ``a``-``b``."""
    parent = list(range(nodes))
    kept = []
    for at, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[x] = y
            kept.append(at)
    return np.array(kept, dtype=np.int64)
