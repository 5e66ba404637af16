"""Links between the rows of one task."""

from __future__ import annotations

import numpy as np


def labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that it reaches over the links (a, b)."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def star(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as (a, b) do, one for each node that isn't its group's smallest."""
    low = labels(n, a, b)
    nodes = np.flatnonzero(low != np.arange(n))
    return nodes, low[nodes]
