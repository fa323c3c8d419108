"""Links inside one block of rows, reduced to what grows with the rows and not with their pairs."""

from __future__ import annotations

import numpy as np


def allowed(linked: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Drop the links that another block counts: inside a chunk where the block joins two, and of a row with itself."""
    if chunk.min() != chunk.max():
        linked = linked & (chunk[:, None] != chunk[None, :])
    np.fill_diagonal(linked, False)
    return linked


def smallest_linked(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For every row the smallest node that links lead to, itself included."""
    root = nodes.copy()
    rows, columns = np.nonzero(linked)
    while True:
        new = root.copy()
        np.minimum.at(new, rows, root[columns])
        if (new == root).all():
            return root
        root = new
