"""The Walsh-Hadamard transform of rows of numbers, without matrix products."""

from __future__ import annotations

import numpy as np


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The unscaled transform of each row, whose length is a power of two; exact for whole numbers."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, width // (2 * half), 2, half)
        first, second = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([first + second, first - second], axis=2).reshape(n, width)
        half *= 2
    return rows


def coarse_to_fine(width: int) -> np.ndarray:
    """Places of the coefficients, those first whose patterns change sign least often."""
    patterns = walsh_hadamard(np.eye(width, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=1) != 0).sum(axis=1))
