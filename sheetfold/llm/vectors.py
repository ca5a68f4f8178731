"""Checks shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np


def usable(vector) -> bool:
    """False for null and empty vectors, for null or non-finite components and for zero."""
    if vector is None or not len(vector):
        return False
    values = np.asarray(vector, dtype=np.float64)
    return bool(np.isfinite(values).all() and values.any())


def unit_rows(vectors) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosines(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Products of unit vectors along the last axis.

    Each is added up by itself, so equal vectors have equal results wherever they
    stand; a matrix product rounds by position."""
    return np.ascontiguousarray(rows * others).sum(axis=-1)
