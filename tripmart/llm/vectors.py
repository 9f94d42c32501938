"""Reading embedding columns as NumPy matrices."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa


def usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of an array column that hold a finite vector other than zero, and their matrix.

    A vector that is null, empty or zero or that holds a null or non-finite
    component is left out, and so is one of another length than the first.
    """
    rows, found = [], []
    for i, v in enumerate(column.to_pylist()):
        if v and None not in v:
            v = np.array(v, dtype=np.float64)
            if np.isfinite(v).all() and v.any() and (not found or len(v) == len(found[0])):
                rows.append(i)
                found.append(v)
    return np.array(rows, dtype=np.int64), np.array(found)


def digest(v: np.ndarray) -> bytes:
    """Equal for equal vectors."""
    return hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest()


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """Vectors stored as bytes, one per row."""
    return np.stack([np.frombuffer(x, dtype=dtype) for x in column.to_pylist()])
