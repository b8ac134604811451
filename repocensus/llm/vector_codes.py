"""Int8 scalar quantization of unit vectors, precise enough to prune most pairs without false negatives.

Each code has a quantization error: the distance between the original and decoded vectors. By the triangle inequality,
the distance between two vectors is at least the distance between their decoded vectors minus both errors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from repocensus.llm import arrays

# Safety margin well above any rounding loss, including from casting the errors to float32.
_TOLERANCE = 1e-6


def _normalize_levels(levels: np.ndarray) -> np.ndarray:
    return levels / np.linalg.norm(levels.astype(np.float64), axis=1, keepdims=True)


def encode(vectors: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the binary code and quantization error of each unit vector."""
    levels = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )
    errors = np.linalg.norm(vectors - _normalize_levels(levels), axis=1) + _TOLERANCE
    codes = arrays.to_string_array(
        levels.ravel(), np.arange(len(levels) + 1) * levels.shape[1]
    )
    return codes.view(pa.binary()), errors.astype(np.float32)


def decode(codes: pa.Array) -> np.ndarray:
    """Decode equal-length codes into unit vectors."""
    return _normalize_levels(
        arrays.text_bytes(codes)[0].view(np.int8).reshape(len(codes), -1)
    )


def may_reach_threshold(
    min_cosine: float, approx_cosines: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Return whether each pair could reach ``min_cosine``, given its codes' cosine and summed quantization errors."""
    return 2 - 2 * approx_cosines <= np.square(
        math.sqrt(2 - 2 * min_cosine) + errors.astype(np.float64)
    )
