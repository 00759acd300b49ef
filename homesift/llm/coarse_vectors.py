"""4-bit scalar quantisation of unit vectors, for pruning candidate pairs with no false negatives.

A code is an eighth the size of a float32 vector. Its last byte bounds the angular quantisation
error, so the spherical triangle inequality bounds the true angle between any pair.
"""

from math import acos, pi

import numpy as np

# Far larger than float32 rounding error, so comparisons with this tolerance never miss a pair.
SCREENING_TOLERANCE = 1e-3

# The 16 quantisation levels are evenly spaced from -_MAX_LEVEL to +_MAX_LEVEL.
_MAX_LEVEL = 7.5
_STEPS_PER_RADIAN = 160


def quantize_vectors(unit_vectors: np.ndarray) -> np.ndarray:
    """Encode each unit vector as a row of packed 4-bit levels followed by an error bound byte."""
    unit_vectors = np.pad(unit_vectors, [(0, 0), (0, unit_vectors.shape[1] % 2)])
    scaled = unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    levels = np.rint((scaled + 1) * _MAX_LEVEL).astype(np.uint8)
    errors = np.arccos(
        (_levels_to_unit_vectors(levels) * unit_vectors).sum(axis=1).clip(0, 1)
    )
    high, low = np.hsplit(levels, 2)
    return np.column_stack(
        [high << 4 | low, (errors * _STEPS_PER_RADIAN + 1).astype(np.uint8)]
    )


def candidate_pair_mask(codes: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return a mask of all pairs with cosine >= ``min_cosine``, possibly with false positives."""
    directions = _levels_to_unit_vectors(
        np.hstack([codes[:, :-1] >> 4, codes[:, :-1] & 15])
    )
    directions = directions.astype(np.float32)
    errors = codes[:, -1] / _STEPS_PER_RADIAN
    max_angles = np.minimum(acos(min_cosine) + errors + errors.max(), pi)
    thresholds = (np.cos(max_angles) - SCREENING_TOLERANCE).astype(np.float32)
    return directions @ directions.T >= thresholds[:, None]


def _levels_to_unit_vectors(levels: np.ndarray) -> np.ndarray:
    values = levels - _MAX_LEVEL
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))
