"""DartMinHash (Christiani, 2020): MinHash signatures for estimating weighted Jaccard similarity.

Each element has a plane with a weight axis and a rank axis, divided into unit regions. A region's hash determines
the number and positions of its darts (pseudorandom points), so all sets share the same darts. A dart hits a set if
it lies below the set's weight for that element. Each dart is assigned to one coordinate of the signature, which
keeps its lowest-ranked hit. Two sets match in a coordinate with probability equal to their weighted Jaccard similarity.

Only the lowest-ranked regions are visited, so a signature of k coordinates for n elements costs about n + k log k
steps rather than n * k.
"""

import math

import numpy as np

from wellpanel.llm.kernels import expand_counts
from wellpanel.llm.shingles import GOLDEN_GAMMA, Hashes, mix64

_NO_DART = np.iinfo(np.uint64).max
_COORDINATE_BITS = 24
_COUNT_BITS = 16

# Inverse CDF lookup table for a Poisson distribution with mean 1, used to sample the number of darts per region.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**_COUNT_BITS) + 0.5) / 2**_COUNT_BITS,
).astype(np.uint8)


def compute_signatures(elements: Hashes, weights: np.ndarray, size: int) -> np.ndarray:
    """Compute one signature of ``size`` coordinates per set. Regions are sized for weights of about 1 or more.

    Each coordinate holds the minimum rank among its hits, which also identifies that dart. Empty sets get a
    constant signature.
    """
    min_ranks = np.full((elements.row_count, size), _NO_DART, np.uint64)
    total_weights = np.bincount(elements.rows, weights, elements.row_count)
    pending = total_weights > 0
    # Choose a rank interval wide enough that one iteration usually fills every coordinate.
    stride = np.ceil(
        size * (math.log(size) + 1) / np.where(pending, total_weights, 1)
    ).astype(np.int64)

    element_idx, weight_level = _expand_counts_unsigned(
        np.ceil(weights).astype(np.int64)
    )
    strip_hashes = mix64(elements.values[element_idx] + weight_level * GOLDEN_GAMMA)
    rows = elements.rows[element_idx]
    residual_weights = weights[element_idx] - weight_level
    rank_start = np.zeros(elements.row_count, np.uint64)
    while pending.any():
        active = pending[rows]
        strip_hashes = strip_hashes[active]
        rows = rows[active]
        residual_weights = residual_weights[active]
        strip_idx, ranks, coordinates = _throw_darts(
            strip_hashes, residual_weights, rank_start[rows], stride[rows], size
        )
        np.minimum.at(
            min_ranks.reshape(-1), rows[strip_idx] * size + coordinates, ranks
        )
        pending &= (min_ranks == _NO_DART).any(axis=1)
        rank_start += stride.view(np.uint64)
        stride = (stride + 1) // 2
    return min_ranks


def _throw_darts(
    strip_hashes: np.ndarray,
    residual_weights: np.ndarray,
    rank_start: np.ndarray,
    stride: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, rank and coordinate of each dart in a rank interval.

    A strip is one unit of weight wide. Darts that miss the set get the rank ``_NO_DART``.
    """
    strip_idx, rank_level = _expand_counts_unsigned(stride)
    rank_level += rank_start[strip_idx]
    region_hashes = mix64(strip_hashes[strip_idx] + rank_level * GOLDEN_GAMMA)
    region_idx, dart_idx = _expand_counts_unsigned(
        _POISSON_DART_COUNTS[(region_hashes >> (64 - _COUNT_BITS)).view(np.int64)]
    )
    dart_hashes = mix64(region_hashes[region_idx] + dart_idx * GOLDEN_GAMMA)
    strip_idx = strip_idx[region_idx]
    ranks = (rank_level[region_idx] << (64 - _COORDINATE_BITS)) | (
        dart_hashes >> _COORDINATE_BITS
    )
    coordinates = ((dart_hashes & (2**_COORDINATE_BITS - 1)) * size) >> _COORDINATE_BITS

    boundary_idx = np.flatnonzero((residual_weights < 1)[strip_idx])
    ranks[
        boundary_idx[
            mix64(dart_hashes[boundary_idx]) / 2.0**64
            >= residual_weights[strip_idx[boundary_idx]]
        ]
    ] = _NO_DART
    return strip_idx, ranks, coordinates.view(np.int64)


def _expand_counts_unsigned(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``expand_counts``, but return the positions as unsigned integers for hashing."""
    parent_idx, positions = expand_counts(counts)
    return parent_idx, positions.view(np.uint64)


def required_band_count(threshold: float, band_size: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at the threshold."""
    collision_prob = threshold**band_size
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band to a signed key. Each band has its own seed to avoid collisions across bands."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for i in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, i])
    return keys.view(np.int64)
