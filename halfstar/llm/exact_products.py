"""Exact integer matrix multiplication at the speed of floating-point BLAS.

A double represents every integer up to 2^53 exactly. Each integer is split into *limbs* narrow enough that no dot
product of limbs, and no partial sum, reaches that limit in any summation order. The limb products are therefore exact,
and are shifted and accumulated in 64-bit integers.
"""

import numpy as np

EXACT_BITS = 53


def max_limb_bits(n_terms: int) -> int:
    """Return the largest limb width for which a sum of ``n_terms`` products stays below 2^53."""
    return (EXACT_BITS - (n_terms - 1).bit_length()) // 2


def split_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split integers into the fewest float64 limbs of magnitude below ``2 ** limb_bits``, least significant first."""
    magnitudes = np.abs(values)
    signs = np.sign(values).astype(np.float64)
    bit_width = int(magnitudes.max(initial=1)).bit_length()
    return [
        signs * ((magnitudes >> shift) & (2**limb_bits - 1))
        for shift in range(0, bit_width, limb_bits)
    ]


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices or batches of them; exact wherever the result fits in int64."""
    limb_bits = max_limb_bits(left.shape[-1])
    right_limbs = split_limbs(right, limb_bits)
    total = None
    for i, left_limb in enumerate(split_limbs(left, limb_bits)):
        for j, right_limb in enumerate(right_limbs):
            product = (left_limb @ right_limb).astype(np.int64)
            total = (
                product if total is None else total + (product << (i + j) * limb_bits)
            )
    return total


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid (the lowest on ties) and the squared distance to it.

    Both inputs may be batches of matrices. A point's squared norm is the same for all centroids, so it is added last.
    """
    distances = exact_matmul(points, -2 * centroids.swapaxes(-1, -2))
    distances += (centroids * centroids).sum(axis=-1)[..., None, :]
    nearest = distances.argmin(axis=-1)
    return nearest, np.take_along_axis(distances, nearest[..., None], -1)[..., 0] + (
        points * points
    ).sum(axis=-1)
