"""Exact products of integer matrices at the speed of floating-point ones."""

from __future__ import annotations

import numpy as np


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 arrays, exact wherever the result fits 64 bits.

    Numpy multiplies integer matrices slowly, and floats are only exact below 2^53.  So each
    integer is cut into limbs short enough that a sum of limb products stays below that.
    The partial products are shifted and added as 64-bit integers.
    """
    width = a.shape[-1]
    bits = (53 - max(width - 1, 1).bit_length()) // 2
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            if bits * (i + j) < 64:
                total += (x @ y).astype(np.int64) << np.int64(bits * (i + j))
    return total


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    limbs = []
    while x.size and max(int(x.max()), -int(x.min())) > 1 << bits:
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]
