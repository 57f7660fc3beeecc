"""Eigenvalues and eigenvectors of a symmetric integer matrix, from its exact characteristic polynomial.

The polynomial's coefficients are worked out modulo many primes, each by
reduction to Hessenberg form, and put together by Chinese remaindering.  All
its roots are real, so the sign changes in the coefficients of ``p(x + a)``
count the roots above ``a`` exactly; halving intervals separates the roots and
narrows them to any precision.  Inverse iteration in long decimals then finds
the vectors that the matrix less the root sends to zero.
"""

from __future__ import annotations

import decimal
from math import gcd

import numpy as np

# A root is known to this fraction of the largest possible one.
ROOT_BITS = 160


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` (at most 2**31), as many as it takes for their product to exceed ``product``."""
    small = [k for k in range(2, int(limit**0.5) + 1) if all(k % j for j in range(2, int(k**0.5) + 1))]
    all_small = 1
    for k in small:
        all_small *= k
    found, reached, at = [], 1, limit
    while reached <= product:
        at -= 1
        if gcd(at, all_small) == 1:
            found.append(at)
            reached *= at
    return found


def coefficient_bound(trace: int, size: int) -> int:
    """No coefficient of a matrix without negative eigenvalues is larger than this."""
    return (1 + trace // size + 1) ** size


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo ``primes``; 0 stays 0."""
    result, square, power = np.ones_like(values), values.copy(), primes - 2
    while power.any():
        result = np.where(power & 1, result * square % primes, result)
        square, power = square * square % primes, power >> 1
    return np.where(values == 0, 0, result)


def polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo each prime, the constant one first."""
    p = np.array(primes, np.int64)
    each, size = np.arange(len(p)), len(matrix)
    h = np.stack([(matrix % prime).astype(np.int64) for prime in primes])
    wide, tall = p[:, None], p[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[each, pivot], h[each, k + 1] = h[each, k + 1], h[each, pivot]
        h[each, :, pivot], h[each, :, k + 1] = h[each, :, k + 1], h[each, :, pivot]
        ratio = h[:, k + 2 :, k] * _inverse(h[:, k + 1, k], p)[:, None] % wide
        h[:, k + 2 :] = (h[:, k + 2 :] - ratio[:, :, None] * h[:, None, k + 1] % tall) % tall
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * ratio[:, None] % tall).sum(axis=2)) % wide

    # Polynomials of the leading blocks of size 0, 1, ... by expansion along the last column.
    blocks = np.zeros((size + 1, len(p), size + 1), np.int64)
    blocks[0, :, 0] = 1
    for k in range(size):
        blocks[k + 1, :, 1:] = blocks[k, :, :-1]
        below = np.ones_like(p)
        for row in range(k, -1, -1):
            blocks[k + 1] = (blocks[k + 1] - (h[:, row, k] * below % p)[:, None] * blocks[row]) % wide
            below = below * h[:, row, row - 1] % p if row else below
    return blocks[size]


def combine(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers of least size with these residues, one row of residues per prime."""
    product = 1
    for prime in primes:
        product *= prime
    parts = [product // prime for prime in primes]
    weights = [part * pow(part % prime, -1, prime) for part, prime in zip(parts, primes)]
    sums = (sum(int(r) * weight for r, weight in zip(column, weights)) % product for column in residues.T)
    return [value - product if 2 * value > product else value for value in sums]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are larger than ``at``, repeated ones counted as often as they occur."""
    shifted = polynomial[::-1]
    for end in range(len(shifted) - 1, 0, -1):
        for k in range(1, end + 1):
            shifted[k] += at * shifted[k - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, most: int) -> list[tuple[int, int, int]]:
    """The ``count`` largest positive roots, or all, falling: (numerator, bits, times), the root being numerator / 2**bits.

    ``most`` is at least the largest root.  Roots closer together than
    ``most / 2**ROOT_BITS`` are given as one that occurs several times.
    """
    degree = len(polynomial) - 1
    bits = max(0, ROOT_BITS - most.bit_length())
    # The roots of this polynomial are 2**bits times as large, so all borders are integers.
    scaled = [value << bits * (degree - k) for k, value in enumerate(polynomial)]
    width = 1 << max(0, most.bit_length() + bits - ROOT_BITS)

    def value(at: int) -> int:
        total = 0
        for coefficient in reversed(scaled):
            total = total * at + coefficient
        return total

    found, taken = [], 0
    top = (most << bits) + 1
    open_ranges = [(0, top, roots_above(scaled, 0), 0)]
    while open_ranges and taken < count:
        low, high, below, over = open_ranges.pop()  # roots above low, and above high
        if below == over:
            continue
        if below - over == 1:
            # Each root above a point turns the sign once, so the sign tells on which side of the root it lies.
            turned = -1 if over % 2 else 1
            while high - low > width:
                middle = (low + high) // 2
                low, high = (low, middle) if value(middle) * turned >= 0 else (middle, high)
        if high - low <= width:
            found.append((high, bits, below - over))
            taken += below - over
            continue
        middle = (low + high) // 2
        between = roots_above(scaled, middle)
        open_ranges += [(low, middle, below, between), (middle, high, between, over)]
    return found


def _factor(matrix: np.ndarray, root: decimal.Decimal, tiny: decimal.Decimal) -> tuple[np.ndarray, list[int]]:
    """Triangular factors of ``matrix - root`` in one array, and the order of its rows."""
    size = len(matrix)
    lu, order = matrix - root * np.eye(size, dtype=int).astype(object), list(range(size))
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(lu[k:, k])))
        lu[[k, pivot]] = lu[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        if abs(lu[k, k]) < tiny:
            lu[k, k] = tiny
        lu[k + 1 :, k] /= lu[k, k]
        lu[k + 1 :, k + 1 :] -= np.outer(lu[k + 1 :, k], lu[k, k + 1 :])
    return lu, order


def _solve(lu: np.ndarray, order: list[int], vector: np.ndarray) -> np.ndarray:
    x = vector[order].copy()
    for k in range(len(x)):
        x[k] -= lu[k, :k] @ x[:k] if k else 0
    for k in range(len(x) - 1, -1, -1):
        x[k] = (x[k] - (lu[k, k + 1 :] @ x[k + 1 :] if k + 1 < len(x) else 0)) / lu[k, k]
    return x


def eigenvectors(matrix: np.ndarray, roots: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and their unit vectors (as columns), one for each time a root occurs."""
    size = len(matrix)
    values, vectors = [], []
    with decimal.localcontext() as context:
        # Twice the digits of the roots: a solution is then right to about as many digits as the roots are.
        context.prec = 2 * int(ROOT_BITS * 0.302) + len(str(int(np.abs(matrix).max())))
        exact = np.array([[decimal.Decimal(int(x)) for x in row] for row in matrix], object)
        for numerator, bits, times in roots:
            root = decimal.Decimal(numerator) / (1 << bits)
            lu, order = _factor(exact, root, root.scaleb(-context.prec + 5))
            same: list[np.ndarray] = []
            for start in range(times):
                vector = np.array([decimal.Decimal(1 + (k * (start + 3) + start) % (size + 7)) for k in range(size)], object)
                for _ in range(3):
                    vector = _solve(lu, order, vector)
                    for other in same:
                        vector = vector - other * (vector @ other)
                    vector = vector / (vector @ vector).sqrt()
                same.append(vector)
                vectors.append(vector.astype(float))
                values.append(float(root))
    return np.array(values), np.array(vectors).reshape(-1, size).T
