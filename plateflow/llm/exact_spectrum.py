"""Largest eigenvalues and eigenvectors of a symmetric integer matrix, exactly.

The characteristic polynomial is computed modulo many primes, by Hessenberg
reduction, and put together by Chinese remaindering.  All its roots are real,
so the sign changes in its coefficients, moved to a point, count the roots
above that point; halving intervals isolates each root to any precision.
Inverse iteration in long decimals then finds the null space of the matrix
less the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import pairwise

import numpy as np

FRACTION_BITS = 80  # binary digits of a root after the point
DIGITS = 120  # decimal digits of the inverse iteration
TURNS = 3


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases are certain below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power != 1 and all((power := power if i == 0 else power * power % n) != n - 1 for i in range(twos)):
            return False
    return True


def primes_above(bound: int) -> list[int]:
    """Primes below 2**31, largest first, whose product exceeds ``bound``."""
    found, product, n = [], 1, 2 ** 31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime ``p``, constant first.
    ``matrix`` holds residues (int64)."""
    a, n = matrix.copy(), len(matrix)
    for k in range(n - 2):
        below = np.flatnonzero(a[k + 1:, k])
        if not len(below):
            continue
        if below[0]:
            rows = [k + 1, k + 1 + below[0]]
            a[rows] = a[rows[::-1]]
            a[:, rows] = a[:, rows[::-1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1] % p) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % p).sum(1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    weights = np.zeros(0, np.int64)  # products of the entries under the diagonal
    for k in range(n):
        if k:
            weights = np.append(weights, 1) * a[k, k - 1] % p
        leading[k + 1, 1:] = leading[k, :-1]
        taken = np.append(a[:k, k] * weights % p, a[k, k])
        leading[k + 1] = (leading[k + 1] - (taken[:, None] * leading[:k + 1] % p).sum(0)) % p
    return leading[n]


def combine(residues: dict[int, np.ndarray]) -> list[int]:
    """Polynomial det(t - matrix) of a matrix without negative eigenvalues from
    its residues by prime.  Such coefficients alternate in sign."""
    modulus = 1
    for p in residues:
        modulus *= p
    total = [0] * len(next(iter(residues.values())))
    for p, found in residues.items():
        others = modulus // p
        unit = others * pow(others % p, -1, p)
        for k, c in enumerate(found.tolist()):
            total[k] += unit * (c if (len(total) - 1 - k) % 2 == 0 else -c)
    return [c % modulus * (-1) ** (len(total) - 1 - k) for k, c in enumerate(total)]


def roots_above(polynomial: list[int], point: int) -> int:
    """Number of roots over ``point``, multiple ones counted as often as they
    occur; all roots must be real."""
    moved = polynomial[::-1]
    for stop in range(len(moved), 1, -1):
        for k in range(1, stop):
            moved[k] += moved[k - 1] * point
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in pairwise(signs))


def _value(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def largest_roots(polynomial: list[int], bound: int, count: int) -> Iterator[int]:
    """The ``count`` largest positive roots, times 2**FRACTION_BITS and rounded
    up, largest first.  ``bound`` is not below any root."""
    degree = len(polynomial) - 1
    scaled = [c << FRACTION_BITS * (degree - k) for k, c in enumerate(polynomial)]
    for nth in range(1, min(count, roots_above(scaled, 0)) + 1):
        low, high = 0, bound << FRACTION_BITS
        above_low, above_high = roots_above(scaled, low), 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            if above >= nth:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        # One root is left between: the sign changes there.
        sign = _value(scaled, high) > 0
        while high - low > 1:
            middle = (low + high) // 2
            value = _value(scaled, middle)
            if value == 0 or (value > 0) == sign:
                high = middle
                if value == 0:
                    break
            else:
                low = middle
        yield high


def _apart(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector in the direction of ``vector`` at right angles to the others."""
    for other in others:
        vector = vector - (vector * other).sum() * other
    return vector / (vector * vector).sum().sqrt()


def null_vectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """One unit eigenvector (row) for each root, at right angles to each other;
    the entry that is largest in size is positive."""
    n, found = len(matrix), []
    with localcontext() as context:
        context.prec = DIGITS
        entries = np.array([[Decimal(v) for v in row] for row in matrix], object)
        tiny = max(abs(entries).max(), 1) * Decimal(10) ** (10 - DIGITS)
        for root in roots:
            a = entries - np.diag([Decimal(root) / 2 ** FRACTION_BITS] * n) * np.eye(n, dtype=int)
            steps = []
            for k in range(n):  # elimination with row swaps, kept for every turn
                best = k + int(np.argmax(abs(a[k:, k])))
                a[[k, best]] = a[[best, k]]
                if abs(a[k, k]) < tiny:
                    a[k, k] = tiny
                factors = a[k + 1:, k] / a[k, k]
                a[k + 1:, k:] -= factors[:, None] * a[k, k:]
                steps.append((best, factors))
            # Every root has its own start, so that equal ones find different vectors.
            vector = _apart(np.array([Decimal(1) / (k + 2 + len(found)) for k in range(n)], object), found)
            for _ in range(TURNS):
                for k, (best, factors) in enumerate(steps):
                    vector[[k, best]] = vector[[best, k]]
                    vector[k + 1:] -= factors * vector[k]
                for k in reversed(range(n)):
                    vector[k] = (vector[k] - (a[k, k + 1:] * vector[k + 1:]).sum()) / a[k, k]
                vector = _apart(vector / abs(vector).max(), found)
            found.append(vector * (1 if vector[np.argmax(abs(vector))] > 0 else -1))
    return np.array(found, np.float64).reshape(len(found), n)
