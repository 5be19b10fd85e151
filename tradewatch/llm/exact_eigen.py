"""Eigenvalues and eigenvectors of symmetric integer matrices from their exact characteristic polynomial.

The polynomial is computed modulo many primes, each on its own, and put together by Chinese remaindering.
Nothing is rounded before the roots are bracketed, so equal eigenvalues are told from close ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from itertools import accumulate

import numpy as np

#: Bits that an eigenvalue is bracketed to, as a share of the trace, and decimal digits that vectors are solved with.
ROOT_BITS = 160
DIGITS = 70


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that leave no exception below 3.2 thousand million."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(bound: int) -> list[int]:
    """Primes below 2**31, largest first, whose product exceeds twice ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= 2 * bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo the prime ``p`` of det(x - matrix), highest power first.

    The matrix is brought to Hessenberg form by similarity steps; the polynomials of its leading blocks then follow
    from each other.
    """
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        row = m + below[0]
        h[[m, row]] = h[[row, m]]
        h[:, [m, row]] = h[:, [row, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - np.outer(factors, h[m]) % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(axis=1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        weights, path = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - (weights[:, None] * blocks[:k] % p).sum(axis=0)) % p
    return blocks[d, ::-1]


def combine(residues: Iterator[tuple[int, Sequence[int]]]) -> list[int]:
    """Integers from their residues modulo distinct primes, each the one closest to zero."""
    values, product = None, 1
    for p, row in residues:
        values = values or [0] * len(row)
        inverse = pow(product, -1, p)
        values = [v + product * ((int(r) - v) * inverse % p) for v, r in zip(values, row)]
        product *= p
    return [v - product if 2 * v > product else v for v in values or []]


def largest_roots(polynomial: list[int], count: int) -> list[tuple[Decimal, int]]:
    """The largest positive roots with their multiplicities, ``count`` in all, as shares of the sum of all roots.

    ``polynomial`` has real roots only, none negative. Then the sign changes of its coefficients around a point
    are exactly the roots above that point, which brackets every root by halving intervals.
    """
    degree, total = len(polynomial) - 1, -polynomial[1] if len(polynomial) > 1 else 0
    if total <= 0:
        return []
    extra = max(0, ROOT_BITS - total.bit_length())
    scaled = [c << extra * i for i, c in enumerate(polynomial)]

    def above(point: int) -> int:
        around = [c * point ** (degree - i) for i, c in enumerate(scaled)] if point else scaled
        for end in range(degree + 1, 1, -1) if point else ():
            around[:end] = accumulate(around[:end])
        signs = [c > 0 for c in around if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def odd_above(point: int) -> bool:
        value = 0
        for c in scaled:
            value = value * point + c
        return value < 0

    found: list[tuple[Decimal, int]] = []
    whole = total << extra
    pending = [(0, whole, above(0), 0)]
    while pending and sum(n for _, n in found) < count:
        low, high, from_low, from_high = pending.pop()
        n = from_low - from_high
        if n == 0:
            continue
        if n == 1:
            while high - low > 1:
                middle = (low + high) // 2
                value_odd = odd_above(middle)
                low, high = (middle, high) if value_odd != bool(from_high % 2) else (low, middle)
        if high - low > 1:
            middle = (low + high) // 2
            from_middle = above(middle)
            pending += [(low, middle, from_low, from_middle), (middle, high, from_middle, from_high)]
            continue
        with localcontext(prec=DIGITS):
            found.append((Decimal(high) / Decimal(whole), min(n, count - sum(n for _, n in found))))
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve by elimination with row exchanges; a vanishing pivot becomes tiny, as inverse iteration wants."""
    a, d = np.concatenate([matrix, right], axis=1), len(matrix)
    for k in range(d):
        row = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, row]] = a[[row, k]]
        a[k, k] = a[k, k] or Decimal(10) ** -(DIGITS - 5)
        a[k + 1 :, k:] -= np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    x = a[:, d:]
    for k in range(d - 1, -1, -1):
        x[k] = (x[k] - a[k, k + 1 : d] @ x[k + 1 :]) / a[k, k] if k < d - 1 else x[k] / a[k, k]
    return x


def unit_vectors(matrix: np.ndarray, trace: int, root: Decimal, multiplicity: int) -> np.ndarray:
    """Orthonormal columns of the null space of matrix / trace - root, by two steps of inverse iteration."""
    with localcontext(prec=DIGITS):
        shifted = np.array([[Decimal(int(v)) / trace for v in row] for row in matrix], dtype=object)
        shifted[np.diag_indices(len(matrix))] -= root
        start = np.random.default_rng(7).integers(1, 1000, (len(matrix), multiplicity))
        vectors = np.array([[Decimal(int(v)) for v in row] for row in start], dtype=object)
        for _ in range(2):
            vectors = _solve(shifted, vectors)
            for j in range(multiplicity):
                for i in range(j):
                    vectors[:, j] -= (vectors[:, i] @ vectors[:, j]) * vectors[:, i]
                vectors[:, j] /= (vectors[:, j] @ vectors[:, j]).sqrt()
        return vectors.astype(np.float64)
