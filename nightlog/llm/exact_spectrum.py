"""Eigenvalues and eigenvectors of symmetric whole-number matrices, free of rounding.

The characteristic polynomial is found modulo many primes, by reduction to Hessenberg
form, and put together by Chinese remaindering. All its roots are real, so Descartes'
rule of signs counts those above any point exactly, repeated ones included. Vectors
come from inverse iteration in long decimals.

The primes are dealt to Spark tasks. The rest grows with the matrix alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Significant bits of an eigenvalue against the trace, and digits of all decimals.
ROOT_BITS = 128
DIGITS = 90


def primes(bits: int) -> list[int]:
    """Primes just below 2**31 whose product has more than ``bits`` bits."""
    found, candidate = [], 2**31 - 1
    while sum(p.bit_length() - 1 for p in found) <= bits:
        # These bases tell primes from all composite numbers of this size.
        if all(_passes(candidate, base) for base in (2, 3, 5, 7)):
            found.append(candidate)
        candidate -= 2
    return found


def _passes(n: int, base: int) -> bool:
    """The Miller-Rabin test."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    x = pow(base, (n - 1) >> twos, n)
    return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, the constant first, of the characteristic polynomial modulo ``p``."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    # Row k has the polynomial of the first k rows and columns.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, size + 1):
        weights, product = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weights[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, the constant first, of a symmetric matrix without negative
    eigenvalues, of Python integers."""
    size = len(matrix)
    mean = int(matrix.trace()) // size + 1
    # A coefficient is a sum of products of eigenvalues, the largest when all are equal.
    bits = max((math.comb(size, k) * mean**k).bit_length() for k in range(size + 1)) + 1
    chosen = primes(bits)

    def reduce(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(residues=[polynomial_modulo(matrix, p).tolist() for p in part["prime"].tolist()])

    dealt = spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(min(len(chosen), spark.sparkContext.defaultParallelism))
    modulus, total = math.prod(chosen), [0] * (size + 1)
    for row in dealt.mapInPandas(reduce, "prime long, residues array<long>").collect():
        share = modulus // row.prime
        share *= pow(share, -1, row.prime)
        total = [t + r * share for t, r in zip(total, row.residues)]
    return [t - modulus if 2 * t > modulus else t for t in (t % modulus for t in total)]


class RealRoots:
    """The roots of a polynomial that has only real, non-negative ones, in units of 2**-``shift``."""

    def __init__(self, coefficients: list[int], bound: int):
        self.shift = max(0, ROOT_BITS - bound.bit_length())
        size = len(coefficients) - 1
        self.coefficients = [c << self.shift * (size - k) for k, c in enumerate(coefficients)]
        self.bound = (bound << self.shift) + 1
        self._above: dict[int, int] = {}

    def above(self, point: int) -> int:
        """Number of roots above ``point``: the sign changes of the polynomial moved there."""
        if point not in self._above:
            moved = self.coefficients[:]
            for i in range(len(moved) - 1):
                for k in range(len(moved) - 2, i - 1, -1):
                    moved[k] += point * moved[k + 1]
            signs = [c > 0 for c in moved if c]
            self._above[point] = sum(a != b for a, b in zip(signs, signs[1:]))
        return self._above[point]

    def root(self, rank: int) -> int:
        """The root with this rank, from 1 for the largest, rounded up."""
        if self.above(0) < rank:
            return 0
        low = max((a for a, n in self._above.items() if n >= rank), default=0)
        high = min((a for a, n in self._above.items() if n < rank), default=self.bound)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.above(middle) >= rank else (low, middle)
        return high


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination on arrays of decimals; a vanishing pivot counts as a tiny one."""
    rows = np.column_stack([matrix, right])
    for k in range(len(rows)):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or Decimal(10) ** -DIGITS
        rows[k + 1 :, k:] -= (rows[k + 1 :, k] / rows[k, k])[:, None] * rows[k, k:]
    found = rows[:, -1]
    for k in range(len(rows) - 1, -1, -1):
        found[k] = (found[k] - (rows[k, k + 1 : -1] * found[k + 1 :]).sum()) / rows[k, k]
    return found


def eigenpairs(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[list[Decimal], np.ndarray]:
    """The ``most`` largest positive eigenvalues of a symmetric matrix of Python integers
    without negative eigenvalues, and unit eigenvectors as columns of decimals."""
    trace = int(matrix.trace())
    values, vectors = [], []
    if not trace:
        return values, np.empty((len(matrix), 0), object)
    roots = RealRoots(characteristic_polynomial(spark, matrix), trace)
    with localcontext(prec=DIGITS):
        scaled = np.array([[Decimal(int(c)) / trace for c in row] for row in matrix], object)
        unit, random = Decimal(trace << roots.shift), np.random.default_rng(0)
        for rank in range(1, min(most, len(matrix)) + 1):
            root = roots.root(rank)
            if not root:
                break
            value = Decimal(root) / unit
            vector = np.array([Decimal(int(c)) for c in random.integers(1, 1000, len(matrix))], object)
            for _ in range(3):
                vector = _solve(scaled - np.diag([value] * len(matrix)), vector)
                for earlier in vectors:
                    vector = vector - (vector * earlier).sum() * earlier
                vector = vector / (vector * vector).sum().sqrt()
            values.append(value * trace)
            vectors.append(vector if vector[np.argmax(np.abs(vector))] > 0 else -vector)
        return values, np.array(vectors, object).reshape(len(vectors), len(matrix)).T
