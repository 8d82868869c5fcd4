"""Computes the leading eigenvalues and eigenvectors of a positive semi-definite integer matrix.

A floating-point solver's error is proportional to the largest eigenvalue, so small eigenvalues
become indistinguishable from zero. This module computes the characteristic polynomial, and hence
the rank, exactly. Each root is then found to :data:`ROOT_BITS` significant bits, however much the
roots differ in magnitude.

Matrices are NumPy arrays of Python integers, and polynomial coefficients are ordered from the
highest degree. The expensive steps process one prime or a few roots at a time, so they can be
distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from decimal import Context, Decimal, localcontext
from fractions import Fraction
from itertools import groupby, pairwise
from math import hypot, isqrt

import numpy as np

ROOT_BITS = 128

# float64 represents all integers up to this value exactly.
_EXACT_IN_DOUBLES = 1 << 53
_INVERSE_ITERATIONS = 3
# The float64 solver is tried for roots above this fraction of the trace. The same value is the
# relative offset of its shift from the root.
_RESOLUTION = Fraction(1, 1 << 40)
_MAX_CORRECTIONS = 12


def select_primes(matrix: np.ndarray) -> list[int]:
    """Select primes whose product exceeds twice any coefficient of the characteristic polynomial.

    The absolute coefficients sum to the product of all ``1 + eigenvalue``, which for a given trace
    is largest when the eigenvalues are equal. The primes are small enough that matrix-vector
    products of residues are exact in float64, which allows fast BLAS multiplication.
    """
    bound = 2 * (2 + matrix.trace() // len(matrix)) ** len(matrix)
    primes = []
    product = 1
    candidate = isqrt(_EXACT_IN_DOUBLES // len(matrix)) - 1 | 1
    divisors = np.arange(3, isqrt(candidate) + 1, 2)
    while product <= bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def _matmul_mod(first: np.ndarray, second: np.ndarray, prime: int) -> np.ndarray:
    return (first @ second).astype(np.int64) % prime


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return a similar matrix in upper Hessenberg form, modulo ``prime``.

    Each column expresses the image of one basis vector in terms of the basis so far, and the
    residual becomes the next basis vector. A vector is 1 at its own pivot and 0 at all earlier
    pivots, so the basis restricted to the pivots is triangular and its inverse is built row by row.
    """
    residues = (matrix % prime).astype(float)
    size = len(matrix)
    hessenberg = np.zeros((size, size), np.int64)
    pivots = np.zeros(size, np.intp)
    basis = np.zeros((size, size))
    inverse = np.eye(size)
    residual = np.zeros(size, np.int64)
    for k in range(size):
        if residual.any():
            pivots[k] = residual.argmax()
            hessenberg[k, k - 1] = residual[pivots[k]]
            basis[k] = residual * pow(int(hessenberg[k, k - 1]), -1, prime) % prime
        else:
            pivots[k] = np.setdiff1d(np.arange(size), pivots[:k])[0]
            basis[k, pivots[k]] = 1
        inverse[k, :k] = _matmul_mod(-basis[:k, pivots[k]], inverse[:k, :k], prime)
        image = _matmul_mod(residues, basis[k], prime)
        leading = slice(k + 1)
        hessenberg[leading, k] = _matmul_mod(
            inverse[leading, leading], image[pivots[leading]], prime
        )
        residual = (
            image - _matmul_mod(hessenberg[leading, k], basis[leading], prime)
        ) % prime
    return hessenberg


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime``.

    In Hessenberg form, each leading block's polynomial follows by recurrence from the smaller ones.
    """
    hessenberg = _reduce_to_hessenberg(matrix, prime)
    size = len(matrix)
    block_polys = np.zeros((size + 1, size + 1))
    block_polys[0, -1] = 1
    subdiagonal_products = np.zeros(0, np.int64)
    for k in range(size):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[k, k - 1] % prime, 1
        )
        weights = subdiagonal_products * hessenberg[: k + 1, k] % prime
        weighted_sum = _matmul_mod(weights, block_polys[: k + 1], prime)
        block_polys[k + 1] = (np.roll(block_polys[k], -1) - weighted_sum) % prime
    return block_polys[size].astype(np.int64)


def chinese_remainder(residues: Iterable[tuple[int, Sequence[int]]]) -> list[int]:
    """Return the integers closest to zero that have the given residues modulo each prime."""
    values, modulus = 0, 1
    for prime, remainders in residues:
        steps = (np.array(list(map(int, remainders)), object) - values) * pow(
            modulus, -1, prime
        )
        values, modulus = values + modulus * (steps % prime), modulus * prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def _taylor_shift(polynomial: Sequence[int], point: Fraction, terms: int) -> list[int]:
    """Return positive multiples of the lowest ``terms`` Taylor coefficients at a dyadic point."""
    numerator = point.numerator
    bits = point.denominator.bit_length() - 1
    shifted = [coefficient << bits * j for j, coefficient in enumerate(polynomial)]
    for i in range(terms):
        for j in range(1, len(shifted) - i):
            shifted[j] += numerator * shifted[j - 1]
    return shifted[-terms:]


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count roots above ``point`` by Descartes' rule of signs (exact if all roots are real)."""
    signs = [
        value > 0
        for value in _taylor_shift(polynomial, point, len(polynomial))
        if value
    ]
    return sum(first != second for first, second in pairwise(signs))


def find_largest_roots(
    polynomial: Sequence[int], count: int, skip: int = 0
) -> list[Fraction]:
    """Find up to ``count`` positive roots of a characteristic polynomial, in descending order.

    Roots are repeated by multiplicity. Intervals are bisected, highest first, until each is within
    tolerance. The first ``skip`` roots count towards ``count`` but are not refined or returned.
    """
    roots: list[Fraction] = []
    upper_bound = Fraction(1 << polynomial[1].bit_length())
    intervals = [
        (Fraction(0), upper_bound, _count_roots_above(polynomial, Fraction(0)))
    ]
    while intervals and len(roots) < count:
        low, high, num_above_low = intervals.pop()
        num_inside = num_above_low - len(roots)
        mid = (low + high) / 2
        if (
            not num_inside
            or num_above_low <= skip
            or (high - low) * (1 << ROOT_BITS) <= low
        ):
            roots += [high] * num_inside
            continue
        if num_inside == 1:
            # Once a root is isolated, the sign at the midpoint determines which half contains it.
            (value,) = _taylor_shift(polynomial, mid, 1)
            num_above_mid = len(roots) + (value * (-1) ** len(roots) < 0)
        else:
            num_above_mid = _count_roots_above(polynomial, mid)
        intervals += [(low, mid, num_above_low), (mid, high, num_above_mid)]
    return roots[skip:count]


def cluster_roots(roots: Sequence[Fraction]) -> list[list[Fraction]]:
    """Group descending roots that are too close for inverse iteration alone to separate."""
    clusters: list[list[Fraction]] = []
    for root in roots:
        if not clusters or (clusters[-1][-1] - root) * (1 << ROOT_BITS // 2) > root:
            clusters.append([])
        clusters[-1].append(root)
    return clusters


def _build_lu_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a ``Decimal`` matrix in place and return a solver for its linear systems."""
    row_order = np.arange(len(matrix))
    for k in range(len(matrix)):
        pivot = k + np.argmax(abs(matrix[k:, k]))
        matrix[[k, pivot]], row_order[[k, pivot]] = (
            matrix[[pivot, k]],
            row_order[[pivot, k]],
        )
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[row_order]
        for k in range(len(matrix)):
            solution[k + 1 :] -= matrix[k + 1 :, k] * solution[k]
        for k in reversed(range(len(matrix))):
            solution[k] /= matrix[k, k]
            solution[:k] -= matrix[:k, k] * solution[k]
        return solution

    return solve


def _inverse_iteration_float64(matrix: np.ndarray, root: Fraction) -> np.ndarray | None:
    """Return the eigenvector of an isolated root, or None if float64 cannot resolve it.

    Each inverse iteration step is applied as a correction, solved in float64 from the exact
    residual (Neumaier, 1985), so rounding slows convergence but does not limit precision. Iteration
    stops once the residual is small enough, relative to the cluster gap, for 53-bit accuracy.
    """
    if root < matrix.trace() * _RESOLUTION:
        return None
    shifted = matrix.astype(float) / float(root) - float(1 + _RESOLUTION) * np.eye(
        len(matrix)
    )
    to_int = np.frompyfunc(int, 1, 1)
    vector = to_int(
        np.ldexp(np.random.default_rng(0).normal(size=len(matrix)), 2 * ROOT_BITS)
    )
    with suppress(np.linalg.LinAlgError):
        for _ in range(_MAX_CORRECTIONS):
            exact_residual = (
                matrix @ vector * root.denominator - vector * root.numerator
            )
            residual, norm = (exact_residual / root.numerator).astype(float), isqrt(
                vector @ vector
            )
            if hypot(*residual) < norm >> ROOT_BITS - 8:
                return np.array([vector / norm], float)
            vector -= to_int(np.linalg.solve(shifted, residual))
    return None


def _iterate_in_decimals(matrix: np.ndarray, cluster: Sequence[Fraction]) -> np.ndarray:
    """Compute the eigenvectors of any cluster by inverse iteration in ``Decimal`` arithmetic.

    For a repeated root, an orthonormal basis of its eigenspace is built one vector at a time.
    """
    extra_digits = len(str(matrix.trace() // cluster[-1]))
    rng, eigenvectors = np.random.default_rng(0), []
    with localcontext(Context(prec=extra_digits + ROOT_BITS * 2 // 3)):
        for root, repeats in groupby(cluster):
            # Perturb the root, since an exact eigenvalue would make the system singular.
            perturbed_root = root + root / (1 << ROOT_BITS - 8)
            shift = Decimal(perturbed_root.numerator) / perturbed_root.denominator
            solve = _build_lu_solver(matrix - shift * np.eye(len(matrix), dtype=object))
            for _ in repeats:
                vector = np.array(
                    [Decimal(value) for value in rng.normal(size=len(matrix))]
                )
                for _ in range(_INVERSE_ITERATIONS):
                    vector = solve(vector)
                    for other in eigenvectors:
                        vector -= other * (other @ vector)
                    vector /= (vector @ vector).sqrt()
                eigenvectors.append(vector)
    return np.array(eigenvectors).astype(float)


def compute_eigenvectors(matrix: np.ndarray, cluster: Sequence[Fraction]) -> np.ndarray:
    """Compute orthonormal eigenvectors for a cluster of roots, one per row.

    Each vector is signed so that its largest-magnitude entry is positive. Shifting the matrix by a
    root makes it nearly singular, so solving with it amplifies the component along that root's
    eigenspace. Only close, repeated or tiny roots need high-precision ``Decimal`` arithmetic.
    """
    vectors = (
        _inverse_iteration_float64(matrix, cluster[0]) if len(cluster) == 1 else None
    )
    if vectors is None:
        vectors = _iterate_in_decimals(matrix, cluster)
    largest = np.take_along_axis(
        vectors, abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    return vectors * np.sign(largest)
