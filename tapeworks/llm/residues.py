"""Exact integer matrix multiplication in float32 using a residue number system. Runs on executors.

float32 is the fastest type to multiply, but represents integers exactly only up to 2**24. Working
modulo a small prime keeps every sum below that limit. The exact product is reconstructed from
several primes by the Chinese remainder theorem, in the mixed-radix form of Garner (1959).
"""

import math

import numpy as np

# Residues have magnitude at most 254, so a sum of this many products stays below 2**23.
_TERMS_PER_BLOCK = 128
_PRIMES = [n for n in range(509, 2, -2) if all(n % factor for factor in range(3, n, 2))]

INT64_MAX = np.iinfo(np.int64).max


class ResidueProduct:
    """Exact inner products between the rows of two integer-valued float64 matrices.

    Uses as few primes as the row norms allow. Products are clamped to ``INT64_MAX`` in magnitude.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        max_norms = [
            np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
        ]
        self._bound = math.prod(max_norms) * (1 + 1e-6)
        self.primes = _PRIMES[:1]
        while math.prod(self.primes) <= 2 * self._bound:
            self.primes = _PRIMES[: len(self.primes) + 1]
        self._left = [_to_residues(left, prime) for prime in self.primes]
        self._right = [_to_residues(right, prime) for prime in self.primes]

    def scores(
        self, left_rows: slice, right_rows: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        """Return the inner products of the selected left and right rows as int64."""
        digits = []
        for prime, left, right in zip(self.primes, self._left, self._right):
            residue = _matmul_mod(left[left_rows], right[right_rows], prime)
            for digit, base in zip(digits, self.primes):
                residue = _symmetric_mod(
                    (residue - digit) * pow(base, -1, prime), prime
                )
            digits.append(residue)
        scores = self._value(digits, np.int64)
        if self._bound >= INT64_MAX:
            approx_scores = self._value(digits, np.float64)
            overflowed = np.abs(approx_scores - scores) > INT64_MAX
            scores[overflowed] = np.where(
                approx_scores[overflowed] > 0, INT64_MAX, -INT64_MAX
            )
            np.maximum(scores, -INT64_MAX, out=scores)
        return scores

    def _value(self, digits: list[np.ndarray], dtype: type) -> np.ndarray:
        """Reconstruct signed values from their balanced mixed-radix digits."""
        value = digits[-1].astype(dtype)
        for digit, base in zip(digits[-2::-1], self.primes[-2::-1]):
            value *= base
            value += digit.astype(dtype)
        return value


def _to_residues(values: np.ndarray, prime: int) -> np.ndarray:
    return _symmetric_mod(np.fmod(values, prime).astype(np.float32), prime)


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], _TERMS_PER_BLOCK):
        total += (
            left[:, start : start + _TERMS_PER_BLOCK]
            @ right[:, start : start + _TERMS_PER_BLOCK].T
        )
        total = _symmetric_mod(total, prime)
    return total


def _symmetric_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the residues closest to zero. Exact in float32 for values below 2**23."""
    return values - np.rint(values / prime) * prime
