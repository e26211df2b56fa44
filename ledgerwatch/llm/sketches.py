"""HyperMinHash sketches: one small register per hash bucket.

A set's 64-bit hashes are dealt to ``REGISTERS`` buckets by their top bits. A
register holds the number of leading zeros of the bucket's smallest hash and
the ``MANTISSA_BITS`` bits after its first one, in 16 bits altogether. An empty
bucket borrows the register of a filled one, chosen by a fixed random order, so
that sketches of short texts agree as often as their sets do.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 256
MANTISSA_BITS = 10
_BUCKET_BITS = REGISTERS.bit_length() - 1
_REST_BITS = 64 - _BUCKET_BITS
# For each bucket, the order in which it looks for a filled one, and each bucket's place in it.
_ORDER = np.argsort(np.random.default_rng(20).random((REGISTERS, REGISTERS)), axis=1)
_PLACE = np.argsort(_ORDER, axis=1).astype(np.int16)
_FEW = REGISTERS // 16
# Share of registers that agree by chance for two equally large disjoint sets,
# times 2**MANTISSA_BITS (expected-collision constant of HyperMinHash).
_CHANCE = 0.169919487


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Registers of a non-empty, ascending array of distinct hashes."""
    bucket = (hashes >> np.uint64(_REST_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    filled = bucket[first]
    rest = (hashes[first] & np.uint64((1 << _REST_BITS) - 1)) | np.uint64(1)
    # The exponent of a double gives the position of the highest one bit.
    top = np.frexp((rest >> np.uint64(8)).astype(np.float64) + 2.0 ** -9)[1] + 8
    top = np.maximum(top, 1)
    zeros = np.minimum(_REST_BITS - top, 63).astype(np.uint64)
    shift = np.maximum(top - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (rest >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    registers = np.zeros(REGISTERS, np.uint16)
    registers[filled] = (zeros << np.uint64(MANTISSA_BITS)) | mantissa
    if len(filled) < REGISTERS:
        is_filled = np.zeros(REGISTERS, bool)
        is_filled[filled] = True
        empty = np.flatnonzero(~is_filled)
        if len(filled) <= _FEW:
            nearest = filled[np.argmin(_PLACE[empty][:, filled], axis=1)]
            registers[empty] = registers[nearest]
        else:
            step = 0
            while len(empty):
                asked = _ORDER[empty, step]
                found = is_filled[asked]
                registers[empty[found]] = registers[asked[found]]
                empty = empty[~found]
                step += 1
    return registers


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Share of equal registers of sketch pairs (rows), less what chance alone would give."""
    total = (size_a + size_b).astype(np.float64)
    chance = _CHANCE / (1 << MANTISSA_BITS) * 4 * size_a * size_b / (total * total)
    return np.maximum(0.0, (a == b).mean(axis=1) - chance)


def estimate_error(size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Standard error of an estimate near ``similarity``; short sets fill few registers of their own."""
    own = np.minimum(REGISTERS, np.minimum(size_a, size_b)).astype(np.float64)
    return np.sqrt(similarity * (1 - similarity) / np.maximum(own, 1)) + 1 / np.maximum(own, 1)
