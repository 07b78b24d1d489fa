"""Fuzzy hashing with the perfect binary Golay code [23, 12, 7].

Every 23-bit word lies within 3 bits of exactly one codeword, whose 12 data
bits serve as its index. ``near_indices`` decodes a word and its 23 one-bit
neighbours. Two words that differ in at most 2 bits have a word between them
that is at most 1 bit from both, so they share at least one index; a word has
6 different indices at most.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, DATA_BITS = 23, 12
_CHECK_BITS = WORD_BITS - DATA_BITS
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, a generator polynomial of the code.
_GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - _CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and the error of at most 3 bits behind each remainder."""
    single = np.array([_remainder(1 << b) for b in range(WORD_BITS)])
    errors = np.zeros(1 << _CHECK_BITS, np.int64)
    for size in (1, 2, 3):
        for bits in combinations(range(WORD_BITS), size):
            errors[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return single, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 data bits of the codeword nearest to each 23-bit word."""
    single, errors = _tables()
    remainder = np.zeros(words.shape, np.int64)
    for bit in range(WORD_BITS):
        remainder ^= (words >> bit & 1) * single[bit]
    return (words ^ errors[remainder]) >> _CHECK_BITS


def near_indices(words: np.ndarray) -> np.ndarray:
    """Indices of each word and its one-bit neighbours, one row per word, repeats replaced by -1."""
    ball = np.concatenate([[0], 1 << np.arange(WORD_BITS)])
    found = np.sort(codeword_index(words[:, None] ^ ball), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found
