"""Decoding 23-bit words to the nearest codeword of the binary Golay code.

The code is perfect: every word lies within three bits of exactly one of the
4,096 codewords, so a word's codeword is a 12-bit key that tolerates errors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
_CODEWORDS = 1 << 12
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for degree in range(WORD_BITS - 1, 10, -1):
        rest ^= ((rest >> degree) & 1) * (GENERATOR << (degree - 11))
    return rest


def _error_table() -> np.ndarray:
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(WORD_BITS), n)])
    errors = np.zeros(len(patterns), np.int64)
    errors[_remainder(patterns)] = patterns
    return errors


#: The error of at most three bits that leaves each remainder.
_ERRORS = _error_table()


def nearest(words: np.ndarray) -> np.ndarray:
    """The index, below 4,096, of the codeword nearest to each word."""
    return (words ^ _ERRORS[_remainder(words)]) >> 11


def near(words: np.ndarray, bits: int = WORD_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords to which a word, or one that differs from it in one of the lowest ``bits``, decodes.

    There are at most six: a word three bits from its codeword is four bits from five others.
    Returns a table with one row for each word and a mask of the places in use.
    """
    flips = np.concatenate([[0], 1 << np.arange(bits)])
    table = np.sort(np.stack([nearest(words ^ flip) for flip in flips], axis=1), axis=1)
    table[:, 1:][table[:, 1:] == table[:, :-1]] = _CODEWORDS
    table = np.sort(table, axis=1)[:, :6]
    return table, table < _CODEWORDS
