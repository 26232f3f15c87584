"""Fuzzy matching keys based on the binary Golay code.

Every 23-bit word is within Hamming distance 3 of one of the 4,096 codewords. A word's keys are the indices of
the codewords within distance 4, of which there are either one or six. Two words that differ in at most 2 bits
always share a key, because the codeword nearest to their midpoint is within distance 3 + 1 of both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
NO_KEY = -1
_CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_SEARCH_RADIUS = 4
_MAX_KEYS = 6


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return a row of six keys for each word, padded with ``NO_KEY``."""
    errors = _SYNDROME_TABLE[_compute_syndromes(words)]
    return np.where(errors == NO_KEY, NO_KEY, (words[:, None] ^ errors) >> _CHECK_BITS)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (
            (words >> (shift + _CHECK_BITS)) * (_GENERATOR_POLYNOMIAL << shift)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    error_bits = [
        bits
        for count in range(_SEARCH_RADIUS + 1)
        for bits in combinations(range(WORD_BITS), count)
    ]
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, _MAX_KEYS), NO_KEY)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


_SYNDROME_TABLE = _build_syndrome_table()
