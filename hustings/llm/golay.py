"""Fuzzy hashing with the binary Golay code (23, 12).

Every 23-bit word lies within three bits of exactly one codeword. The codewords
that a word and its 23 neighbours decode to are one or six keys; two words that
differ in two bits or fewer have a neighbour in common and so share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD, CHECK = 23, 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


def remainder(words: np.ndarray) -> np.ndarray:
    """Rest of each word's polynomial after division by the generator."""
    words = words.copy()
    for bit in range(WORD - 1, CHECK - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK), 0)
    return words


def error_patterns() -> np.ndarray:
    """For each remainder the pattern of at most three wrong bits that causes it."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(4) for bits in combinations(range(WORD), k)])
    table = np.zeros(1 << CHECK, np.int64)
    table[remainder(patterns)] = patterns
    return table


PATTERNS = error_patterns()
NEIGHBOURS = np.array([0, *(1 << b for b in range(WORD))])


def fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and 12-bit keys: each word's distinct nearby codewords."""
    near = words.astype(np.int64)[:, None] ^ NEIGHBOURS
    keys = np.sort((near ^ PATTERNS[remainder(near)]) >> CHECK, axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new]
