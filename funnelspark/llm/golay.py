"""The binary Golay code of 23 bits: keys that words at a small distance have in common.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.  Two words that
differ in at most two bits have a word between them, whose codeword is within four bits of both.  So
the numbers of all codewords within four bits of a word (one or six) serve as its keys.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of each word by the generator: 0 for codewords only."""
    rest = np.array(words, np.int64)
    for bit in range(BITS - 1, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - 11)
    return rest


@cache
def corrections() -> np.ndarray:
    """For each syndrome the six changes of up to four bits that lead to a codeword; if there is but
    one, it stands six times."""
    changes = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(BITS), n)])
    order = np.argsort(syndrome(changes), kind="stable")
    counts = np.bincount(syndrome(changes))
    first = np.cumsum(counts) - counts
    return changes[order][first[:, None] + np.arange(6) % counts[:, None]]


def nearby(words: np.ndarray) -> np.ndarray:
    """The six numbers (0 to 4095, maybe repeated) of the codewords within four bits of each word."""
    return (words[:, None] ^ corrections()[syndrome(words)]) >> 11
